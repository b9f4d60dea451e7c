SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, observation_time, source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element
      ORDER BY TRY_CAST(regexp_extract(source_file, '^([0-9]+)\.csv\.gz$', 1) AS BIGINT) DESC NULLS LAST,
               value ASC NULLS FIRST, measurement_flag ASC NULLS FIRST, quality_flag ASC NULLS FIRST,
               source_flag ASC NULLS FIRST, observation_time ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
  FROM typed WHERE obs_date IS NOT NULL) t
WHERE rn = 1
