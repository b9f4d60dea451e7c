, f AS (
  SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]+\.csv\.gz') THEN TRY_CAST(regexp_extract(source_file, '^([0-9]+)', 1) AS INTEGER) END AS file_year
  FROM typed WHERE obs_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element, file_year
      ORDER BY value ASC NULLS FIRST, measurement_flag ASC NULLS FIRST, quality_flag ASC NULLS FIRST,
               source_flag ASC NULLS FIRST, observation_time ASC NULLS FIRST) AS rn
  FROM f WHERE file_year IS NOT NULL
), per_file AS (
  SELECT station_id, obs_date, element, file_year,
         (value, measurement_flag, quality_flag, source_flag, observation_time) AS v
  FROM ranked WHERE rn = 1
), compared AS (
  SELECT file_year, v, lag(v) OVER (PARTITION BY station_id, obs_date, element ORDER BY file_year) AS prev
  FROM per_file
)
SELECT file_year, count(*) AS delivered_keys,
       count(*) FILTER (WHERE prev IS NOT NULL) AS redelivered_keys,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM v) AS changed_keys
FROM compared GROUP BY file_year
