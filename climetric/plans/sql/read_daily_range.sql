SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, observation_time FROM typed
WHERE regexp_full_match(source_file, '[0-9]+\.csv\.gz')
  AND CAST(regexp_extract(source_file, '^([0-9]+)', 1) AS INTEGER) BETWEEN 2010 AND 2015
