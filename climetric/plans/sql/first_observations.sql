SELECT * FROM typed_obs ORDER BY station_id ASC NULLS FIRST, obs_date ASC NULLS FIRST, element ASC NULLS FIRST,
  value ASC NULLS FIRST, measurement_flag ASC NULLS FIRST, quality_flag ASC NULLS FIRST, source_flag ASC NULLS FIRST,
  observation_time ASC NULLS FIRST LIMIT 1000
