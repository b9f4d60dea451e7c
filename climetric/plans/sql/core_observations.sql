SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, observation_time FROM typed WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
