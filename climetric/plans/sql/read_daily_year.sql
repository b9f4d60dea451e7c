SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, observation_time FROM typed WHERE source_file = '2017.csv.gz'
