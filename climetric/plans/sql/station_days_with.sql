SELECT station_id, obs_date FROM day_elements WHERE has_tmax
