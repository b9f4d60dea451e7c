SELECT station_id, obs_date FROM day_elements WHERE has_tmin AND NOT has_tmax
