SELECT DISTINCT station_id FROM day_elements WHERE has_tmin AND NOT has_tmax
