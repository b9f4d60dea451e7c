SELECT station_id, station_name FROM station_set WHERE wmo_id IS NULL
