SELECT station_id, latitude FROM station_set WHERE latitude < 0
