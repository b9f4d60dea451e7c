SELECT station_id, latitude, longitude FROM station_set WHERE substring(station_id, 1, 2) = 'NZ'
