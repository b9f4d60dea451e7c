SELECT station_id, latitude, longitude, elevation, state_code, station_name, gsn_flag, hcn_crn_flag, wmo_id FROM parsed_stations
