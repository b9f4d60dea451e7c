SELECT DISTINCT station_id FROM observations o WHERE NOT EXISTS (SELECT 1 FROM parsed_stations s WHERE s.station_id = o.station_id)
