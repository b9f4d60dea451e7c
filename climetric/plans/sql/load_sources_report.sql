SELECT 'daily_rows' AS metric, count(*) AS row_count FROM typed
UNION ALL SELECT 'stations_rows', count(*) FROM parsed_stations
UNION ALL SELECT 'states_rows', count(*) FROM states
UNION ALL SELECT 'countries_rows', count(*) FROM countries
UNION ALL SELECT 'inventory_rows', count(*) FROM inventory
UNION ALL SELECT 'stations_without_wmo', count(*) FROM parsed_stations WHERE wmo_id IS NULL
