SELECT 'station_days' AS metric, count(*) AS value FROM day_elements
UNION ALL SELECT 'with_tmax', count(*) FROM day_elements WHERE has_tmax
UNION ALL SELECT 'tmin_without_tmax', count(*) FROM day_elements WHERE has_tmin AND NOT has_tmax
UNION ALL SELECT 'stations_tmin_without_tmax', count(DISTINCT station_id) FROM day_elements WHERE has_tmin AND NOT has_tmax
UNION ALL SELECT 'network_stations_tmin_without_tmax', count(*) FROM (SELECT s.station_id, s.gsn_flag, s.hcn_crn_flag
FROM (SELECT DISTINCT station_id FROM day_elements WHERE has_tmin AND NOT has_tmax) u
JOIN station_set s ON u.station_id = s.station_id
WHERE s.gsn_flag IS NOT NULL OR s.hcn_crn_flag IS NOT NULL) n
