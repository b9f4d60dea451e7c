SELECT CAST(year(t.obs_date) AS INTEGER) AS year, count(DISTINCT t.station_id) AS reporting_stations,
       count(DISTINCT s.station_id) AS known_stations
FROM typed t LEFT JOIN station_set s ON t.station_id = s.station_id
WHERE t.obs_date IS NOT NULL
GROUP BY CAST(year(t.obs_date) AS INTEGER)
