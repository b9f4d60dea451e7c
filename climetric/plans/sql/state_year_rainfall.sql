SELECT e.state_code, e.state_name, CAST(year(t.obs_date) AS INTEGER) AS year, avg(t.value) AS mean_value
FROM typed t JOIN enriched e ON t.station_id = e.station_id
WHERE t.element = 'PRCP' AND e.state_code IS NOT NULL
GROUP BY e.state_code, e.state_name, CAST(year(t.obs_date) AS INTEGER)
