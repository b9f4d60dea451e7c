SELECT e.country_code, CAST(year(t.obs_date) AS INTEGER) AS year,
       avg(t.value) FILTER (WHERE t.element = 'TMAX') AS mean_tmax,
       avg(t.value) FILTER (WHERE t.element = 'TMIN') AS mean_tmin
FROM typed t LEFT JOIN enriched e ON t.station_id = e.station_id
WHERE t.element IN ('TMAX', 'TMIN')
GROUP BY e.country_code, CAST(year(t.obs_date) AS INTEGER)
