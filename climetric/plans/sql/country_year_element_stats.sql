SELECT e.country_code, CAST(year(t.obs_date) AS INTEGER) AS year, t.element,
       count(*) AS observation_count, count(t.value) AS value_count, avg(t.value) AS mean_value,
       min(t.value) AS min_value, max(t.value) AS max_value
FROM typed t LEFT JOIN enriched e ON t.station_id = e.station_id
WHERE t.element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY e.country_code, CAST(year(t.obs_date) AS INTEGER), t.element
