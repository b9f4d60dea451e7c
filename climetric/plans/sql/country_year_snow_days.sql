, days AS (
  SELECT DISTINCT station_id, obs_date FROM typed
  WHERE element = 'SNWD' AND value > 0 AND obs_date IS NOT NULL
)
SELECT e.country_code, CAST(year(d.obs_date) AS INTEGER) AS year, count(*) AS snow_days
FROM days d LEFT JOIN enriched e ON d.station_id = e.station_id
GROUP BY e.country_code, CAST(year(d.obs_date) AS INTEGER)
