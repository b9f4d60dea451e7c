, ext AS (
  SELECT t.*, e.country_name FROM typed t JOIN enriched e ON t.station_id = e.station_id
  WHERE e.country_code = 'NZ' AND t.element IN ('TMIN', 'TMAX')
)
SELECT country_name, min(obs_date) AS first_date, max(obs_date) AS last_date FROM ext GROUP BY country_name
