, ext AS (
  SELECT t.*, e.country_name FROM typed t JOIN enriched e ON t.station_id = e.station_id
  WHERE e.country_code = 'NZ' AND t.element IN ('TMIN', 'TMAX')
)
SELECT 'NZ' AS country_code, count(DISTINCT year(obs_date)) AS years_covered FROM ext
