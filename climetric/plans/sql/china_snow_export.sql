, ext AS (
  SELECT t.*, e.country_name FROM typed t JOIN enriched e ON t.station_id = e.station_id
  WHERE e.country_code = 'CH' AND t.element IN ('SNOW', 'SNWD')
)
SELECT station_id, element, obs_date, CAST(year(obs_date) AS INTEGER) AS year, value FROM ext
