, spans AS (
  SELECT station_id, element, min(first_year) AS lo, max(last_year) AS hi
  FROM inventory WHERE station_id IS NOT NULL AND element IS NOT NULL
  GROUP BY station_id, element
), years AS (
  SELECT station_id, element, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year
  FROM spans WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
), seen AS (
  SELECT DISTINCT station_id, element, CAST(year(obs_date) AS INTEGER) AS year FROM typed WHERE obs_date IS NOT NULL
)
SELECT y.station_id, y.element, y.year FROM years y
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.station_id = y.station_id AND s.element = y.element AND s.year = y.year)
