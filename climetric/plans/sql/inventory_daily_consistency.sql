, inv AS (
  SELECT station_id, element, CAST(min(first_year) AS INTEGER) AS inv_first_year, CAST(max(last_year) AS INTEGER) AS inv_last_year
  FROM inventory WHERE station_id IS NOT NULL AND element IS NOT NULL GROUP BY station_id, element
), obs AS (
  SELECT station_id, element, CAST(min(year(obs_date)) AS INTEGER) AS obs_first_year, CAST(max(year(obs_date)) AS INTEGER) AS obs_last_year
  FROM typed WHERE obs_date IS NOT NULL GROUP BY station_id, element
)
SELECT coalesce(i.station_id, o.station_id) AS station_id, coalesce(i.element, o.element) AS element,
       i.inv_first_year, i.inv_last_year, o.obs_first_year, o.obs_last_year,
       CASE WHEN o.station_id IS NULL THEN 'inventory_only'
            WHEN i.station_id IS NULL THEN 'daily_only'
            WHEN i.inv_first_year = o.obs_first_year AND i.inv_last_year = o.obs_last_year THEN 'match'
            ELSE 'mismatch' END AS status
FROM inv i FULL OUTER JOIN obs o ON i.station_id = o.station_id AND i.element = o.element
