, countries_seen AS (
  SELECT e.country_code, min(e.country_name) AS country_name,
         min(year(t.obs_date)) AS reported_first_year, max(year(t.obs_date)) AS reported_last_year,
         min(e.first_active_year) AS inventory_first_year, max(e.last_active_year) AS inventory_last_year
  FROM enriched e LEFT JOIN typed t ON e.station_id = t.station_id GROUP BY e.country_code
)
SELECT *, reported_first_year IS NOT DISTINCT FROM inventory_first_year
          AND reported_last_year IS NOT DISTINCT FROM inventory_last_year AS matches_inventory
FROM countries_seen
