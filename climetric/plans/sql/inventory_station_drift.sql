, inv AS (SELECT DISTINCT * FROM inventory), d AS (
  SELECT i.station_id,
         2 * 6371 * asin(sqrt(least(1.0,
           pow(sin((radians(s.latitude) - radians(i.latitude)) / 2), 2)
           + cos(radians(i.latitude)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(i.longitude)) / 2), 2)))) AS km,
         i.latitude IS NULL OR i.longitude IS NULL OR s.latitude IS NULL OR s.longitude IS NULL AS has_null
  FROM inv i JOIN station_set s ON i.station_id = s.station_id
)
SELECT station_id, count(*) AS inventory_rows, max(CASE WHEN NOT has_null THEN km END) AS max_distance_km
FROM d GROUP BY station_id
