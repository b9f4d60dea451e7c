, pts AS (SELECT station_id, substring(station_id, 1, 2) AS country_code, latitude, longitude
  FROM station_set WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cand AS (
  SELECT a.station_id, a.country_code, b.station_id AS other_id,
         2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_km
  FROM (SELECT a.station_id, a.country_code, b.station_id AS bid,
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2) AS h
        FROM pts a JOIN pts b ON a.country_code = b.country_code AND a.station_id <> b.station_id) a
  JOIN pts b ON a.bid = b.station_id
)
SELECT country_code, station_id AS id1, other_id AS id2, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY distance_km, station_id, other_id) AS rn
  FROM cand WHERE station_id < other_id) t WHERE rn = 1
