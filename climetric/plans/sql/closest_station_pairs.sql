, nz AS (SELECT station_id, latitude, longitude FROM station_set WHERE substring(station_id, 1, 2) = 'NZ'),
pairs AS (
  SELECT a.station_id AS id1, a.latitude AS latitude1, a.longitude AS longitude1,
         b.station_id AS id2, b.latitude AS latitude2, b.longitude AS longitude2,
         round(2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)), 3) AS distance_km
  FROM (SELECT a.*, b.station_id AS bid,
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2) AS h
        FROM nz a JOIN nz b ON a.station_id < b.station_id) a
  JOIN nz b ON a.bid = b.station_id
)
SELECT * FROM pairs ORDER BY distance_km ASC NULLS LAST, id1, id2 LIMIT 10
