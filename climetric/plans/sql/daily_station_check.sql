, u AS (SELECT station_id FROM typed WHERE station_id NOT IN (SELECT station_id FROM station_set))
SELECT 'unknown_station_rows' AS metric, count(*) AS value FROM u
UNION ALL SELECT 'unknown_station_ids', count(DISTINCT station_id) FROM u
