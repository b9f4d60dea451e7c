SELECT station_id FROM inventory WHERE station_id IS NOT NULL GROUP BY station_id
HAVING count(DISTINCT element) = 1 AND min(element) = 'PRCP'
