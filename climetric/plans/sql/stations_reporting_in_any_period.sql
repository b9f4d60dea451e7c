, r AS (
  SELECT DISTINCT element, station_id, CAST(year(obs_date) AS INTEGER) AS y
  FROM typed WHERE obs_date IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
), years AS (SELECT DISTINCT element, y FROM r)
SELECT a.element, a.y AS first_year, b.y AS last_year, CAST(count(DISTINCT r.station_id) AS DOUBLE) AS stations_estimate
FROM years a JOIN years b ON a.element = b.element AND a.y <= b.y
JOIN r ON r.element = a.element AND r.y BETWEEN a.y AND b.y
GROUP BY ALL
