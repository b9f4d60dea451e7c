, months AS (
  SELECT h.station_id, year(h.obs_date) AS year, month(h.obs_date) AS month, avg((h.value + l.value) / 2.0) AS mean
  FROM good_readings h JOIN good_readings l ON h.station_id = l.station_id AND h.obs_date = l.obs_date
  WHERE h.element = 'TMAX' AND l.element = 'TMIN' GROUP BY ALL
), usual AS (
  SELECT station_id, month, avg(mean) AS mean FROM months WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL
), cells AS (
  SELECT m.year, m.month, least(floor(s.latitude / 5), 17) AS cell_row,
         floor(CASE WHEN s.longitude = 180 THEN -180 ELSE s.longitude END / 5) AS cell_column,
         avg(m.mean - u.mean) AS anomaly, count(*) AS stations
  FROM months m JOIN usual u ON m.station_id = u.station_id AND m.month = u.month JOIN station_set s ON m.station_id = s.station_id
  WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       sum(anomaly * cos(radians(cell_row * 5 + 2.5))) / sum(cos(radians(cell_row * 5 + 2.5))) AS anomaly,
       CAST(sum(stations) AS BIGINT) AS station_count, count(*) AS cell_count
FROM cells GROUP BY year, month
