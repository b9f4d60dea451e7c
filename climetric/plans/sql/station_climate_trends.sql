, months AS (
  SELECT station_id, element, year(obs_date) AS y, month(obs_date) AS m, avg(value) AS mean
  FROM good_readings WHERE element IN ('PRCP', 'TMAX', 'TMIN') GROUP BY ALL
), usual AS (
  SELECT station_id, element, m, avg(mean) AS usual FROM months GROUP BY ALL
), years AS (
  SELECT station_id, element, y, avg(mean - usual) AS v FROM months JOIN usual USING (station_id, element, m) GROUP BY ALL
), pairs AS (
  SELECT a.station_id, a.element, (b.v - a.v) / (b.y - a.y) AS slope,
         CASE WHEN b.v - a.v > 1e-6 THEN 1 WHEN b.v - a.v < -1e-6 THEN -1 ELSE 0 END AS way
  FROM years a JOIN years b ON a.station_id = b.station_id AND a.element = b.element AND a.y < b.y
), tests AS (
  SELECT station_id, element, median(slope) * 10 AS trend, CAST(sum(way) AS BIGINT) AS score FROM pairs GROUP BY ALL
), spans AS (
  SELECT station_id, element, count(*) AS n, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year
  FROM years GROUP BY ALL
)
SELECT station_id, element, n AS years, first_year, last_year, trend AS trend_per_decade, score,
       CASE WHEN score = 0 THEN 0.0 ELSE sign(score) * (abs(score) - 1) / sqrt(n * (n - 1) * (2 * n + 5) / 18.0) END AS z_score
FROM tests JOIN spans USING (station_id, element)
