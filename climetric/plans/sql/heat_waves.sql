, ranked AS (
  SELECT *, cume_dist() OVER (PARTITION BY station_id, month(obs_date) ORDER BY value) AS reached
  FROM good_readings WHERE element = 'TMAX'
), judged AS (
  SELECT *, min(value) FILTER (WHERE reached >= 0.9) OVER (PARTITION BY station_id, month(obs_date)) AS threshold FROM ranked
), hot AS (
  SELECT *, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) IS DISTINCT FROM obs_date - 1 AS starts
  FROM judged WHERE value > threshold
), waves AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY obs_date) AS wave FROM hot
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days, max(value) AS peak_value,
       CAST(sum(value - threshold) AS BIGINT) AS total_excess
FROM waves GROUP BY station_id, wave HAVING count(*) >= 3
