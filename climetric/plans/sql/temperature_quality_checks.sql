, temperatures AS (
  SELECT * FROM good_readings WHERE element IN ('TMAX', 'TMIN')
), changes AS (
  SELECT *, lag(value) OVER (PARTITION BY station_id, element ORDER BY obs_date) IS DISTINCT FROM value AS starts FROM temperatures
), streaks AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS streak FROM changes
), months AS (
  SELECT station_id, element, month(obs_date) AS month, avg(value) AS mean, stddev_pop(value) AS deviation FROM temperatures GROUP BY ALL
)
SELECT t.station_id, t.obs_date, t.element, t.value, 'inconsistent' AS check_name
FROM temperatures t JOIN temperatures o
  ON t.station_id IS NOT DISTINCT FROM o.station_id AND t.obs_date = o.obs_date AND t.element <> o.element
WHERE CASE t.element WHEN 'TMIN' THEN t.value > o.value ELSE o.value > t.value END
UNION ALL
SELECT t.station_id, t.obs_date, t.element, t.value, 'outlier'
FROM temperatures t JOIN months m
  ON t.station_id IS NOT DISTINCT FROM m.station_id AND t.element = m.element AND month(t.obs_date) = m.month
WHERE abs(t.value - m.mean) > 4 * m.deviation
UNION ALL
SELECT station_id, obs_date, element, value, 'streak'
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, element, streak) AS length FROM streaks) s WHERE length >= 20
