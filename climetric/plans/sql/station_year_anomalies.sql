, yearly AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element, count(value) AS value_count, avg(value) AS mean_value
  FROM typed
  WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL AND value <> -9999
  GROUP BY ALL
), overall AS (
  SELECT station_id, element, avg(value) AS station_mean
  FROM typed
  WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL AND value <> -9999
  GROUP BY ALL
)
SELECT y.station_id, y.year, y.element, y.value_count, y.mean_value, o.station_mean, y.mean_value - o.station_mean AS anomaly
FROM yearly y JOIN overall o ON y.station_id = o.station_id AND y.element = o.element
