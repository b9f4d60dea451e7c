SELECT station_id, obs_date, tmax, tmin, tmax - tmin AS temperature_range FROM (
  SELECT station_id, obs_date, max(value) FILTER (WHERE element = 'TMAX') AS tmax, min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM typed WHERE obs_date IS NOT NULL AND value IS NOT NULL AND element IN ('TMAX', 'TMIN')
  GROUP BY station_id, obs_date) t
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
