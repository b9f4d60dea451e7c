, yearly AS (
  SELECT station_id, month(obs_date) AS month, year(obs_date) AS year, element, avg(value) AS mean
  FROM good_readings WHERE year(obs_date) BETWEEN 1991 AND 2020 AND element IN ('PRCP', 'TMAX', 'TMIN') GROUP BY ALL
)
SELECT station_id, month,
       avg(mean) FILTER (WHERE element = 'TMAX') AS normal_tmax, avg(mean) FILTER (WHERE element = 'TMIN') AS normal_tmin,
       avg(mean) FILTER (WHERE element = 'PRCP') AS normal_prcp, count(*) FILTER (WHERE element = 'TMAX') AS tmax_years,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_years, count(*) FILTER (WHERE element = 'PRCP') AS prcp_years
FROM yearly GROUP BY station_id, month
