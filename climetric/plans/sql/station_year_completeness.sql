, d AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element, count(DISTINCT obs_date) AS days_reported
  FROM typed WHERE obs_date IS NOT NULL AND value IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
  GROUP BY station_id, CAST(year(obs_date) AS INTEGER), element
)
SELECT station_id, year, element, days_reported,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS INTEGER) AS days_in_year,
       days_reported / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS completeness
FROM d
