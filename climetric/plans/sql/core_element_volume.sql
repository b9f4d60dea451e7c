SELECT element, count(*) AS observation_count FROM typed WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY element
