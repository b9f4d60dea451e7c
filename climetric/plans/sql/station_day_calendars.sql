, d AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element, month(obs_date) AS m, day(obs_date) AS d,
         bool_or(value IS NOT NULL) AS has_value, coalesce(bool_or(value > 0), false) AS positive
  FROM typed WHERE obs_date IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY ALL
), months AS (
  SELECT station_id, year, element, k.m,
         coalesce(sum(1 << (d - 1)) FILTER (WHERE d.m = k.m), 0) AS row_bits,
         coalesce(sum(1 << (d - 1)) FILTER (WHERE d.m = k.m AND has_value), 0) AS value_bits,
         coalesce(sum(1 << (d - 1)) FILTER (WHERE d.m = k.m AND positive), 0) AS positive_bits
  FROM d CROSS JOIN (SELECT unnest(range(1, 13)) AS m) k GROUP BY ALL
)
SELECT station_id, year, element, list(row_bits ORDER BY m) AS row_days, list(value_bits ORDER BY m) AS value_days,
       list(positive_bits ORDER BY m) AS positive_days
FROM months GROUP BY ALL
