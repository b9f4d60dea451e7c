SELECT element, count(*) AS inventory_rows FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY element
