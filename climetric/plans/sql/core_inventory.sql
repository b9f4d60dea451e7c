SELECT * FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
