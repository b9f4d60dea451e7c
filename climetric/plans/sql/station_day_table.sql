SELECT station_id, obs_date,
       max(value) FILTER (WHERE element = 'PRCP') AS prcp, max(value) FILTER (WHERE element = 'SNOW') AS snow,
       max(value) FILTER (WHERE element = 'SNWD') AS snwd, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
       max(value) FILTER (WHERE element = 'TMIN') AS tmin
FROM good_readings GROUP BY ALL
