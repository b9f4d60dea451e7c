, rain AS (
  SELECT station_id, year(obs_date) AS year, obs_date, value >= 10 AS wet,
         lag(obs_date) OVER w IS DISTINCT FROM obs_date - 1 OR lag(value >= 10) OVER w <> (value >= 10) AS starts
  FROM good_readings WHERE element = 'PRCP'
  WINDOW w AS (PARTITION BY station_id, year(obs_date) ORDER BY obs_date)
), spells AS (
  SELECT station_id, year, wet, spell, count(*) AS days
  FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station_id, year ORDER BY obs_date) AS spell FROM rain) r GROUP BY ALL
), longest AS (
  SELECT station_id, year, coalesce(max(days) FILTER (WHERE NOT wet), 0) AS dry, coalesce(max(days) FILTER (WHERE wet), 0) AS wet
  FROM spells GROUP BY station_id, year
), days AS (
  SELECT station_id, year(obs_date) AS year,
         max(value) FILTER (WHERE element = 'TMAX') AS hottest, count(*) FILTER (WHERE element = 'TMAX' AND value > 250) AS summer,
         min(value) FILTER (WHERE element = 'TMIN') AS coldest, count(*) FILTER (WHERE element = 'TMIN' AND value < 0) AS frost,
         max(value) FILTER (WHERE element = 'PRCP') AS wettest
  FROM good_readings WHERE element IN ('PRCP', 'TMAX', 'TMIN') GROUP BY ALL
)
SELECT d.station_id, d.year, hottest, CASE WHEN hottest IS NOT NULL THEN summer END AS summer_days,
       coldest, CASE WHEN coldest IS NOT NULL THEN frost END AS frost_days, wettest,
       l.dry AS longest_dry_spell, l.wet AS longest_wet_spell
FROM days d LEFT JOIN longest l ON d.station_id IS NOT DISTINCT FROM l.station_id AND d.year = l.year
