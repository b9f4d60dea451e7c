, members AS (
  SELECT station_id, 'GSN' AS network FROM station_set WHERE gsn_flag = 'GSN'
  UNION ALL SELECT station_id, 'HCN' FROM station_set WHERE hcn_crn_flag = 'HCN'
  UNION ALL SELECT station_id, 'CRN' FROM station_set WHERE hcn_crn_flag = 'CRN'
), reported AS (
  SELECT DISTINCT station_id, CAST(year(obs_date) AS INTEGER) AS year, element FROM typed
  WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL
)
SELECT m.network, r.year, r.element, count(*) AS reporting_stations
FROM reported r JOIN members m ON r.station_id = m.station_id
GROUP BY m.network, r.year, r.element
