, members AS (
  SELECT station_id, 'GSN' AS network FROM station_set WHERE gsn_flag = 'GSN'
  UNION ALL SELECT station_id, 'HCN' FROM station_set WHERE hcn_crn_flag = 'HCN'
  UNION ALL SELECT station_id, 'CRN' FROM station_set WHERE hcn_crn_flag = 'CRN'
)
SELECT m.network, t.element, count(*) AS observation_count
FROM typed t JOIN members m ON t.station_id = m.station_id
WHERE t.element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY m.network, t.element
