SELECT station_id, 'GSN' AS network FROM station_set WHERE gsn_flag = 'GSN'
UNION ALL SELECT station_id, 'HCN' FROM station_set WHERE hcn_crn_flag = 'HCN'
UNION ALL SELECT station_id, 'CRN' FROM station_set WHERE hcn_crn_flag = 'CRN'
