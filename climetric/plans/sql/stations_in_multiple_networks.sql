SELECT * FROM (
  SELECT station_id, gsn_flag, hcn_crn_flag,
         CAST(CAST(coalesce(gsn_flag = 'GSN', false) AS INT) + CAST(coalesce(hcn_crn_flag = 'HCN', false) AS INT) + CAST(coalesce(hcn_crn_flag = 'CRN', false) AS INT) AS INTEGER) AS network_count
  FROM station_set) t WHERE network_count > 1
