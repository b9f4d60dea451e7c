SELECT 'stations' AS metric, count(*) AS station_count FROM enriched
UNION ALL SELECT 'active_2017', count(*) FROM enriched WHERE first_active_year <= 2017 AND last_active_year >= 2017
UNION ALL SELECT 'gsn', count(*) FROM enriched WHERE gsn_flag = 'GSN'
UNION ALL SELECT 'hcn', count(*) FROM enriched WHERE hcn_crn_flag = 'HCN'
UNION ALL SELECT 'crn', count(*) FROM enriched WHERE hcn_crn_flag = 'CRN'
UNION ALL SELECT 'multiple_networks', count(*) FROM enriched
  WHERE CAST(coalesce(gsn_flag = 'GSN', false) AS INT) + CAST(coalesce(hcn_crn_flag = 'HCN', false) AS INT) + CAST(coalesce(hcn_crn_flag = 'CRN', false) AS INT) > 1
UNION ALL SELECT 'southern', count(*) FROM enriched WHERE latitude < 0
UNION ALL SELECT 'us_territory', count(*) FROM enriched WHERE contains(country_name, 'United States')
UNION ALL SELECT 'without_wmo', count(*) FROM enriched WHERE wmo_id IS NULL
