SELECT * FROM (
  SELECT o.*, CASE
      WHEN (CASE WHEN regexp_full_match(o.obs_date, '[0-9]{8}') THEN try_strptime(o.obs_date, '%Y%m%d') END) IS NULL THEN 'bad_date'
      WHEN NOT coalesce(regexp_full_match(o.element, '[A-Z0-9]{4}'), false) THEN 'bad_element'
      WHEN o.value IS NULL THEN 'null_value'
      WHEN o.value = -9999 THEN 'missing_value'
      WHEN NOT EXISTS (SELECT 1 FROM station_set s WHERE s.station_id = o.station_id) THEN 'unknown_station'
    END AS reason
  FROM observations o) q
WHERE reason IS NOT NULL
