SELECT s.station_id, s.gsn_flag, s.hcn_crn_flag
FROM (SELECT DISTINCT station_id FROM day_elements WHERE has_tmin AND NOT has_tmax) u
JOIN station_set s ON u.station_id = s.station_id
WHERE s.gsn_flag IS NOT NULL OR s.hcn_crn_flag IS NOT NULL
