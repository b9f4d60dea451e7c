SELECT o.*, e.latitude, e.longitude, e.elevation, e.state_code, e.station_name, e.gsn_flag,
       e.hcn_crn_flag, e.wmo_id, e.country_code, e.country_name, e.state_name, e.core_element_count,
       e.element_count, e.other_element_count, e.element_set, e.first_active_year, e.last_active_year
FROM (SELECT DISTINCT * FROM typed_obs) o LEFT JOIN enriched e ON o.station_id = e.station_id
