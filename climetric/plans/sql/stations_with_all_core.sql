SELECT station_id FROM element_summary WHERE core_element_count = 5
