SELECT station_id, state_code, state_name FROM enriched
