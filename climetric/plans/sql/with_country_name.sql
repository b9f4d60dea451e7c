SELECT station_id, country_code, country_name FROM enriched
