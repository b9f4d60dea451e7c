SELECT station_id, first_active_year, last_active_year FROM enriched WHERE first_active_year <= 2017 AND last_active_year >= 2017
