SELECT element, quality_flag, count(*) AS observation_count FROM observations GROUP BY element, quality_flag
