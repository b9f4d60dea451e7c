SELECT quality_flag, count(*) AS observation_count FROM observations GROUP BY quality_flag
