SELECT element,
       CASE WHEN regexp_full_match(source_file, '[0-9]+\.csv\.gz') THEN TRY_CAST(regexp_extract(source_file, '^([0-9]+)', 1) AS INTEGER) END AS file_year,
       count(*) AS observation_count, count(value) AS value_count,
       count(*) FILTER (WHERE value = -9999) AS sentinel_count,
       min(value) FILTER (WHERE value <> -9999) AS min_value,
       max(value) FILTER (WHERE value <> -9999) AS max_value
FROM typed
GROUP BY ALL
