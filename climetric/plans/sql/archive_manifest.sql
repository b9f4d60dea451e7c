SELECT count(*) AS file_count,
       CAST(min(CAST(regexp_extract(path, '/daily/([0-9]{4})\.csv\.gz$', 1) AS INTEGER)) AS INTEGER) AS first_year,
       CAST(max(CAST(regexp_extract(path, '/daily/([0-9]{4})\.csv\.gz$', 1) AS INTEGER)) AS INTEGER) AS last_year,
       CAST(sum(length_bytes) AS BIGINT) AS total_bytes
FROM archive_files
WHERE regexp_matches(path, '/daily/[0-9]{4}\.csv\.gz$') AND length_bytes > 0
