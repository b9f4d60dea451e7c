, f AS (
  SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]+\.csv\.gz') THEN TRY_CAST(regexp_extract(source_file, '^([0-9]+)', 1) AS INTEGER) END AS file_year
  FROM typed
)
SELECT source_file, file_year, count(*) AS observation_count,
       count(*) FILTER (WHERE year(obs_date) < file_year) AS late_rows,
       count(*) FILTER (WHERE year(obs_date) > file_year) AS early_rows,
       count(*) FILTER (WHERE obs_date IS NULL) AS undated_rows
FROM f GROUP BY source_file, file_year
