, files AS (
  SELECT CASE WHEN split_part(path, '/', -2) = 'daily' THEN 'daily' ELSE split_part(path, '/', -1) END AS dataset,
         length_bytes FROM archive_files
)
SELECT dataset, count(*) AS file_count, CAST(sum(length_bytes) AS BIGINT) AS total_bytes FROM files GROUP BY dataset
UNION ALL
SELECT NULL, count(*), CAST(sum(length_bytes) AS BIGINT) FROM files
