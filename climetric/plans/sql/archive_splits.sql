SELECT path, length_bytes,
       CAST((length_bytes + block_size - 1) // block_size AS BIGINT) AS blocks,
       CAST(CASE WHEN path LIKE '%.gz' THEN 1 ELSE (length_bytes + block_size - 1) // block_size END AS BIGINT) AS splits
FROM archive_files WHERE length_bytes > 0
