, b AS (SELECT min(first_active_year) AS lo, max(last_active_year) AS hi FROM enriched),
years AS (SELECT CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM b WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT y.year, (SELECT count(*) FROM enriched e WHERE e.first_active_year <= y.year AND e.last_active_year >= y.year) AS active_stations
FROM years y
