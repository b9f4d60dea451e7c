, c AS (SELECT DISTINCT country_code, country_name FROM countries)
SELECT c.country_code, c.country_name,
       (SELECT count(*) FROM station_set s WHERE substring(s.station_id, 1, 2) = c.country_code) AS station_count
FROM c
