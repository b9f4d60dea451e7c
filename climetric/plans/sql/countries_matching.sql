, c AS (SELECT DISTINCT country_code, country_name FROM countries), counts AS (
  SELECT c.country_code, c.country_name,
         (SELECT count(*) FROM station_set s WHERE substring(s.station_id, 1, 2) = c.country_code) AS station_count
  FROM c WHERE contains(c.country_name, 'United States')
)
SELECT country_code, country_name, station_count,
       CAST((SELECT sum(station_count) FROM counts) AS BIGINT) AS total_station_count
FROM counts
