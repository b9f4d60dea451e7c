-- Parsed views of the archive's tables, shared by every job's reference SQL.
WITH typed AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
              THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
         element, value, measurement_flag, quality_flag, source_flag, observation_time,
         source_file
  FROM observations
), parsed_stations AS (
  SELECT nullif(trim(substring(line_text, 1, 11), ' '), '') AS station_id,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 13, 8), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(nullif(trim(substring(line_text, 13, 8), ' '), '') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 22, 9), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(nullif(trim(substring(line_text, 22, 9), ' '), '') AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 32, 6), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(nullif(trim(substring(line_text, 32, 6), ' '), '') AS DOUBLE) END AS elevation,
         nullif(trim(substring(line_text, 39, 2), ' '), '') AS state_code,
         nullif(trim(substring(line_text, 42, 30), ' '), '') AS station_name,
         nullif(trim(substring(line_text, 73, 3), ' '), '') AS gsn_flag,
         nullif(trim(substring(line_text, 77, 3), ' '), '') AS hcn_crn_flag,
         nullif(trim(substring(line_text, 81, 5), ' '), '') AS wmo_id,
         line_text
  FROM station_lines
), station_set AS (
  SELECT station_id, latitude, longitude, elevation, state_code, station_name, gsn_flag,
         hcn_crn_flag, wmo_id
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_text) AS rn
        FROM parsed_stations WHERE station_id IS NOT NULL) s
  WHERE rn = 1
), countries AS (
  SELECT nullif(trim(substring(line_text, 1, 2), ' '), '') AS country_code,
         nullif(trim(substring(line_text, 4, 47), ' '), '') AS country_name
  FROM country_lines
), states AS (
  SELECT nullif(trim(substring(line_text, 1, 2), ' '), '') AS state_code,
         nullif(trim(substring(line_text, 4, 47), ' '), '') AS state_name
  FROM state_lines
), inventory AS (
  SELECT nullif(trim(substring(line_text, 1, 11), ' '), '') AS station_id,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 13, 8), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(nullif(trim(substring(line_text, 13, 8), ' '), '') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 22, 9), ' '), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(nullif(trim(substring(line_text, 22, 9), ' '), '') AS DOUBLE) END AS longitude,
         nullif(trim(substring(line_text, 32, 4), ' '), '') AS element,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 37, 4), ' '), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(substring(line_text, 37, 4), ' '), '') AS INTEGER) END AS first_year,
         CASE WHEN regexp_full_match(nullif(trim(substring(line_text, 42, 4), ' '), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(trim(substring(line_text, 42, 4), ' '), '') AS INTEGER) END AS last_year
  FROM inventory_lines
), element_summary AS (
  SELECT station_id,
         CAST(len(list_intersect(element_set, ['PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'])) AS INTEGER) AS core_element_count,
         CAST(len(element_set) AS INTEGER) AS element_count,
         CAST(len(element_set) - len(list_intersect(element_set, ['PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'])) AS INTEGER) AS other_element_count,
         element_set, first_active_year, last_active_year
  FROM (SELECT station_id,
               list_sort(coalesce(list(DISTINCT element) FILTER (WHERE element IS NOT NULL), [])) AS element_set,
               CAST(min(first_year) AS INTEGER) AS first_active_year,
               CAST(max(last_year) AS INTEGER) AS last_active_year
        FROM inventory WHERE station_id IS NOT NULL GROUP BY station_id) g
), country_names AS (
  SELECT country_code, min(country_name) AS country_name FROM countries
  WHERE country_code IS NOT NULL GROUP BY country_code
), state_names AS (
  SELECT state_code, min(state_name) AS state_name FROM states
  WHERE state_code IS NOT NULL GROUP BY state_code
), enriched AS (
  SELECT s.station_id, s.latitude, s.longitude, s.elevation, s.state_code, s.station_name,
         s.gsn_flag, s.hcn_crn_flag, s.wmo_id,
         substring(s.station_id, 1, 2) AS country_code, c.country_name, st.state_name,
         e.core_element_count, e.element_count, e.other_element_count, e.element_set,
         e.first_active_year, e.last_active_year
  FROM station_set s
  LEFT JOIN country_names c ON substring(s.station_id, 1, 2) = c.country_code
  LEFT JOIN state_names st ON s.state_code = st.state_code
  LEFT JOIN element_summary e ON s.station_id = e.station_id
), typed_obs AS (
  SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag,
         observation_time
  FROM typed
), day_elements AS (
  SELECT station_id, obs_date, bool_or(element = 'TMIN') AS has_tmin, bool_or(element = 'TMAX') AS has_tmax
  FROM typed WHERE element IN ('TMIN', 'TMAX') GROUP BY station_id, obs_date
)
, good_readings AS (
  SELECT station_id, obs_date, element, value
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element
          ORDER BY TRY_CAST(regexp_extract(source_file, '^([0-9]+)\.csv\.gz$', 1) AS BIGINT) DESC NULLS LAST,
                   value ASC NULLS FIRST, measurement_flag ASC NULLS FIRST, quality_flag ASC NULLS FIRST,
                   source_flag ASC NULLS FIRST, observation_time ASC NULLS FIRST) AS rn
        FROM typed WHERE obs_date IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) v
  WHERE rn = 1 AND quality_flag IS NULL AND value <> -9999
)
