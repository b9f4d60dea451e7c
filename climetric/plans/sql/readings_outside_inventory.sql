, claims AS (
  SELECT DISTINCT station_id, element, first_year, last_year FROM inventory
  WHERE station_id IS NOT NULL AND element IS NOT NULL AND first_year <= last_year
)
SELECT t.*, CAST((SELECT min(greatest(c.first_year - year(t.obs_date), year(t.obs_date) - c.last_year, 0)) FROM claims c
                  WHERE c.station_id = t.station_id AND c.element = t.element) AS INTEGER) AS years_off
FROM typed_obs t
WHERE t.obs_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM claims c WHERE c.station_id = t.station_id AND c.element = t.element AND year(t.obs_date) BETWEEN c.first_year AND c.last_year)
