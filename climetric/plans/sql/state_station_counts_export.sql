, st AS (SELECT DISTINCT state_code, state_name FROM states)
SELECT st.state_code, st.state_name, count(*) AS station_count
FROM st JOIN station_set s ON s.state_code = st.state_code
GROUP BY st.state_code, st.state_name
