SELECT *, CAST(year(obs_date) AS INTEGER) AS year FROM typed_obs
