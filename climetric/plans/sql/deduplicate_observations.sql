SELECT DISTINCT * FROM typed_obs
