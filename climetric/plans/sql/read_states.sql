SELECT state_code, state_name FROM states
