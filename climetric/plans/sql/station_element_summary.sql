SELECT * FROM element_summary
