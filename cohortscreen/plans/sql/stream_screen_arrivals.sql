SELECT * FROM {{_current_results}}
