WITH saved_results AS (SELECT * FROM {{_current_results}})
SELECT * FROM {{population_summary}}
