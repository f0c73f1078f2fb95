WITH saved_results AS (SELECT * FROM {{patient_results}})
SELECT * FROM {{population_summary}}
