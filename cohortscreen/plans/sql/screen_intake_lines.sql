WITH health_records AS (SELECT * EXCLUDE (source_file, line_no) FROM {{_intake_records}}),
saved_results AS (SELECT * FROM {{patient_results}})
SELECT * FROM {{population_summary}}
