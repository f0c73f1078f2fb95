WITH health_records AS (SELECT * FROM {{current_arrivals}})
SELECT * FROM {{patient_results}}
