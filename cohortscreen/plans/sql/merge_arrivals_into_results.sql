SELECT * FROM {{patient_results}} WHERE recordId NOT IN (SELECT id FROM {{current_arrivals}})
UNION ALL
SELECT * FROM {{_current_results}}
