SELECT id, patientId, timestamp, previous_status, status
FROM (SELECT *, lag(status) OVER (PARTITION BY patientId ORDER BY timestamp, id) AS previous_status FROM {{_pressure_grades}})
WHERE previous_status IS NOT NULL
