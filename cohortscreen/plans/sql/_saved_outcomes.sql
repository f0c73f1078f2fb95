WITH f AS (SELECT * FROM {{_saved_flags}}),
latest AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, recordId DESC) = 1),
pos AS (SELECT patientId, count(*) FILTER (WHERE positive) AS positives FROM f GROUP BY patientId)
SELECT count(*) AS patients,
       count(*) FILTER (WHERE l.high_blood_pressure) AS high_blood_pressure,
       count(*) FILTER (WHERE l.high_cholesterol) AS high_cholesterol,
       count(*) FILTER (WHERE l.healthy) AS healthy,
       count(*) FILTER (WHERE p.positives >= 2) AS confirmed
FROM latest l JOIN pos p USING (patientId)
