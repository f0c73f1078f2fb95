WITH current AS MATERIALIZED (SELECT * FROM {{current_arrivals}}),
health_records AS (
  SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
  FROM main.health_records WHERE id NOT IN (SELECT id FROM current)
  UNION ALL
  SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
  FROM {{_intake_records}} WHERE id NOT IN (SELECT id FROM current)
  UNION ALL
  SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure FROM current
), saved_results AS MATERIALIZED (SELECT * FROM {{patient_results}}),
flags AS (SELECT * FROM {{_patient_flags}})
SELECT (SELECT count(*) FROM health_records) AS records, (SELECT count(*) FROM {{quarantine_record_lines}}) AS rejected_lines,
       (SELECT count(*) FROM record_arrivals) - (SELECT count(*) FROM {{_valid_arrivals}}) AS rejected_messages,
       count(*) AS patients, count(*) FILTER (WHERE high_blood_pressure) AS high_blood_pressure,
       count(*) FILTER (WHERE high_cholesterol) AS high_cholesterol, count(*) FILTER (WHERE confirmed_diabetes) AS diabetes,
       count(*) FILTER (WHERE healthy) AS healthy, (SELECT report FROM {{population_summary}}) AS report
FROM flags
