WITH stored AS MATERIALIZED (SELECT * FROM {{_patient_flags}}),
current AS MATERIALIZED (SELECT * FROM {{current_arrivals}}),
corrected AS MATERIALIZED (
  WITH health_records AS (
    SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
    FROM main.health_records WHERE id NOT IN (SELECT id FROM current)
    UNION ALL
    SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
    FROM current WHERE id IN (SELECT id FROM main.health_records)
  )
  SELECT * FROM {{_patient_flags}}
)
SELECT patientId, outcome, before, after
FROM (
  SELECT patientId, 'high_blood_pressure' AS outcome, b.high_blood_pressure AS before, a.high_blood_pressure AS after
  FROM stored b FULL JOIN corrected a USING (patientId)
  UNION ALL SELECT patientId, 'high_cholesterol', b.high_cholesterol, a.high_cholesterol FROM stored b FULL JOIN corrected a USING (patientId)
  UNION ALL SELECT patientId, 'healthy', b.healthy, a.healthy FROM stored b FULL JOIN corrected a USING (patientId)
  UNION ALL SELECT patientId, 'confirmed_diabetes', b.confirmed_diabetes, a.confirmed_diabetes FROM stored b FULL JOIN corrected a USING (patientId)
)
WHERE before IS DISTINCT FROM after
