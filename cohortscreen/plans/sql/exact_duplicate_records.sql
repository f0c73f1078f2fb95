SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure,
       CAST(count(*) AS BIGINT) AS copies
FROM health_records GROUP BY ALL HAVING count(*) >= 2
