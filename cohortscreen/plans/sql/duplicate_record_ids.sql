WITH rows_ AS (
  SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure, count(*) AS copies
  FROM health_records GROUP BY ALL
)
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT patientId) AS BIGINT) AS patients
FROM rows_ GROUP BY id HAVING count(*) >= 2
