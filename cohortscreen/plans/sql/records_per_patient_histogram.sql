SELECT visits, CAST(count(*) AS BIGINT) AS patients
FROM (SELECT patientId, CAST(count(*) AS BIGINT) AS visits FROM health_records GROUP BY patientId)
GROUP BY visits
