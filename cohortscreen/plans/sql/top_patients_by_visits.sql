SELECT patientId, CAST(count(*) AS BIGINT) AS visits, min(timestamp) AS first_visit, max(timestamp) AS last_visit
FROM health_records GROUP BY patientId
ORDER BY visits DESC, patientId ASC LIMIT 100
