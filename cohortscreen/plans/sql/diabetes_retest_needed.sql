SELECT patientId,
       max(id) FILTER (WHERE glucoseLvl >= 126) AS positive_id,
       max(timestamp) FILTER (WHERE glucoseLvl >= 126) AS positive_at,
       max(timestamp) AS last_visit_at
FROM health_records GROUP BY patientId
HAVING count(*) FILTER (WHERE glucoseLvl >= 126) = 1
