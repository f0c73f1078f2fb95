SELECT patientId, CAST(count(*) AS BIGINT) AS positives
FROM {{current_arrivals}} WHERE glucoseLvl >= 126
GROUP BY patientId HAVING count(*) >= 2
