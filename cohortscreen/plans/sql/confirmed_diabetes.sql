SELECT patientId, CAST(count(*) AS BIGINT) AS positives FROM {{diabetes_positive}} GROUP BY patientId HAVING count(*) >= 2
