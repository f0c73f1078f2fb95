WITH pos AS (
  SELECT patientId, timestamp, row_number() OVER (PARTITION BY patientId ORDER BY timestamp, id) AS n,
         count(*) OVER (PARTITION BY patientId) AS positives
  FROM health_records WHERE glucoseLvl >= 126
)
SELECT patientId,
       max(timestamp) FILTER (WHERE n = 1) AS first_positive_at,
       max(timestamp) FILTER (WHERE n = 2) AS confirmed_at,
       CAST(max(positives) AS BIGINT) AS positives
FROM pos GROUP BY patientId HAVING max(positives) >= 2
