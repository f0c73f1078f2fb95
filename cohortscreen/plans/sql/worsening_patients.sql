WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) AS n FROM {{_pressure_grades}}
), pairs AS (
  SELECT patientId,
         max(status) FILTER (WHERE n = 2) AS previous_status, max(severity) FILTER (WHERE n = 2) AS previous_severity,
         max(status) FILTER (WHERE n = 1) AS latest_status, max(severity) FILTER (WHERE n = 1) AS latest_severity,
         max(id) FILTER (WHERE n = 1) AS latest_id
  FROM ranked WHERE n <= 2 GROUP BY patientId
)
SELECT patientId, previous_status, latest_status, latest_id FROM pairs
WHERE previous_status IS NOT NULL AND latest_severity > previous_severity
