WITH latest AS (
  SELECT patientId, id AS latest_id, region, timestamp AS last_visit FROM health_records
  QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) = 1
), newest AS (SELECT max(timestamp) AS t FROM health_records)
SELECT patientId, latest_id, region, last_visit
FROM latest, newest
WHERE last_visit < newest.t - 365 * 86400
