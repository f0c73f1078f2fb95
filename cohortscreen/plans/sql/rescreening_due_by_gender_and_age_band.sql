WITH latest AS (
  SELECT gender, age, timestamp FROM health_records
  QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) = 1
), newest AS (SELECT max(timestamp) AS t FROM health_records)
SELECT gender, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE latest.timestamp < newest.t - 365 * 86400) AS BIGINT) AS due
FROM latest, newest
GROUP BY ALL
