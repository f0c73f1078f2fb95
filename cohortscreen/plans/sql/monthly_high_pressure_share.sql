WITH p AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m') AS month,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
  FROM health_records
)
SELECT month, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE s >= 140 OR d >= 90) AS BIGINT) AS high_pressure,
       CAST(count(*) FILTER (WHERE s >= 140 OR d >= 90) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM p GROUP BY month
