WITH flagged AS MATERIALIZED (SELECT * FROM {{_flags_of_records}}),
months AS (
  SELECT unnest(generate_series(date_trunc('month', make_timestamp(min(timestamp) * 1000000)),
                                date_trunc('month', make_timestamp(max(timestamp) * 1000000)), INTERVAL 1 MONTH)) AS m
  FROM flagged
), patients AS (
  SELECT m, patientId, arg_max({'b': high_blood_pressure, 'c': high_cholesterol, 'h': healthy}, (timestamp, id)) AS latest,
         count(*) FILTER (WHERE positive) >= 2 AS diabetes
  FROM months JOIN flagged ON timestamp < epoch(m + INTERVAL 1 MONTH)
  GROUP BY m, patientId
)
SELECT strftime(m, '%Y-%m') AS month, count(*) AS patients, count(*) FILTER (WHERE latest.b) AS high_blood_pressure,
       count(*) FILTER (WHERE latest.c) AS high_cholesterol, count(*) FILTER (WHERE diabetes) AS diabetes,
       count(*) FILTER (WHERE latest.h) AS healthy
FROM patients GROUP BY m
