WITH m AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(arrived_at) // 86400000000 AS INTEGER) AS day,
         timestamp, epoch_us(arrived_at) // 1000000 - timestamp AS lateness
  FROM record_arrivals
), ranked AS (
  SELECT day, lateness, row_number() OVER (PARTITION BY day ORDER BY lateness) AS r, count(*) OVER (PARTITION BY day) AS n
  FROM m WHERE lateness IS NOT NULL
), med AS (
  SELECT day, lateness AS median_lateness FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT m.day, CAST(count(*) AS BIGINT) AS messages, CAST(count(m.timestamp) AS BIGINT) AS timed,
       any_value(med.median_lateness) AS median_lateness, max(m.lateness) AS max_lateness
FROM m LEFT JOIN med USING (day)
GROUP BY m.day
