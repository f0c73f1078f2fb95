SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE
         TRY_CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) >= 180 OR
         TRY_CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) >= 110) AS BIGINT) AS crisis
FROM {{current_arrivals}}
GROUP BY 1
