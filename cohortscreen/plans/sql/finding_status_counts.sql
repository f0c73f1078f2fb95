SELECT name, status, CAST(count(*) AS BIGINT) AS records
FROM {{all_findings}}
GROUP BY name, status
