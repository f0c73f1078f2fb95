SELECT source_file, reason, CAST(count(*) AS BIGINT) AS lines
FROM {{_intake_classified}} WHERE reason IS NOT NULL
GROUP BY source_file, reason
