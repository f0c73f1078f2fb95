SELECT previous_status, status, CAST(count(*) AS BIGINT) AS transitions
FROM {{pressure_grade_changes}}
GROUP BY previous_status, status
