SELECT CAST(count(DISTINCT patientId) AS BIGINT) AS patients FROM saved_results
