SELECT * FROM saved_results
QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, recordId DESC) = 1
