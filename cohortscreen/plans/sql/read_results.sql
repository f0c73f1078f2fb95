SELECT patientId, recordId, timestamp, healthResults FROM saved_results
