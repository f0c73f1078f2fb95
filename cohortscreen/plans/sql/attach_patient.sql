SELECT r.patientId, g.recordId, r.timestamp, g.healthResults
FROM {{findings_by_record}} g
JOIN health_records r ON r.id = g.recordId
