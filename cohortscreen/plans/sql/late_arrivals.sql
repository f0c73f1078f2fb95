SELECT arrived_at, id, patientId, timestamp, lateness
FROM (SELECT *, epoch_us(arrived_at) // 1000000 - timestamp AS lateness FROM record_arrivals)
WHERE timestamp IS NOT NULL AND lateness > 86400
