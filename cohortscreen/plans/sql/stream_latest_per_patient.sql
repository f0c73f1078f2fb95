SELECT * FROM {{current_arrivals}}
QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) = 1
