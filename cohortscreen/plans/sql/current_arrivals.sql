SELECT * FROM {{_valid_arrivals}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
