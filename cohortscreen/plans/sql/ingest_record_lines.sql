SELECT * FROM {{_intake_records}}
