SELECT source_file, line_no,
       CAST(json_extract(j, '$.id') AS BIGINT) AS id,
       CAST(json_extract(j, '$.patientId') AS BIGINT) AS patientId,
       CAST(json_extract(j, '$.age') AS BIGINT) AS age,
       json_extract_string(j, '$.gender') AS gender,
       json_extract_string(j, '$.region') AS region,
       CAST(json_extract(j, '$.timestamp') AS BIGINT) AS timestamp,
       CAST(json_extract(j, '$.glucoseLvl') AS BIGINT) AS glucoseLvl,
       {'total': CAST(json_extract(j, '$.cholesterol.total') AS INTEGER),
        'ldl': CAST(json_extract(j, '$.cholesterol.ldl') AS INTEGER),
        'hdl': CAST(json_extract(j, '$.cholesterol.hdl') AS INTEGER),
        'triglycerides': CAST(json_extract(j, '$.cholesterol.triglycerides') AS INTEGER)} AS cholesterol,
       CAST(json_extract(j, '$.heartRate') AS BIGINT) AS heartRate,
       json_extract_string(j, '$.bloodPressure') AS bloodPressure
FROM {{_intake_classified}} WHERE reason IS NULL
