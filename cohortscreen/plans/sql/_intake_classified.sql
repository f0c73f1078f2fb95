WITH l AS (
  SELECT source_file, line_no, line,
         CASE WHEN json_valid(line) THEN line ELSE regexp_replace(line, '([{,]\s*"[^"]*")\s*(-?\d)', '\1:\2', 'g') END AS j
  FROM record_lines
  WHERE NOT regexp_full_match(line, '\s*')
), v AS (
  SELECT source_file, line_no, line, CASE WHEN json_valid(j) THEN j END AS j FROM l
), t AS (
  SELECT source_file, line_no, line, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j,
         coalesce(json_type(j) = 'OBJECT', false) AS one_object
  FROM v
), c AS (
  SELECT *,
    CASE WHEN NOT coalesce(one_object, false) THEN 'malformed'
         WHEN NOT (
           coalesce(json_type(j, '$.id'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.patientId'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.age'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.gender'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.region'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.timestamp'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.glucoseLvl'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.heartRate'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.bloodPressure'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.cholesterol.total'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.cholesterol.ldl'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.cholesterol.hdl'), 'NULL') <> 'NULL'
           AND coalesce(json_type(j, '$.cholesterol.triglycerides'), 'NULL') <> 'NULL') THEN 'missing_field'
         WHEN NOT (
           json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL AND json_type(j, '$.patientId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.patientId') AS BIGINT) IS NOT NULL AND json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.age') AS BIGINT) IS NOT NULL
           AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) IS NOT NULL AND json_type(j, '$.glucoseLvl') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.glucoseLvl') AS BIGINT) IS NOT NULL AND json_type(j, '$.heartRate') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.heartRate') AS BIGINT) IS NOT NULL
           AND json_type(j, '$.gender') = 'VARCHAR' AND json_type(j, '$.region') = 'VARCHAR' AND json_type(j, '$.bloodPressure') = 'VARCHAR'
           AND json_type(j, '$.cholesterol.total') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.cholesterol.total') AS BIGINT) IS NOT NULL AND json_type(j, '$.cholesterol.ldl') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.cholesterol.ldl') AS BIGINT) IS NOT NULL
           AND json_type(j, '$.cholesterol.hdl') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.cholesterol.hdl') AS BIGINT) IS NOT NULL AND json_type(j, '$.cholesterol.triglycerides') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.cholesterol.triglycerides') AS BIGINT) IS NOT NULL
           AND CAST(json_extract(j, '$.cholesterol.total') AS BIGINT) BETWEEN -2147483648 AND 2147483647
           AND CAST(json_extract(j, '$.cholesterol.ldl') AS BIGINT) BETWEEN -2147483648 AND 2147483647
           AND CAST(json_extract(j, '$.cholesterol.hdl') AS BIGINT) BETWEEN -2147483648 AND 2147483647
           AND CAST(json_extract(j, '$.cholesterol.triglycerides') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN 'bad_type'
         WHEN NOT (
           regexp_full_match(json_extract_string(j, '$.bloodPressure'), '[+-]?[0-9]+/[+-]?[0-9]+/*')
           AND coalesce(TRY_CAST(regexp_extract(json_extract_string(j, '$.bloodPressure'), '^([+-]?[0-9]+)/', 1) AS INTEGER) > 0, false)
           AND coalesce(TRY_CAST(regexp_extract(json_extract_string(j, '$.bloodPressure'), '/([+-]?[0-9]+)/*$', 1) AS INTEGER) > 0, false))
           THEN 'bad_blood_pressure'
         WHEN NOT (CAST(json_extract(j, '$.cholesterol.total') AS BIGINT) > 0 AND CAST(json_extract(j, '$.cholesterol.ldl') AS BIGINT) > 0
                   AND CAST(json_extract(j, '$.cholesterol.hdl') AS BIGINT) > 0
                   AND CAST(json_extract(j, '$.cholesterol.triglycerides') AS BIGINT) > 0) THEN 'bad_cholesterol'
         WHEN NOT (CAST(json_extract(j, '$.glucoseLvl') AS BIGINT) > 0) THEN 'bad_glucose'
    END AS reason
  FROM t
)
SELECT source_file, line_no, line, j, reason FROM c
