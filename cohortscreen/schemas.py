"""Fixed schemas of the tables the screening jobs read and write.

Field names keep their camelCase spelling because they are the JSON file format of
intake records and saved results.
"""

from pyspark.sql import types as T

CHOLESTEROL = T.StructType(
    [
        T.StructField("total", T.IntegerType()),
        T.StructField("ldl", T.IntegerType()),
        T.StructField("hdl", T.IntegerType()),
        T.StructField("triglycerides", T.IntegerType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("patientId", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("glucoseLvl", T.LongType()),
        T.StructField("cholesterol", CHOLESTEROL),
        T.StructField("heartRate", T.LongType()),
        T.StructField("bloodPressure", T.StringType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
LIPID_FIELDS = [f.name for f in CHOLESTEROL.fields]

FINDING = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("interpretation", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("patientId", T.LongType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("healthResults", T.ArrayType(FINDING)),
    ]
)

RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

ARRIVAL_SCHEMA = T.StructType([T.StructField("arrived_at", T.TimestampType())] + RECORD_SCHEMA.fields)

ARRIVAL_COLUMNS = [f.name for f in ARRIVAL_SCHEMA.fields]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
