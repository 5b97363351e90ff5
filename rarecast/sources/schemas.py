"""Declared schemas of the input tables.

Inputs are always read with a declared schema, never inferred, so a job
fails loudly on a changed source and the scan reads only typed columns.
"""

from pyspark.sql import types as T

S = T.StringType()

TEST_RUNS = T.StructType([
    T.StructField("serial_number", S),
    T.StructField("test_result", S),
    T.StructField("test_start_time", S),
    T.StructField("version", S),
    T.StructField("line", S),
    T.StructField("machine", S),
    T.StructField("slot", S),
    T.StructField("items", T.MapType(S, S, True)),
    T.StructField("hour", S),
    T.StructField("model", S),
    T.StructField("station", S),
])

STATION_VISITS = T.StructType([
    T.StructField("wip_no", S),
    T.StructField("test_time", S),
    T.StructField("test_hour", S),
    T.StructField("is_test_fail", S),
    T.StructField("symptom_code", S),
    T.StructField("symptom_code_first", S),
    T.StructField("factory", S),
    T.StructField("station", S),
    T.StructField("station_code", S),
    T.StructField("line", S),
    T.StructField("machine", S),
    T.StructField("line_type", S),
    T.StructField("test_times", T.IntegerType()),
    T.StructField("rankno", T.IntegerType()),
    T.StructField("fail_count", T.IntegerType()),
    T.StructField("test_result", S),
    T.StructField("symptom", S),
    T.StructField("day", S),
    T.StructField("model", S),
])

ASSEMBLY_SCANS = T.StructType([
    T.StructField("mlb_sn", S),
    T.StructField("model", S),
    T.StructField("day", S),
])

REPAIR_RECORDS = T.StructType([
    T.StructField("serial_number", S),
    T.StructField("namec", S),
    T.StructField("station_code", S),
    T.StructField("add_date", S),
    T.StructField("emp", S),
    T.StructField("station_type", S),
    T.StructField("fail_location", S),
    T.StructField("check_in_code", S),
    T.StructField("desce", S),
    T.StructField("other", S),
    T.StructField("day", S),
    T.StructField("disposition", S),
    T.StructField("subsystem", S),
])

TEXT_LINES = T.StructType([T.StructField("line", S)])

AD_LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", S),
])

SPARSE_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("line", S),
])

RETURN_MODEL_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("item", S),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

TABLES = {
    "test_runs": TEST_RUNS,
    "station_visits": STATION_VISITS,
    "assembly_scans": ASSEMBLY_SCANS,
    "repair_records": REPAIR_RECORDS,
    "fct_extract_lines": TEXT_LINES,
    "ad_log_lines": AD_LOG_LINES,
    "sparse_points": SPARSE_POINTS,
    "return_model_terms": RETURN_MODEL_TERMS,
}
