"""Declared schemas of the raw, Silver and Gold issue tables."""

from pyspark.sql import types as T

ASSIGNEE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])
PERIOD = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("resolved_at", T.StringType()),
])
FIELDS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reporter", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("story_points", T.DoubleType()),
])

# Landed issue records: one row per record of an export batch.
ISSUE_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("assignee", T.ArrayType(ASSIGNEE)),
    T.StructField("timestamps", T.ArrayType(PERIOD)),
    T.StructField("fields", FIELDS),
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])
ISSUE_RECORD_COLUMNS = [f.name for f in ISSUE_RECORD.fields]

# Records parsed from raw export files.
EXPORT_RECORD = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("assignee", T.ArrayType(ASSIGNEE)),
    T.StructField("timestamps", T.ArrayType(PERIOD)),
    T.StructField("project", T.StringType()),
])
EXPORT_RECORD_COLUMNS = [f.name for f in EXPORT_RECORD.fields]

# Silver and Gold share these 13 columns, in this order.
SILVER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("assignee_id", T.StringType()),
    T.StructField("assignee_name", T.StringType()),
    T.StructField("assignee_email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("resolved_at", T.TimestampType()),
    T.StructField("resolution_hours", T.DoubleType()),
    T.StructField("resolution_days", T.DoubleType()),
    T.StructField("sla_expected_hours", T.IntegerType()),
    T.StructField("sla_met", T.BooleanType()),
])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

HOLIDAY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("localName", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("fixed", T.BooleanType()),
    T.StructField("global", T.BooleanType()),
    T.StructField("counties", T.ArrayType(T.StringType())),
    T.StructField("launchYear", T.IntegerType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])
HOLIDAY_COLUMNS = [f.name for f in HOLIDAY.fields]
