"""Declared schemas of the raw inputs and of every layer the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEASURES = ("pressure", "temperature", "volume")

METER_READINGS = StructType(
    [
        StructField("reading_id", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("sheet_row", IntegerType(), False),
        StructField("client", StringType(), False),
        StructField("ts", StringType()),
        StructField("pressure", StringType()),
        StructField("temperature", StringType()),
        StructField("volume", StringType()),
        StructField("note", StringType()),
        StructField("delivered_at", TimestampNTZType(), False),
    ]
)

WORKBOOK_FILES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modified_at", TimestampNTZType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("content", BinaryType(), False),
    ]
)

SCORE_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("sent_at", TimestampNTZType()),
        StructField("channel", StringType(), False),
        StructField("body", StringType()),
    ]
)

READINGS = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("client", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("pressure", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

TRUSTED_EXTRA = [
    StructField("month", IntegerType()),
    StructField("year", IntegerType()),
    StructField("pressure_smooth", DoubleType()),
    StructField("is_holiday", BooleanType()),
    StructField("p10", DoubleType()),
    StructField("p90", DoubleType()),
    StructField("anomaly_label", StringType()),
    StructField("anomaly_flag", IntegerType()),
    StructField("processing_date", StringType()),
]

TRUSTED = StructType(list(READINGS.fields) + TRUSTED_EXTRA)

REFINED = StructType(
    list(TRUSTED.fields)
    + [StructField("cluster", IntegerType()), StructField("proxy_flag", IntegerType())]
)

TRUSTED_COLUMNS = [f.name for f in TRUSTED.fields]
REFINED_COLUMNS = [f.name for f in REFINED.fields]

SCALER = StructType(
    [
        StructField("features", ArrayType(StringType())),
        StructField("mean", ArrayType(DoubleType())),
        StructField("scale", ArrayType(DoubleType())),
    ]
)

CENTROIDS = StructType(
    [StructField("cluster", IntegerType()), StructField("center", ArrayType(DoubleType()))]
)

CLUSTER_BANDS = StructType(
    [StructField("cluster", IntegerType())] + [StructField(f"{m}_{b}", DoubleType()) for m in MEASURES for b in ("p10", "p90")]
)

DETECTORS = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("features", ArrayType(StringType())),
        StructField("mean", ArrayType(DoubleType())),
        StructField("scale", ArrayType(DoubleType())),
        StructField("sample_size", IntegerType()),
        StructField("contamination", DoubleType()),
        StructField("score_offset", DoubleType()),
        StructField("threshold", DoubleType()),
    ]
)

TREES = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("split", DoubleType()),
        StructField("left_node", IntegerType()),
        StructField("right_node", IntegerType()),
        StructField("n_rows", IntegerType()),
    ]
)

REPORT = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("f1", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("location", StringType()),
    ]
)
