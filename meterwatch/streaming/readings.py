"""Streaming jobs over delivered meter rows: cleaning, running stage counts and band labels.

Each job is the batch operator applied to a file stream, written with a checkpoint so that a
stop and restart neither loses nor repeats rows.  None needs state except the running counts;
the holiday flag uses each row's own year's rules, so its value never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.functions.parsing import is_present
from meterwatch.operators.bands import band_label
from meterwatch.operators.cleaning import drop_incomplete, type_readings, valid_condition
from meterwatch.operators.holidays import calendar_parts, holiday_flag
from meterwatch.schemas import MEASURES

CLEAN_COLUMNS = ["reading_id", "client", "ts", *MEASURES, "month", "year", "day", "is_holiday"]


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid readings with month, year, day key and holiday flag (works on batch or stream)."""
    valid = drop_incomplete(type_readings(raw))
    return holiday_flag(calendar_parts(valid)).select(*CLEAN_COLUMNS)


def stream_clean_readings(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned, enriched readings to a Parquet sink as files arrive."""
    return _start(clean_readings(raw_stream), sink, checkpoint, available_now)


def stream_band_label(
    raw_stream: DataFrame,
    bands: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Label arriving valid readings against client bands fixed before the stream starts.

    ``bands`` is a static table (stored once beforehand); the stream-static left join keeps
    clients without bands as 'Normal'.
    """
    valid = drop_incomplete(type_readings(raw_stream))
    labelled = band_label(valid, bands).select(
        "reading_id", "client", "volume", "p10", "p90", "anomaly_label", "anomaly_flag"
    )
    return _start(labelled, sink, checkpoint, available_now)


def running_stage_counts(raw_stream: DataFrame) -> DataFrame:
    """Stateful per-file counts of rows loaded and rows valid."""
    typed = type_readings(raw_stream)
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(valid_condition(("client", "ts", *MEASURES))).alias("valid"),
    ).withColumn("dropped", F.col("loaded") - F.col("valid"))


def stream_stage_counts(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep running per-file counts; each micro-batch appends the files it changed.

    The aggregation state lives in the checkpoint.  Every batch writes its updated rows under
    its own ``batch_id`` partition (a replayed batch rewrites only that partition), so the
    latest row of each file is its current count.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    writer = (
        running_stage_counts(raw_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_stage_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of each file from a running-counts sink."""
    from pyspark.sql import Window

    df = spark.read.parquet(sink)
    w = Window.partitionBy("source_file").orderBy(F.desc("batch_id"))
    return (
        df.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("source_file", "loaded", "valid", "dropped")
    )


__all__ = ["clean_readings", "stream_clean_readings", "stream_band_label", "stream_stage_counts",
           "current_stage_counts", "running_stage_counts", "is_present"]
