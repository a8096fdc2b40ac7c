"""Rows that cleaning drops, with reasons, and the readings that no other delivery of them has made good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.parsing import cast_number, is_present, parse_timestamp
from meterwatch.schemas import MEASURES
from meterwatch.streaming.merging import KEY, delivered_file


def with_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows as delivered, with the names of the cells that hold no value in ``reasons``; empty for valid rows."""
    missing = {"ts": parse_timestamp("ts").isNull(), **{m: ~is_present(cast_number(m)) for m in MEASURES}}
    return raw.withColumn("reasons", F.concat_ws(",", *[F.when(bad, F.lit(name)) for name, bad in missing.items()]))


def rejected_readings(marked: DataFrame) -> DataFrame:
    """Readings of which no version is valid, with the newest version's reasons, from rows of ``with_reasons``."""
    versions = marked.select(delivered_file().alias("file"), "client", "sheet_row", "delivered_at", "reading_id", "reasons")
    newest = F.max(F.struct("delivered_at", "reading_id", "reasons")).alias("_newest")
    readings = versions.groupBy(*KEY).agg(newest, F.count(F.lit(1)).alias("versions"), F.count_if(F.col("reasons") == "").alias("_valid"))
    return readings.where("_valid = 0").select(*KEY, "_newest.reading_id", "_newest.delivered_at", "_newest.reasons", "versions")
