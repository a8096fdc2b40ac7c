"""A stored table of current readings that delivered files keep up to date.

A reading is a row of a sheet: one file, client and row number.  Re-sent and corrected rows are versions of it, and the
one delivered last is current.

The table is stored as runs of batches (see ``runs``), each with its readings, their newest version and the number of
versions.  These can be merged in any order, so neither the split of the arrivals nor their order matters, and an older
version that comes late changes the count only.  The stream's progress lies in the same folder, because the numbers of
batches only make sense with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.cleaning import drop_incomplete, type_readings
from meterwatch.schemas import MEASURES
from meterwatch.streaming.runs import add_run, complete_runs, read_runs, widest

KEY = ["file", "client", "sheet_row"]
VERSION = ["delivered_at", "reading_id", "ts", *MEASURES]
SCHEMA = (
    "file string, client string, sheet_row int, reading_id bigint, ts timestamp_ntz, pressure double, temperature double, "
    "volume double, delivered_at timestamp_ntz, versions bigint"
)


def merged(versions: DataFrame) -> DataFrame:
    """One row per reading: its newest version, the higher id if two came together, and the sum of ``versions``."""
    newest = versions.groupBy(*KEY).agg(F.max(F.struct(*VERSION)).alias("_newest"), F.sum("versions").alias("versions"))
    return newest.select(*KEY, "_newest.*", "versions").select(*[f.split()[0] for f in SCHEMA.split(", ")])


def delivered_file() -> Column:
    """The file of a row; a re-sent file counts as the one that it repeats."""
    return F.regexp_replace("source_file", r"_resend\.xlsx\z", ".xlsx")


def reading_versions(raw: DataFrame) -> DataFrame:
    """Valid rows as single versions."""
    valid = drop_incomplete(type_readings(raw), keep=None)
    return valid.select(delivered_file().alias("file"), "client", "sheet_row", *VERSION, F.lit(1).cast("bigint").alias("versions"))


def store_batch(batch: DataFrame, number: int, root: str) -> None:
    """Add the arrivals of one batch to the table, and merge runs that are due."""
    add_run(merged(reading_versions(batch)), number, root, SCHEMA, merged)


def merge_deliveries(arrivals: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table under ``root`` up to date with a stream of delivered rows."""
    writer = arrivals.writeStream.option("checkpointLocation", f"{root}/progress").foreachBatch(lambda batch, number: store_batch(batch, number, root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """The table's rows: the newest version of each reading and how many versions there were."""
    runs = widest(complete_runs(spark, root))
    stored = read_runs(spark, runs, SCHEMA)
    return merged(stored) if len(runs) > 1 else stored
