"""Smoothed pressure per client on a stream, written once late readings can no longer change it.

The average of a reading takes the three readings before and after it in its client's time order.  A reading may arrive up to
``delay_days`` after its time, counted from the newest delivery so far.  So an average is final once the third reading after
it is older than that; it then equals the average over the whole table.  The last readings of a client wait for later ones.

A reading that comes even later can't take part any more.  It is written with a NULL average, so that none is lost and such
cases can be counted.

Between batches only the readings that wait, and the few before them that their averages need, are kept.  A batch that is
repeated after a stop starts from the same stored readings and is written once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.cleaning import drop_incomplete, type_readings
from meterwatch.operators.smoothing import over_neighbours
from meterwatch.session import stage
from meterwatch.streaming.runs import add_run, complete_runs, read_runs, widest

#: Readings on either side of the one in the middle.
SIDE = 3

WAITING = "client string, ts timestamp_ntz, reading_id bigint, pressure double, written boolean"
CLOCK = "newest timestamp_ntz"
AVERAGES = "reading_id bigint, client string, pressure_smooth double"


def _newest(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("newest").alias("newest"))


def smooth_batch(batch: DataFrame, number: int, root: str, delay_days: int) -> None:
    """Write the averages that the batch makes final, and keep what later ones need."""
    spark, delay = batch.sparkSession, dt.timedelta(days=delay_days)
    waiting = complete_runs(spark, f"{root}/waiting")
    if (number, number) in waiting:
        return
    before = _newest(read_runs(spark, widest(complete_runs(spark, f"{root}/clock"), 0, number - 1), CLOCK)).first()[0]
    arrived = batch.agg(F.max("delivered_at")).first()[0]
    newest = max((t for t in (before, arrived) if t), default=None)

    def older(time: str, than: dt.datetime | None):
        return F.coalesce(F.col(time) <= F.lit(than and than - delay).cast("timestamp_ntz"), F.lit(False))

    readings = drop_incomplete(type_readings(batch), keep=["client", "ts", "reading_id", "pressure"])
    last = [waiting[max(run for run in waiting if run[1] < number)]] if any(run[1] < number for run in waiting) else []
    rows = read_runs(spark, last, WAITING).unionByName(readings.where(~older("ts", before)).withColumn("written", F.lit(False)))
    rows = over_neighbours(
        rows,
        lambda w: {
            "pressure_smooth": F.avg("pressure").over(w.rowsBetween(-SIDE, SIDE)),
            "_last": F.lead("ts", SIDE).over(w),  # the last reading of the average
            "_beyond": F.lead("ts", 2 * SIDE).over(w),  # the same for the last average that needs this reading
        },
        ["ts", "reading_id"], ["client"], SIDE, 2 * SIDE,
    )
    rows = stage(rows.withColumn("_final", older("_last", newest)), "smoothed")
    late = readings.where(older("ts", before)).select("reading_id", "client", F.lit(None).cast("double").alias("pressure_smooth"))
    final = rows.where("_final and not written").select("reading_id", "client", "pressure_smooth")
    add_run(final.unionByName(late), number, f"{root}/averages", AVERAGES)
    add_run(spark.createDataFrame([(newest,)], CLOCK), number, f"{root}/clock", CLOCK, _newest)
    kept = rows.where(~older("_beyond", newest)).withColumn("written", F.col("written") | F.col("_final"))
    add_run(kept.select("client", "ts", "reading_id", "pressure", "written"), number, f"{root}/waiting", WAITING)


def stream_moving_average(arrivals: DataFrame, root: str, delay_days: int, available_now: bool = True) -> StreamingQuery:
    """Smooth delivered readings as they arrive; averages, waiting readings and the stream's progress are kept under ``root``."""
    writer = arrivals.writeStream.option("checkpointLocation", f"{root}/progress")
    writer = writer.foreachBatch(lambda batch, number: smooth_batch(batch, number, root, delay_days))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def final_averages(spark: SparkSession, root: str) -> DataFrame:
    """All averages written so far."""
    return read_runs(spark, widest(complete_runs(spark, f"{root}/averages")), AVERAGES)
