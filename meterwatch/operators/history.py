"""Reports over each client's sequence of readings: late deliveries, gaps in time and anomalous episodes.

Sequences are cut by calendar day, so that a client with very many readings spreads over tasks; only
one row per client and day (or per client and delivery) is ordered over a client's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.calendar import wall_micros
from meterwatch.operators.cleaning import drop_incomplete, type_readings
from meterwatch.operators.quantiles import exact_percentiles
from meterwatch.operators.skew import join_salted, salt
from meterwatch.session import cut_lineage, stage

_EARLIER = (Window.unboundedPreceding, -1)


def _seconds(start: str, end: str):
    return (wall_micros(end) - wall_micros(start)) / F.lit(1e6)


def late_readings(raw: DataFrame) -> DataFrame:
    """Valid readings delivered after a later reading of the same client, with the delay in seconds.

    ``latest_ts`` is the client's latest time among strictly earlier deliveries.
    ``stream_delay_seconds`` measures from the latest time of any client delivered before: the delay
    that one watermark for all clients has to allow.
    """
    valid = drop_incomplete(type_readings(raw), keep=None).select("reading_id", "client", "ts", "delivered_at")
    # Far fewer rows than readings; three steps below read them, and each would parse all readings again.
    deliveries = stage(valid.groupBy("client", "delivered_at").agg(F.max("ts").alias("_max"), F.min("ts").alias("_min")), "deliveries")
    moments = deliveries.groupBy("delivered_at").agg(F.max("_max").alias("_max")).withColumn("_day", F.to_date("delivered_at"))
    days = moments.groupBy("_day").agg(F.max("_max").alias("_max"))
    days = days.select("_day", F.max("_max").over(Window.orderBy("_day").rowsBetween(*_EARLIER)).alias("_before"))
    same_day = Window.partitionBy("_day").orderBy("delivered_at").rowsBetween(*_EARLIER)
    moments = moments.withColumn("_same_day", F.max("_max").over(same_day)).join(days, "_day")
    moments = moments.select("delivered_at", F.greatest("_before", "_same_day").alias("_stream_ts"))
    of_client = Window.partitionBy("client").orderBy("delivered_at").rowsBetween(*_EARLIER)
    late = deliveries.withColumn("latest_ts", F.max("_max").over(of_client)).where("latest_ts > _min").drop("_min", "_max")
    return (
        valid.join(late.join(moments, "delivered_at"), ["client", "delivered_at"])
        .where("latest_ts > ts")
        .select(
            "reading_id", "client", "ts", "delivered_at", "latest_ts",
            _seconds("ts", "latest_ts").alias("delay_seconds"),
            _seconds("ts", "_stream_ts").alias("stream_delay_seconds"),
        )
    )


def client_gap_report(valid: DataFrame, multiple: float = 3) -> DataFrame:
    """Gaps in a client's reading times longer than ``multiple`` times its median interval.

    Repeated times count once.  Intervals are compared in whole microseconds.  Clients with fewer than
    two times, or without such a gap, give no row.
    """
    times = valid.select("client", "ts").distinct().withColumn("_day", F.to_date("ts"))
    days = times.groupBy("client", "_day").agg(F.max("ts").alias("_last"))
    days = days.select("client", "_day", F.lag("_last").over(Window.partitionBy("client").orderBy("_day")).alias("_before"))
    previous = F.lag("ts").over(Window.partitionBy("client", "_day").orderBy("ts"))
    gaps = (
        times.withColumn("_previous", previous)
        .join(days, ["client", "_day"])
        .select("client", F.coalesce("_previous", "_before").alias("gap_start"), F.col("ts").alias("gap_end"))
        .where("gap_start is not null")
    )
    gaps = cut_lineage(gaps.withColumn("_us", (wall_micros("gap_end") - wall_micros("gap_start")).cast("double")))
    medians = exact_percentiles(gaps, ["client"], "_us", {"_median": 0.5})
    return (
        join_salted(gaps.withColumn("_salt", salt(gaps, ["client", "gap_start"])), medians, ["client"])
        .where(F.col("_us") > F.col("_median") * multiple)
        .select(
            "client", "gap_start", "gap_end",
            (F.col("_us") / 1e6).alias("gap_seconds"),
            (F.col("_median") / 1e6).alias("median_seconds"),
            (F.col("_us") / F.col("_median")).alias("ratio"),
        )
    )


def anomaly_episodes(labelled: DataFrame) -> DataFrame:
    """Unbroken runs of readings outside their client's band, in the order of (ts, reading_id).

    All readings of a run have the same number of normal readings before them, which names the run.
    """
    rows = labelled.select("client", "reading_id", "ts", "volume", "anomaly_flag", F.to_date("ts").alias("_day"))
    normal = F.sum(1 - F.col("anomaly_flag"))
    days = rows.groupBy("client", "_day").agg(normal.alias("_n"))
    earlier = Window.partitionBy("client").orderBy("_day").rowsBetween(*_EARLIER)
    days = days.select("client", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("client", "_day").orderBy("ts", "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    flagged = rows.withColumn("_n", normal.over(so_far)).where("anomaly_flag = 1").join(days, ["client", "_day"])
    return (
        flagged.groupBy("client", (F.col("_before") + F.col("_n")).alias("_run"))
        .agg(
            F.min(F.struct("ts", "reading_id")).alias("_first"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .select(
            "client", F.col("_first.reading_id").alias("first_reading_id"), F.col("_first.ts").alias("start_ts"),
            "end_ts", "readings", "min_volume", "max_volume",
        )
    )
