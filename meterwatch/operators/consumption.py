"""Gas used per client and month, summed from flow readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.calendar import wall_micros

HOUR = 3_600_000_000


def monthly_consumption(readings: DataFrame, longest_hours: int = 2) -> DataFrame:
    """``consumption`` in m³ per client and month, and how much of the month the readings cover.

    A flow in m³/h holds until the client's next reading, for ``longest_hours`` at most. Of readings with the same time the
    one delivered last counts. The next reading is looked up within the day first, so a client with very many readings
    spreads over tasks.
    """
    newest = F.max_by("volume", F.struct("delivered_at", "reading_id"))
    rows = readings.select("client", F.to_date("ts").alias("_day"), "ts", "volume", "delivered_at", "reading_id")
    days = rows.groupBy("client", "_day").agg(F.min("ts").alias("_first")).withColumn("_first", wall_micros("_first"))
    # Dealt out by client and day once, the rows stay where they are for the newest version, the next reading and the join.
    flows = rows.repartition("client", "_day").groupBy("client", "_day", "ts").agg(newest.alias("flow")).withColumn("_start", wall_micros("ts"))
    days = days.select("client", "_day", F.lead("_first").over(Window.partitionBy("client").orderBy("_day")).alias("_next_day"))
    same_day = F.lead("_start").over(Window.partitionBy("client", "_day").orderBy("_start"))
    flows = flows.withColumn("_next", same_day).join(days, ["client", "_day"])
    latest = F.col("_start") + longest_hours * HOUR
    flows = flows.withColumn("_end", F.least(F.coalesce("_next", "_next_day", latest), latest))
    # The time that a flow holds crosses one start of a month at most.
    month = F.trunc("_day", "month")
    following = F.add_months(month, 1)
    border = F.datediff(following, F.lit("1970-01-01")).cast("long") * 24 * HOUR
    parts = F.array(
        F.struct(month.alias("month"), (F.least("_end", border) - F.col("_start")).alias("time")),
        F.struct(following.alias("month"), (F.col("_end") - border).alias("time")),
    )
    covered = flows.select("client", "flow", F.inline(parts)).where("time > 0")
    hours = F.sum("time") / F.lit(float(HOUR))
    return covered.groupBy("client", "month").agg(F.sum(F.col("flow") * F.col("time") / F.lit(float(HOUR))).alias("consumption"), hours.alias("covered_hours")).select(
        "client", F.year("month").alias("year"), F.month("month").alias("month"), "consumption", "covered_hours",
        (F.col("covered_hours") / (F.dayofmonth(F.last_day("month")) * 24)).alias("coverage"),
    )
