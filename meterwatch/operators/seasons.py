"""Volumes judged against a client's own habits: by weekday and hour, and by its level from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.operators.quantiles import exact_percentiles
from meterwatch.operators.skew import join_salted, salt
from meterwatch.session import stage

SLOT = ["client", "weekday", "hour"]


def seasonal_anomalies(valid: DataFrame, least: int = 5, multiple: float = 5) -> DataFrame:
    """Volumes that are unusual for their client at that weekday and hour.

    A slot is a client's readings of one weekday (1 is Monday) and hour; ``usual_volume`` is its median. ``spread`` is the
    median distance from it over all of the client's slots, and a reading further away than ``multiple`` times that is
    flagged. In slots of fewer than ``least`` readings nothing is judged: the three columns are null.
    """
    slots = valid.select("reading_id", "client", (F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"), "volume")
    slots = stage(slots, "slots")  # read for the sizes, the medians and the distances
    sizes = slots.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).drop("_n")
    usual = sizes.join(exact_percentiles(slots, SLOT, "volume", {"usual_volume": 0.5}), SLOT)
    # Clients have up to 168 slots each, which splits the rows of the largest one too.
    judged = slots.join(usual, SLOT, "left").withColumn("_away", F.abs(F.col("volume") - F.col("usual_volume")))
    judged = stage(judged, "judged")  # read for the spreads and for the flags
    spreads = exact_percentiles(judged, ["client"], "_away", {"spread": 0.5})
    found = join_salted(judged.withColumn("_salt", salt(judged, SLOT)), spreads, ["client"], "left")
    known = F.col("usual_volume").isNotNull()
    return found.select(
        "reading_id", "weekday", "hour", "usual_volume",
        F.when(known, F.col("spread")).alias("spread"),
        F.when(known, (F.col("_away") > F.col("spread") * multiple).cast("int")).alias("anomaly_flag"),
    )


def level_shifts(valid: DataFrame, days: int = 14, change: float = 0.3) -> DataFrame:
    """Days on which a client's volume moves to a lasting new level.

    The series of a client holds the median volume of each day with readings. The mean of the ``days`` values before a day
    is compared with that of the ``days`` values from it on; neighbouring days on which it rises, or falls, by more than
    ``change`` of the larger one are one shift, dated where the step is greatest.
    """
    dated = valid.select("reading_id", "client", F.to_date("ts").alias("shift_date"), "volume")
    series = exact_percentiles(dated, ["client", "shift_date"], "volume", {"level": 0.5})
    by_day = Window.partitionBy("client").orderBy("shift_date")  # a row for each day at most
    before, after = by_day.rowsBetween(-days, -1), by_day.rowsBetween(0, days - 1)
    steps = series.select(
        "client", "shift_date",
        F.when(F.count("level").over(before) == days, F.avg("level").over(before)).alias("volume_before"),
        F.when(F.count("level").over(after) == days, F.avg("level").over(after)).alias("volume_after"),
    ).withColumn("_step", F.col("volume_after") - F.col("volume_before"))
    large = F.abs("_step") > F.greatest(F.abs("volume_before"), F.abs("volume_after")) * change
    steps = steps.withColumn("_way", F.when(large, F.signum("_step")).otherwise(0))
    starts = F.coalesce((F.col("_way") != F.lag("_way").over(by_day)).cast("int"), F.lit(1))
    runs = steps.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_day)).where("_way != 0")
    best = Window.partitionBy("client", "_run").orderBy(F.abs("_step").desc(), "shift_date")
    return runs.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select("client", "shift_date", "volume_before", "volume_after")
