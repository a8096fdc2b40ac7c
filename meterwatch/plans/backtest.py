"""Detectors judged on readings that came after the ones they learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.calendar import wall_micros
from meterwatch.functions.metrics import f1, precision, recall
from meterwatch.operators.bands import feature_band_flags, proxy_label
from meterwatch.operators.quantiles import group_stats, values_at_ranks
from meterwatch.operators.scaling import apply_scaler_values
from meterwatch.operators.segments import nearest_centroid
from meterwatch.plans.refined import segmented_readings
from meterwatch.plans.scoring import LoadedModel, score_rows
from meterwatch.plans.training import train_detectors
from meterwatch.schemas import MEASURES
from meterwatch.session import new_folder, stage


def time_at_share(readings: DataFrame, part: int = 8, whole: int = 10, ts: str = "ts") -> dt.datetime | None:
    """The time of the reading at position ceil(part * n / whole), counted from 1 in the order of time.

    Readings are counted per day first, and only those of one day are ranked.
    """
    day = F.to_date(ts)
    days = sorted(readings.where(F.col(ts).isNotNull()).groupBy(day.alias("day")).count().collect())  # the calendar's days at most
    rank = -(-part * sum(r["count"] for r in days) // whole) - 1
    for found, count in days:
        if rank < count:
            break
        rank -= count
    else:
        return None
    rows = readings.where(day == F.lit(found)).select(day.alias("day"), (wall_micros(ts) % 86_400_000_000).cast("double").alias("value"))
    target = group_stats(rows, ["day"], "value").select("*", F.lit("cut").alias("target"), F.lit(rank).alias("r"))
    micros = values_at_ranks(rows, ["day"], "value", target).first()["value"]
    return dt.datetime.combine(found, dt.time()) + dt.timedelta(microseconds=int(micros))


def detector_backtest(valid: DataFrame, k: int = 5, part: int = 8, whole: int = 10, **kw) -> DataFrame:
    """Per cluster, how detectors trained on the first ``part`` of ``whole`` readings do on the later ones.

    A later reading is scored like a request: it belongs to the segment that its own values are nearest to.  It counts as
    anomalous when a measure is outside the range that the training readings gave that cluster.
    """
    spark = valid.sparkSession
    readings = stage(valid, "backtest-readings")
    cut = time_at_share(readings, part, whole)
    if cut is None:
        raise ValueError("no readings to test detectors on")
    earlier = F.col("ts") <= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    labelled, segments = segmented_readings(readings.where(earlier), k=k, **kw)
    refined = stage(labelled.select("reading_id", "client", "cluster", *MEASURES, "proxy_flag"), "backtest-refined")
    report, stored = train_detectors(spark, refined, segments, new_folder(spark, "backtest-model"), k=k)

    model = LoadedModel(stored)
    scaled = apply_scaler_values(readings.where(~earlier), MEASURES, model.mean, model.scale, [f"_{m}" for m in MEASURES])
    placed = nearest_centroid(scaled, [f"_{m}" for m in MEASURES], model.centers, distance=None).select("cluster", *MEASURES)
    judged = score_rows(proxy_label(feature_band_flags(placed, stored.bands)), model, list(MEASURES))
    anomalous, flagged = F.col("proxy_flag") == 1, F.col("prediction") == 1
    counts = judged.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(anomalous).alias("positives"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(anomalous & flagged).alias("hits"),
    )
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    table = clusters.join(counts, "cluster", "left").fillna(0).join(report.select("cluster", F.col("f1").alias("training_f1")), "cluster", "left")
    false_alarms, missed = F.col("flagged") - F.col("hits"), F.col("positives") - F.col("hits")
    measures = {
        "flagged": F.col("flagged"),
        "hits": F.col("hits"),
        "precision": precision("hits", false_alarms),
        "recall": recall("hits", missed),
        "f1": f1("hits", false_alarms, missed),
    }
    has_detector = F.col("training_f1").isNotNull()
    return table.select("cluster", "readings", "positives", *[F.when(has_detector, c).alias(n) for n, c in measures.items()], "training_f1")
