"""Detector evaluation: label statistics, training gates, threshold sweep and metrics.

The threshold sweep is one pass over the scored rows: each row falls into the bucket of grid
points at or below its score, a small per-cluster histogram (202 buckets) is summed cumulatively,
and precision, recall and F1 at all 201 thresholds follow from it, with no 201-fold join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.metrics import clip_rate, f1, precision, recall, threshold_grid_value

GRID_POINTS = 201


def label_stats(df: DataFrame, group: str = "cluster", label: str = "proxy_flag") -> DataFrame:
    """Per group: rows, distinct label values, positives and positive rate."""
    return (
        df.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(label).alias("n_labels"),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("rows"))
    )


def trainable_clusters(stats: DataFrame, k: int = 5, group: str = "cluster") -> DataFrame:
    """One row per cluster 0..k-1: rows (0 when absent) and whether it gets a detector."""
    ids = stats.sparkSession.range(k).select(F.col("id").cast("int").alias(group))
    s = ids.join(F.broadcast(stats), group, "left")
    eligible = (F.coalesce(F.col("rows"), F.lit(0)) >= 2) & (F.coalesce(F.col("n_labels"), F.lit(0)) == 2) & (
        F.coalesce(F.col("positives"), F.lit(0)) >= 1
    )
    return s.select(group, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), eligible.alias("eligible"))


def contamination(stats: DataFrame, group: str = "cluster") -> DataFrame:
    """Expected anomaly share per cluster: the positive rate clipped to [0.001, 0.499]."""
    return stats.select(group, "positive_rate", clip_rate("positive_rate").alias("contamination"))


def grid_bucket(score: str = "score"):
    """Number of grid points t(i) = i*0.01 - 1 (i = 0..200) at or below the score."""
    s = F.col(score)
    f = F.floor((s + 1.0) * 100).cast("int")
    b = f + (s >= threshold_grid_value(f)).cast("int") + (s >= threshold_grid_value(f + 1)).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(GRID_POINTS))


def threshold_sweep(scored: DataFrame, group: str = "cluster", score: str = "score", label: str = "proxy_flag") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of 'score < t' at each grid threshold, per group.

    A row is predicted anomalous at threshold index i exactly when its bucket is <= i.
    """
    pos = (F.col(label) == 1).cast("long")
    hist = scored.groupBy(group, grid_bucket(score).alias("i")).agg(
        F.sum(pos).alias("_p"), F.sum(1 - pos).alias("_n")
    )
    totals = hist.groupBy(group).agg(F.sum("_p").alias("_tot"))
    grid = totals.select(group, "_tot", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("i"))
    filled = grid.join(hist, [group, "i"], "left").fillna(0, ["_p", "_n"])
    w = Window.partitionBy(group).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        group,
        F.col("i").cast("int").alias("i"),
        threshold_grid_value("i").alias("threshold"),
        F.sum("_p").over(w).alias("tp"),
        F.sum("_n").over(w).alias("fp"),
        "_tot",
    ).withColumn("fn", F.col("_tot") - F.col("tp"))
    return cum.select(
        group,
        "i",
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
        precision("tp", "fp").alias("precision"),
        recall("tp", "fn").alias("recall"),
        f1("tp", "fp", "fn").alias("f1"),
    )


def best_threshold(sweep: DataFrame, group: str = "cluster") -> DataFrame:
    """Per group the sweep row with the highest F1; the lowest index wins a tie."""
    w = Window.partitionBy(group).orderBy(F.desc("f1"), F.asc("i"))
    return (
        sweep.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(group, "i", "threshold", "precision", "recall", "f1")
    )


def binary_metrics(df: DataFrame, group: str = "cluster", label: str = "proxy_flag", prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn and precision, recall, F1 of class 1 per group; 0 on a zero denominator."""
    p, y = F.col(prediction) == 1, F.col(label) == 1
    counts = df.groupBy(group).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn")
    )
    return counts.select(
        group, "tp", "fp", "fn",
        precision("tp", "fp").alias("precision"),
        recall("tp", "fn").alias("recall"),
        f1("tp", "fp", "fn").alias("f1"),
    )
