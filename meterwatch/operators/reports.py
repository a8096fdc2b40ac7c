"""Monitoring reports over the layers: anomaly counts and rates, holiday effects, cluster
profiles, label agreement, daily prediction rates and the most anomalous readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flagged_readings_by_client(labelled: DataFrame) -> DataFrame:
    """Per client: valid readings and those outside the client's own volume band."""
    return labelled.groupBy("client").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("anomaly_flag").cast("long").alias("anomalous")
    )


def anomaly_rate_by_month(trusted: DataFrame) -> DataFrame:
    """Per client, year and month: readings, band anomalies, holiday readings and the rate."""
    return (
        trusted.groupBy("client", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("anomaly_flag").cast("long").alias("anomalous"),
            F.count_if("is_holiday").alias("holiday_readings"),
        )
        .withColumn("rate", F.col("anomalous") / F.col("readings"))
    )


def holiday_volume_ratio(flagged: DataFrame) -> DataFrame:
    """Per client: counts and mean volume on holidays and other days, and their ratio."""
    h = F.col("is_holiday")
    out = flagged.groupBy("client").agg(
        F.count_if(h).alias("holiday_readings"),
        F.count_if(~h).alias("other_readings"),
        F.avg(F.when(h, F.col("volume"))).alias("holiday_mean"),
        F.avg(F.when(~h, F.col("volume"))).alias("other_mean"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("other_mean") != 0, F.col("holiday_mean") / F.col("other_mean"))
    )


def cluster_summary(rows: DataFrame) -> DataFrame:
    """Per cluster: distinct clients, readings, proxy positives, band anomalies, mean volume."""
    return rows.groupBy("cluster").agg(
        F.count_distinct("client").alias("clients"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("proxy_flag").cast("long").alias("proxy_positives"),
        F.sum("anomaly_flag").cast("long").alias("band_anomalies"),
        F.avg("volume").alias("volume_mean"),
    )


def label_agreement(rows: DataFrame) -> DataFrame:
    """Per cluster: the four combinations of the band label and the proxy label."""
    a, p = F.col("anomaly_flag") == 1, F.col("proxy_flag") == 1
    return rows.groupBy("cluster").agg(
        F.count_if(~a & ~p).alias("neither"),
        F.count_if(a & ~p).alias("band_only"),
        F.count_if(~a & p).alias("proxy_only"),
        F.count_if(a & p).alias("both"),
    )


def prediction_rate_by_day(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per arrival day and cluster: requests, anomalous predictions, errors and the rate."""
    joined = predictions.join(requests.select("request_id", "received_at"), "request_id")
    out = joined.groupBy(F.to_date("received_at").alias("day"), "cluster").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("prediction") == 1).alias("anomalous"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )
    scored = F.col("requests") - F.col("errors")
    return out.withColumn("rate", F.when(scored > 0, F.col("anomalous") / scored))


def top_anomalies(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k lowest-scored readings per cluster, ties by reading_id; rank 1..k.

    Spark plans the rank filter as a per-partition group limit before the shuffle, so each
    cluster sends at most k rows per task.
    """
    w = Window.partitionBy("cluster").orderBy(F.asc("score"), F.asc("reading_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cluster", F.col("rank").cast("int").alias("rank"), "reading_id", "client", "ts", "score")
    )
