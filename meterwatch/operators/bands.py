"""Percentile-band rules: per-client volume bands and per-cluster measure bands.

A reading is anomalous under a band rule when its value lies strictly outside its group's
10th to 90th percentile band.  Client bands are exact interpolated percentiles over the raw
rows (before cleaning); cluster bands are discrete percentiles, approximate by default with an
exact mode.  Both keep working on a hot key (see ``quantiles``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.cleaning import cast_measures
from meterwatch.operators.quantiles import (
    approx_percentiles,
    column_percentiles,
    exact_percentiles,
)
from meterwatch.operators.skew import ROW_ID, join_clients
from meterwatch.schemas import MEASURES

ANOMALOUS = "Anómalo"
NORMAL = "Normal"
BAND = {"p10": 0.1, "p90": 0.9}


def _row_id(df: DataFrame) -> list[str]:
    return [ROW_ID] if ROW_ID in df.columns else []


def client_bands(raw: DataFrame, client: str = "client", value: str = "volume") -> DataFrame:
    """Exact interpolated p10 and p90 of volume per client text, over all raw rows.

    Rows that cleaning drops later still shape the band; NULL and NaN volumes are skipped; a
    client without any volume gets NULL bounds.
    """
    return client_bands_typed(cast_measures(raw.select(client, value, *_row_id(raw)), [value]), client, value)


def client_bands_typed(typed: DataFrame, client: str = "client", value: str = "volume") -> DataFrame:
    """``client_bands`` over rows whose volume is already a double column."""
    typed = typed.select(client, value, *_row_id(typed))
    clients = typed.select(client).distinct()
    bands = exact_percentiles(typed, [client], value, BAND)
    return clients.join(bands, client, "left")


def client_bands_approx(
    raw: DataFrame, client: str = "client", value: str = "volume", accuracy: int = 10000
) -> DataFrame:
    """Sketch-based p10 and p90 per client, each bound one of the client's own volumes."""
    typed = cast_measures(raw.select(client, value), [value])
    clients = typed.select(client).distinct()
    bands = approx_percentiles(typed, [client], value, BAND, accuracy)
    return clients.join(bands, client, "left")


def outside(value: str, low: str, high: str):
    """Strictly below the low bound or strictly above the high bound; NULL bounds are inside."""
    v = F.col(value)
    return F.coalesce((v < F.col(low)) | (v > F.col(high)), F.lit(False))


def band_label(
    readings: DataFrame,
    bands: DataFrame,
    client: str = "client",
    value: str = "volume",
    anomalous: str = ANOMALOUS,
    normal: str = NORMAL,
) -> DataFrame:
    """Attach the client's bounds (left join on exact client text) and label each reading."""
    joined = join_clients(readings, bands.select(client, "p10", "p90"), client, "left")
    flag = outside(value, "p10", "p90")
    return joined.withColumns(
        {
            "anomaly_label": F.when(flag, F.lit(anomalous)).otherwise(F.lit(normal)),
            "anomaly_flag": flag.cast("int"),
        }
    )


def _stack(values: DataFrame, group: str, measures: Iterable[str]) -> DataFrame:
    """Long form (group, measure, value) so that all measures share one quantile pass."""
    measures = list(measures)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    return values.select(group, F.inline(pairs))


def _unstack(long: DataFrame, group: str, measures: Iterable[str]) -> DataFrame:
    aggs = []
    for m in measures:
        for b in BAND:
            aggs.append(F.max(F.when(F.col("measure") == m, F.col(b))).alias(f"{m}_{b}"))
    return long.groupBy(group).agg(*aggs)


def cluster_bands(
    readings: DataFrame,
    group: str = "cluster",
    measures: Iterable[str] = MEASURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate discrete p10 and p90 of each measure per cluster (rank error n/accuracy)."""
    long = _stack(readings, group, measures)
    q = approx_percentiles(long, [group, "measure"], "value", BAND, accuracy)
    return _unstack(q, group, measures)


def cluster_bands_exact(
    readings: DataFrame, group: str = "cluster", measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Exact discrete p10 and p90 of each measure per cluster: smallest v with q·n values <= v."""
    return column_percentiles(readings, group, measures, BAND)


def feature_band_flags(
    readings: DataFrame,
    bands: DataFrame,
    group: str = "cluster",
    measures: Iterable[str] = MEASURES,
) -> DataFrame:
    """One 0/1 flag per measure: strictly outside its cluster's band.

    The band table has one row per cluster, so it is broadcast.
    """
    joined = readings.join(F.broadcast(bands), group, "inner")
    return joined.withColumns(
        {f"{m}_flag": outside(m, f"{m}_p10", f"{m}_p90").cast("int") for m in measures}
    )


def proxy_label(flagged: DataFrame, measures: Iterable[str] = MEASURES) -> DataFrame:
    """proxy_flag = 1 when any measure flag is 1."""
    return flagged.withColumn("proxy_flag", F.greatest(*[F.col(f"{m}_flag") for m in measures]))
