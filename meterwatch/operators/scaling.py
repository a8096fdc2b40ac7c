"""Z-score scalers: fitted once over client profiles, or per cluster over its readings.

A scaler is model-sized (a mean and a scale per feature, per group); applying it is a column
expression for a single scaler, or a broadcast join on the group key for one scaler per group.
The deviation is the population one, and a deviation of 0 becomes scale 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scale(c: str):
    sd = F.stddev_pop(c)
    return F.when(sd == 0, F.lit(1.0)).otherwise(sd)


def fit_scaler(df: DataFrame, features: Sequence[str], group: str | None = None) -> DataFrame:
    """Mean and population scale per feature (``mean_<f>``, ``scale_<f>``), per group if given."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), _scale(f).alias(f"scale_{f}")]
    return df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)


def scaler_arrays(scaler_row, features: Sequence[str]) -> tuple[list[float], list[float]]:
    """(means, scales) lists of one collected scaler row; ValueError if it was fitted on no rows."""
    if any(scaler_row[f"mean_{f}"] is None for f in features):
        raise ValueError("a scaler needs at least one row")
    return (
        [float(scaler_row[f"mean_{f}"]) for f in features],
        [float(scaler_row[f"scale_{f}"]) for f in features],
    )


def apply_scaler_values(
    df: DataFrame,
    features: Sequence[str],
    mean: Sequence[float],
    scale: Sequence[float],
    outputs: Iterable[str] | None = None,
) -> DataFrame:
    """Add z-scores ``(x - mean) / scale`` of one fitted scaler given as literal values."""
    outputs = list(outputs) if outputs is not None else [f"z_{f}" for f in features]
    return df.withColumns(
        {o: (F.col(f) - F.lit(m)) / F.lit(s) for f, m, s, o in zip(features, mean, scale, outputs)}
    )


def apply_scaler_by_group(
    df: DataFrame, scalers: DataFrame, features: Sequence[str], group: str = "cluster"
) -> DataFrame:
    """Add z-scores using each row's group scaler (a broadcast join: one row per group)."""
    joined = df.join(F.broadcast(scalers), group, "inner")
    z = {f"z_{f}": (F.col(f) - F.col(f"mean_{f}")) / F.col(f"scale_{f}") for f in features}
    return joined.withColumns(z).drop(*[f"mean_{f}" for f in features], *[f"scale_{f}" for f in features])
