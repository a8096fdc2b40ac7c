"""Classification metrics and detector decision rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def precision(tp, fp) -> Column:
    return safe_ratio(tp, _col(tp) + _col(fp))


def recall(tp, fn) -> Column:
    return safe_ratio(tp, _col(tp) + _col(fn))


def f1(tp, fp, fn) -> Column:
    """F1 of class 1 as 2TP / (2TP + FP + FN), 0 when nothing is predicted or positive."""
    return safe_ratio(2 * _col(tp), 2 * _col(tp) + _col(fp) + _col(fn))


def clip_rate(rate: str | Column, low: float = 0.001, high: float = 0.499) -> Column:
    """The expected anomaly share given to a detector: the rate clipped to [low, high]."""
    return F.least(F.greatest(_col(rate).cast("double"), F.lit(low)), F.lit(high))


def below_threshold(score: str | Column, threshold: str | Column) -> Column:
    """1 when the score is strictly below the threshold (lower scores are more anomalous)."""
    return (_col(score) < _col(threshold)).cast("int")


def threshold_grid_value(i: str | Column) -> Column:
    """Threshold ``i * 0.01 - 1`` of the 201-point grid, computed in doubles."""
    return _col(i).cast("double") * F.lit(0.01) - F.lit(1.0)
