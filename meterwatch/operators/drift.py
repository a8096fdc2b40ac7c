"""How far the values sent for prediction have moved from the readings that the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.quantiles import discrete_percentiles
from meterwatch.operators.requests import REQUEST_FIELDS
from meterwatch.schemas import MEASURES
from meterwatch.session import cut_lineage, stage

BINS = 10

#: A smaller share counts as this one, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def _by_measure(rows: DataFrame, columns: tuple[str, ...], *keep) -> DataFrame:
    """One row per measure and value."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in zip(MEASURES, columns)]
    return rows.select(*keep, F.inline(F.array(*pairs)))


def _shares(values: DataFrame, cuts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group: the number of values, and the share of them in each bin between the cut points."""
    below = sum((F.col(f"cut{j}") < F.col("value")).cast("int") for j in range(1, BINS))
    counts = [F.count_if(F.col("bin") == b) for b in range(BINS)]
    shares = F.array(*[F.greatest(c / F.count(F.lit(1)), F.lit(LEAST_SHARE)) for c in counts])
    binned = values.join(F.broadcast(cuts), "measure").withColumn("bin", below)  # a row per measure
    return binned.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}s"), shares.alias(f"{name}_shares"))


def request_drift(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Population stability index of each month's valid requests, per measure.

    ``requests`` are validated ones. Bins lie between the exact deciles of the valid readings.
    """
    readings = _by_measure(stage(valid.select(*MEASURES), "drift-readings"), MEASURES)  # read for the cut points and the shares
    cuts = cut_lineage(discrete_percentiles(readings, ["measure"], "value", {f"cut{j}": j / BINS for j in range(1, BINS)}))
    month = F.year("received_at").alias("year"), F.month("received_at").alias("month")
    sent = _by_measure(requests.where(F.col("error").isNull()), REQUEST_FIELDS, *month)
    base = _shares(readings, cuts, ["measure"], "reading")
    found = _shares(sent, cuts, ["year", "month", "measure"], "request").join(F.broadcast(base), "measure")
    terms = F.zip_with("request_shares", "reading_shares", lambda q, p: (q - p) * F.log(q / p))
    psi = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return found.select("year", "month", "measure", "requests", psi.alias("psi"))
