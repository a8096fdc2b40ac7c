"""Typing, cleaning and bookkeeping operators on raw meter rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.parsing import cast_number, is_present, parse_timestamp
from meterwatch.schemas import MEASURES

READING_COLUMNS = ["reading_id", "client", "ts", *MEASURES]


def cast_measures(raw: DataFrame, measures: Iterable[str] = MEASURES) -> DataFrame:
    """Replace measure text columns with doubles (NULL for non-numbers, NaN for 'NaN').

    Columns that are numeric already (a typed layer) are only widened to double.
    """
    types = dict(raw.dtypes)
    return raw.withColumns(
        {m: F.col(m).cast("double") if types.get(m) != "string" else cast_number(m) for m in measures}
    )


def type_readings(raw: DataFrame, ts: str = "ts", measures: Iterable[str] = MEASURES) -> DataFrame:
    """Parse the reading time and cast the measures, keeping every other column."""
    types = dict(raw.dtypes)
    typed = {m: F.col(m).cast("double") if types.get(m) != "string" else cast_number(m) for m in measures}
    cells = F.struct(*[c.alias(n) for n, c in typed.items()], parse_timestamp(ts).alias(ts))
    # A later filter on typed cells would parse them all once more; none is moved below the generator of the columns it reads.
    kept = [c for c in raw.columns if c != ts and c not in typed]
    return raw.select(*kept, F.inline_outer(F.array(cells))).select(*raw.columns)


def valid_condition(required: Iterable[str], numeric: Iterable[str] = MEASURES):
    """Row predicate: every required column present, and numeric ones not NaN."""
    numeric = set(numeric)
    cond = F.lit(True)
    for c in required:
        cond = cond & (is_present(c) if c in numeric else F.col(c).isNotNull())
    return cond


def drop_incomplete(
    typed: DataFrame,
    required: Iterable[str] = ("client", "ts", *MEASURES),
    keep: Iterable[str] | None = READING_COLUMNS,
) -> DataFrame:
    """Keep rows whose required columns are all present and not NaN; nothing is imputed.

    Re-sent copies stay as separate rows.  ``keep`` narrows the output to the reading columns
    (``None`` keeps all columns).
    """
    out = typed.where(valid_condition(required))
    return out.select(*keep) if keep is not None else out


def valid_readings(raw: DataFrame) -> DataFrame:
    """The valid readings of raw sheet rows: typed, complete, reading columns only."""
    return drop_incomplete(type_readings(raw))


def project_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*names)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def require_rows(df: DataFrame, what: str = "result") -> DataFrame:
    """Raise ValueError when the DataFrame has no row; otherwise return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"refusing to write an empty {what}")
    return df


def stage_counts(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Rows loaded and rows valid per delivered file, in one partial-aggregated pass."""
    typed = type_readings(raw)
    return (
        typed.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(valid_condition(("client", "ts", *MEASURES))).alias("valid"),
        )
        .withColumn("dropped", F.col("loaded") - F.col("valid"))
    )


def repeated_readings(raw: DataFrame) -> DataFrame:
    """Valid readings delivered more than once: same client text and time in two or more rows.

    Groups are keyed by (client, ts), so a hot client's rows spread over many groups; the
    aggregation is partial (map-side) before its shuffle.
    """
    typed = drop_incomplete(type_readings(raw), keep=None)
    return (
        typed.groupBy("client", "ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("volume").alias("volumes"),
            F.min("reading_id").alias("first_reading_id"),
        )
        .where(F.col("copies") >= 2)
    )
