"""Raw sheet rows to the trusted layer.

Client bands are computed on the raw rows first (a row dropped by cleaning still shapes its
client's band); then the rows are typed and cleaned, given month and year, the global moving
average of pressure, the holiday flag and the band label, stamped with the run date and
written partitioned by that date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterwatch import schemas
from meterwatch.operators.bands import band_label, client_bands, client_bands_typed
from meterwatch.operators.cleaning import (
    READING_COLUMNS,
    drop_incomplete,
    lowercase_columns,
    type_readings,
    valid_condition,
)
from meterwatch.operators.holidays import calendar_parts, holiday_flag
from meterwatch.operators.smoothing import moving_average
from meterwatch.session import cut_lineage
from meterwatch.sources.layers import layer_scan, write_layer


def run_date_or_today(run_date: str | None) -> str:
    """The run date as ``yyyy-MM-dd``, resolved once per run (today when not given)."""
    if run_date is None:
        return dt.date.today().isoformat()
    return dt.date.fromisoformat(run_date).isoformat()


def enrich_readings(
    valid: DataFrame,
    bands: DataFrame,
    run_date: str,
    order: list[str],
    preceding: int = 4,
    following: int = 3,
    calendar: DataFrame | None = None,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Calendar fields, global moving average, holiday flag, band label and run date."""
    df = calendar_parts(valid).drop("day")
    df = moving_average(df, "pressure", order, (), preceding, following, block_rows=block_rows)
    df = holiday_flag(df, calendar)
    df = band_label(df, bands)
    return df.withColumn("processing_date", F.lit(run_date))


def trusted_rows(
    raw: DataFrame,
    run_date: str | None = None,
    preceding: int = 4,
    following: int = 3,
    calendar: DataFrame | None = None,
    block_rows: int = 1 << 16,
    observations: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """The trusted rows of raw sheet rows, lazily (nothing is written)."""
    date = run_date_or_today(run_date)
    bands = client_bands(raw)
    typed = type_readings(raw)
    if observations:
        typed = typed.observe(observations[0], F.count(F.lit(1)).alias("loaded"))
    valid = drop_incomplete(typed)
    if observations:
        valid = valid.observe(observations[1], F.count(F.lit(1)).alias("valid"))
    df = enrich_readings(
        valid, bands, date, ["ts", "client", "reading_id"], preceding, following, calendar, block_rows
    )
    return lowercase_columns(df.select(*schemas.TRUSTED_COLUMNS))


def typed_readings(raw: DataFrame) -> DataFrame:
    """The reading columns of raw rows, typed.

    ``_valid`` marks the rows that cleaning keeps; the other rows stay because they still shape
    their client's volume band.
    """
    flag = valid_condition(("client", "ts", *schemas.MEASURES))
    return type_readings(raw).select(*READING_COLUMNS, flag.alias("_valid"))


def labelled_readings(raw: DataFrame) -> DataFrame:
    """Valid readings with their client's exact p10-p90 volume band and the band label."""
    return band_label(drop_incomplete(type_readings(raw)), client_bands(raw))


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """Labels of the ``n`` valid readings with the smallest ids, for a look before the layer is written.

    Only the clients of those readings get bounds, from all of their raw rows.
    """
    shown = cut_lineage(drop_incomplete(type_readings(raw)).orderBy("reading_id").limit(n))  # else each use sorts all readings
    clients = F.broadcast(shown.select("client").distinct())  # n at most
    return band_label(shown, client_bands(raw.join(clients, "client", "left_semi"))).select("reading_id", "anomaly_label")


@dataclass
class StageCounts:
    loaded: int
    valid: int


def build_trusted(
    spark: SparkSession,
    raw: DataFrame,
    out_path: str,
    run_date: str | None = None,
    mode: str = "overwrite",
    preceding: int = 4,
    following: int = 3,
    calendar: DataFrame | None = None,
    block_rows: int = 1 << 16,
) -> tuple[DataFrame, StageCounts]:
    """Write the trusted layer for one run date and return (its rows as read back, counts).

    The raw text is typed once: the typed rows, with a validity flag, stay on the executors' disks
    for the run, and the band, the counts and the enrichment all read them there.  Refuses to
    write when no valid reading remains.  ``overwrite`` replaces the run date's partition;
    ``append`` adds to it.
    """
    date = run_date_or_today(run_date)
    typed = typed_readings(raw).persist(StorageLevel.DISK_ONLY)
    try:
        totals = typed.agg(F.count(F.lit(1)).alias("loaded"), F.count_if("_valid").alias("valid")).first()
        counts = StageCounts(int(totals["loaded"]), int(totals["valid"]))
        if counts.valid == 0:
            raise ValueError("refusing to write an empty trusted layer")
        bands = client_bands_typed(typed)
        valid = typed.where("_valid").select(*READING_COLUMNS)
        rows = enrich_readings(
            valid, bands, date, ["ts", "client", "reading_id"], preceding, following, calendar, block_rows
        )
        write_layer(lowercase_columns(rows.select(*schemas.TRUSTED_COLUMNS)), out_path, mode)
    finally:
        typed.unpersist()
    return layer_scan(spark, out_path, schemas.TRUSTED, date), counts
