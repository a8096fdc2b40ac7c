"""Moving average over a row frame, without a single-partition window.

A window with no partition key makes Spark gather the whole table into one task.  This operator
computes the same row frame in parallel:

1. Rows are grouped into ordered *buckets* (by default the minute of the first order column);
   a count per bucket and a running sum over that small table give each bucket's offset, and a
   row number inside the bucket gives each row its global position ``rn``.
2. Rows are copied into fixed-size *blocks* of positions: a row goes to every block whose owners
   need it in their frame (at most two blocks while the frame is shorter than a block).
3. Each block runs the ordinary row-frame window; a row's result is kept only from the block
   that owns it.

With partition keys the same steps run inside each key, so one hot key is split into blocks too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _age(column: str, unit: str) -> Column:
    """Wall-clock minutes or days since 1970, whatever the session's time zone."""
    time = F.col(column)
    days = F.datediff(F.to_date(time), F.lit("1970-01-01"))
    return days if unit == "DAY" else days.cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)


def over_neighbours(
    df: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    order: Iterable[str],
    partition_by: Iterable[str] = (),
    preceding: int = 4,
    following: int = 3,
    bucket: Column | None = None,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Add ``columns`` that look at the rows from ``preceding`` before to ``following`` after each row.

    ``columns`` takes an ordered window and returns expressions over it by name.

    ``order`` must order rows totally (end it with a unique key); it and ``partition_by`` must
    not be NULL.  ``bucket`` must not decrease along ``order``; the default is the minute of the
    first order column, a wall-clock time, or its day when there are partition keys.  The frame shrinks at both ends of a sequence.
    """
    order = list(order)
    keys = list(partition_by)
    if max(preceding, following) >= block_rows:
        raise ValueError("the frame must be shorter than a block")
    bk = bucket if bucket is not None else _age(order[0], "DAY" if keys else "MINUTE")
    d = df.withColumn("_bk", bk)
    counts = d.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    d = d.join(offsets, [*keys, "_bk"])
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy(*order)
    d = d.withColumn("_rn", F.col("_off") + F.row_number().over(in_bucket) - 1).drop("_off", "_bk")
    first = F.floor((F.col("_rn") - following) / block_rows)
    last = F.floor((F.col("_rn") + preceding) / block_rows)
    d = d.withColumn("_blk", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    frame = Window.partitionBy(*keys, "_blk").orderBy("_rn")
    d = d.withColumns(columns(frame))
    owned = F.floor(F.col("_rn") / block_rows) == F.col("_blk")
    return d.where(owned).drop("_rn", "_blk")


def moving_average(
    df: DataFrame,
    value: str,
    order: Iterable[str],
    partition_by: Iterable[str] = (),
    preceding: int = 4,
    following: int = 3,
    out: str = "pressure_smooth",
    **kw,
) -> DataFrame:
    """Mean of ``value`` over the rows ``preceding`` before to ``following`` after each row (see ``over_neighbours``)."""
    return over_neighbours(
        df, lambda w: {out: F.avg(value).over(w.rowsBetween(-preceding, following))}, order, partition_by, preceding, following, **kw
    )


def moving_average_global(
    readings: DataFrame, preceding: int = 4, following: int = 3, **kw
) -> DataFrame:
    """Smoothed pressure in one global order (ts, client, reading_id) across all clients."""
    return moving_average(
        readings, "pressure", ["ts", "client", "reading_id"], (), preceding, following, **kw
    )


def moving_average_by_client(
    readings: DataFrame, preceding: int = 3, following: int = 3, **kw
) -> DataFrame:
    """Smoothed pressure within each client's time order (ts, reading_id)."""
    return moving_average(
        readings, "pressure", ["ts", "reading_id"], ["client"], preceding, following, **kw
    )
