"""Exact and approximate quantiles per group that stay distributed on skewed groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory, and a
window ordered inside a group sorts the whole group in one task.  A hot key (one client can hold
a large share of all readings) would make either one task the bottleneck.  ``values_at_ranks``
therefore treats groups by their size:

1. groups of at most ``pool`` rows are ranked with a window, after one shuffle by key;
2. larger groups are narrowed by histogram refinement: the rows of a group's range are counted in
   ``bins`` equal-width buckets (a partial aggregation), and the range shrinks to the bucket that
   holds the target rank, until at most ``pool`` rows (or a single distinct value) are left, which a
   window ranks.

There are few large groups, at most one for every ``pool`` rows, so their ranges are broadcast and no
row of a large group is shuffled before it is a candidate.  The state has one row per target and is
checkpointed, so lineage stays short.  The values are read several times; they are kept on the
executors' disks meanwhile, so that what they are derived from runs once.  The result is exact.

``column_percentiles`` is for several columns of few groups, such as clusters.  It reads the rows twice: a
sketch of each column shows where a percentile lies, then the values near it are counted one by one
and all others as below or above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.parsing import is_present
from meterwatch.session import cut_lineage

#: Size of a sketch. One of this size is off by more than 0.0004 of a group's rows in one of a hundred cases.
SKETCH = 16384
#: How far around a percentile values are counted one by one, as a share of the group's rows.
NEAR = 0.001


def _present(df: DataFrame, value: str) -> DataFrame:
    return df.where(is_present(value))


@contextmanager
def _kept(values: DataFrame, keys: list[str], value: str) -> Iterator[DataFrame]:
    """The keys and present values, on the executors' disks while they are read."""
    kept = _present(values.select(*keys, value), value).persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def group_stats(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: n present values, their minimum and maximum."""
    return _present(values, value).groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("vmin"), F.max(value).alias("vmax")
    )


def values_at_ranks(
    values: DataFrame,
    keys: list[str],
    value: str,
    targets: DataFrame,
    pool: int = 20000,
    bins: int = 1024,
    max_rounds: int = 12,
) -> DataFrame:
    """The value of each requested rank, exactly.

    ``targets`` holds ``keys``, ``target`` (an id), ``r`` (0-based rank among the group's present
    values in ascending order), and the group's ``n``, ``vmin`` and ``vmax`` from
    ``group_stats``.  Returns ``keys``, ``target`` and ``value``.
    """
    vals = _present(values, value).select(*keys, F.col(value).alias("_v"))
    open_range = (F.col("m") > pool) & (F.col("lo") < F.col("hi"))
    state = targets.select(
        *keys,
        "target",
        F.col("vmin").alias("lo"),
        F.col("vmax").alias("hi"),
        F.col("r").cast("long").alias("r"),
        F.col("n").cast("long").alias("m"),
    ).where((F.col("r") >= 0) & (F.col("r") < F.col("m")))
    state = cut_lineage(state.withColumn("large", open_range))
    small, large = state.where(~F.col("large")), state.where("large").drop("large")
    found = _ranked(vals, small.where("lo < hi"), keys)
    if not large.isEmpty():
        # Rows of large groups must not meet in the tasks that rank the small ones.
        others = vals.join(F.broadcast(large.select(*keys).distinct()), keys, "left_anti")
        found = _ranked(others, small.where("lo < hi"), keys)
        for _ in range(max_rounds):
            wide = large.where(open_range)
            if wide.isEmpty():
                break
            large = cut_lineage(large.where(~open_range).unionByName(_narrowed(vals, wide, keys, bins)))
        ranges = large.where("lo < hi")
        rows = vals.join(F.broadcast(ranges.select(*keys, "lo", "hi").distinct()), keys).where(F.col("_v").between(F.col("lo"), F.col("hi")))
        found = found.unionByName(_ranked(rows, ranges, [*keys, "lo", "hi"]).drop("lo", "hi"))
    single = small.drop("large").unionByName(large).where(F.col("lo") == F.col("hi"))
    return single.select(*keys, "target", F.col("lo").alias("value")).unionByName(found)


def _narrowed(vals: DataFrame, wide: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Targets with their range cut down to the bucket that holds their rank; targets of one range share its counts."""
    limits = [*keys, "lo", "hi"]
    rows = vals.join(F.broadcast(wide.select(*limits).distinct()), keys).where(F.col("_v").between(F.col("lo"), F.col("hi")))
    bucket = F.least(
        F.floor((F.col("_v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins),
        F.lit(bins - 1),
    )
    hist = rows.groupBy(*limits, bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
    )
    w = Window.partitionBy(*limits).orderBy("b")
    hist = hist.withColumn("before", F.sum("c").over(w) - F.col("c"))
    return (
        hist.join(wide.select(*limits, "target", "r"), limits)
        .where((F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("c")))
        .select(
            *keys,
            "target",
            F.col("bmin").alias("lo"),
            F.col("bmax").alias("hi"),
            (F.col("r") - F.col("before")).alias("r"),
            F.col("c").alias("m"),
        )
    )


def _ranked(rows: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """The value ``_v`` at each target's rank among the rows with its keys; each row is ranked once for all targets."""
    wanted = targets.groupBy(*keys).agg(F.collect_list(F.struct("target", "r")).alias("_t"))
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = rows.withColumn("_rn", (F.row_number().over(w) - 1).cast("long"))
    return (
        ranked.join(wanted, keys)
        .where(F.array_contains(F.col("_t.r"), F.col("_rn")))
        .select(*keys, "_v", "_rn", F.inline("_t"))
        .where(F.col("r") == F.col("_rn"))
        .select(*keys, "target", F.col("_v").alias("value"))
    )


def _pivot(found: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("target") == n, F.col("value"))).alias(n) for n in names]
    return found.groupBy(*keys).agg(*aggs)


def exact_percentiles(
    values: DataFrame, keys: list[str], value: str, qs: dict[str, float]
) -> DataFrame:
    """Interpolated percentiles per group: linear interpolation at position q(n - 1).

    NULL and NaN values are skipped.  Groups without a value are absent from the result.
    Returns ``keys`` and one column per name of ``qs``.
    """
    with _kept(values, keys, value) as kept:
        return _exact_percentiles(kept, keys, value, qs)


def _exact_percentiles(values: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    stats = cut_lineage(group_stats(values, keys, value))
    parts = []
    for name, q in qs.items():
        pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        base = stats.withColumn("_pos", pos)
        parts.append(base.select("*", F.lit(f"{name}/lo").alias("target"), F.floor("_pos").alias("r")))
        parts.append(base.select("*", F.lit(f"{name}/hi").alias("target"), F.ceil("_pos").alias("r")))
    targets = parts[0]
    for p in parts[1:]:
        targets = targets.unionByName(p)
    found = cut_lineage(values_at_ranks(values, keys, value, targets.drop("_pos")))
    names = [f"{n}/{s}" for n in qs for s in ("lo", "hi")]
    wide = _pivot(found, keys, names).join(stats.select(*keys, "n"), keys)
    out = []
    for name, q in qs.items():
        pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        lo, hi = F.col(f"`{name}/lo`"), F.col(f"`{name}/hi`")
        frac = pos - F.floor(pos)
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return wide.select(*keys, *out)


def interpolated_quantile_by_group(
    values: DataFrame, keys: list[str], value: str, fractions: DataFrame, fraction: str
) -> DataFrame:
    """Interpolated quantile per group where each group has its own fraction column.

    ``fractions`` holds ``keys`` and ``fraction``; the result holds ``keys``, the fraction and
    ``quantile``.
    """
    with _kept(values, keys, value) as kept:
        return _interpolated_quantile_by_group(kept, keys, value, fractions, fraction)


def _interpolated_quantile_by_group(values: DataFrame, keys: list[str], value: str, fractions: DataFrame, fraction: str) -> DataFrame:
    stats = cut_lineage(group_stats(values, keys, value).join(fractions, keys))
    pos = F.col(fraction).cast("double") * (F.col("n") - 1).cast("double")
    base = stats.withColumn("_pos", pos)
    targets = base.select("*", F.lit("lo").alias("target"), F.floor("_pos").alias("r")).unionByName(
        base.select("*", F.lit("hi").alias("target"), F.ceil("_pos").alias("r"))
    )
    found = cut_lineage(values_at_ranks(values, keys, value, targets.drop("_pos", fraction)))
    wide = _pivot(found, keys, ["lo", "hi"]).join(stats.select(*keys, "n", fraction), keys)
    pos = F.col(fraction).cast("double") * (F.col("n") - 1).cast("double")
    frac = pos - F.floor(pos)
    q = F.when(frac == 0, F.col("lo")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * frac)
    return wide.select(*keys, fraction, q.alias("quantile"))


def discrete_percentiles(
    values: DataFrame, keys: list[str], value: str, qs: dict[str, float]
) -> DataFrame:
    """Exact discrete percentiles: the smallest value v with at least q·n values <= v.

    q·n is computed in exact decimal arithmetic, so 0.1 · 30 is 3, not 3.0000000000000004.
    """
    with _kept(values, keys, value) as kept:
        return _discrete_percentiles(kept, keys, value, qs)


def _discrete_rank(q: float, n: str) -> Column:
    """0-based rank of the discrete percentile q among n values."""
    return F.greatest(F.ceil(F.lit(Decimal(str(q))) * F.col(n).cast("decimal(20,0)")).cast("long") - 1, F.lit(0))


def _discrete_percentiles(values: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    stats = cut_lineage(group_stats(values, keys, value))
    parts = []
    for name, q in qs.items():
        parts.append(stats.select("*", F.lit(name).alias("target"), _discrete_rank(q, "n").alias("r")))
    targets = parts[0]
    for p in parts[1:]:
        targets = targets.unionByName(p)
    found = cut_lineage(values_at_ranks(values, keys, value, targets))
    return _pivot(found, keys, list(qs))


def column_percentiles(rows: DataFrame, group: str, columns: Iterable[str], qs: dict[str, float]) -> DataFrame:
    """Exact discrete percentiles of several columns, for groups that are few: ``group`` and ``<column>_<name>`` per name of ``qs``.

    NULL and NaN values are skipped; a group without a value in any column is absent from the result.
    """
    columns, ascending = list(columns), sorted(qs.values())
    present = rows.where(F.col(group).isNotNull()).select(group, *[F.when(is_present(c), F.col(c)).alias(c) for c in columns])
    ends = F.array(*[F.lit(float(end)) for q in ascending for end in (max(q - NEAR, 0), min(q + NEAR, 1))])
    sketches = present.groupBy(group).agg(*[F.kll_sketch_agg_double(c, SKETCH).alias(c) for c in columns])
    around = [F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, ends)).alias(f"_{c}") for c in columns]
    near = cut_lineage(sketches.select(group, *around))

    def place(c: str) -> list[Column]:
        """How many of the percentiles' surroundings lie below the value, and the value itself if it is in one."""
        limits = [(F.col(f"_{c}")[2 * i], F.col(f"_{c}")[2 * i + 1]) for i in range(len(ascending))]
        passed = reduce(Column.__add__, [(F.col(c) > high).cast("int") for _, high in limits])
        return [passed.alias(f"{c}_passed"), F.when(reduce(Column.__or__, [F.col(c).between(low, high) for low, high in limits]), F.col(c)).alias(f"{c}_value")]

    together = present.join(F.broadcast(near), group).groupBy(group, *[p for c in columns for p in place(c)]).agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}_passed").alias("passed"), F.col(f"{c}_value").alias("value"), "n") for c in columns])
    counts = together.select(group, F.inline(each)).where("passed IS NOT NULL").groupBy(group, "column", "passed", "value").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(group, "column")
    upto = F.sum("n").over(whole.orderBy("passed", F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumns({"upto": upto, "total": F.sum("n").over(whole)})
    ranks = {name: _discrete_rank(q, "total") for name, q in qs.items()}
    at = {name: (F.col("upto") - F.col("n") <= r) & (r < F.col("upto")) for name, r in ranks.items()}
    found = counts.groupBy(group).agg(
        *[F.max(F.when((F.col("column") == c) & here, F.col("value"))).alias(f"{c}_{name}") for c in columns for name, here in at.items()],
        F.count_if(F.col("value").isNull() & reduce(Column.__or__, at.values())).alias("_missed"),
    )
    found = cut_lineage(found)
    if found.where("_missed > 0").isEmpty():
        return found.drop("_missed")
    # A percentile lies further from where the sketch puts it.
    long = rows.select(group, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    cuts = discrete_percentiles(long, [group, "column"], "value", qs)
    return cuts.groupBy(group).agg(*[F.max(F.when(F.col("column") == c, F.col(name))).alias(f"{c}_{name}") for c in columns for name in qs])


def approx_percentiles(
    values: DataFrame, keys: list[str], value: str, qs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per group from mergeable sketches (rank error about n/accuracy).

    Each bound is one of the group's values.  NULL and NaN values are skipped.
    """
    names = list(qs)
    arr = F.percentile_approx(value, [float(qs[n]) for n in names], accuracy)
    agg = _present(values, value).groupBy(*keys).agg(arr.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
