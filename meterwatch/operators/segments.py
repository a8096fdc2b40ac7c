"""Client profiles, k-means segmentation and nearest-centroid assignment.

Training clusters *client profiles* (one point per client), so the fitted model is small; the
assignment of readings or requests is a column expression over k literal centroids, with no
shuffle.  k-means runs all of its starts together: each step is one pass over the points, in which a
task sums its own and returns one row per start and cluster.  The centres go along as data, since
expressions that hold them would be compiled anew in every step.  Seeds are drawn by a hash of the
client text, and coordinates are summed as whole numbers, which gives the same sum in any order, so
partitioning cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterwatch.schemas import MEASURES
from meterwatch.session import ship_package

PROFILE_COLUMNS = [f"{m}_mean" for m in MEASURES]
TRIALS = 3
#: Seedings that each start tries to the end, since which of several close optima it reaches is a matter of luck.
SEEDINGS = 4

#: Coordinates are counted in units of 1e-12, which hides the last bits of z-scores: they depend on the order of summing.
DECIMALS = 12
#: Points that a task of k-means takes.
PART_POINTS = 50_000


def client_profiles(valid: DataFrame, client: str = "client") -> DataFrame:
    """Mean pressure, temperature and volume per client, and its count of valid readings."""
    return valid.groupBy(client).agg(
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES], F.count(F.lit(1)).alias("readings")
    )


def _squared_distance(features: Sequence[str], center: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for f, v in zip(features, center):
        total = total + (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
    return total


def _nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Squared distance ``d2`` and index ``id`` of the nearest centre; the lowest index wins a tie."""
    return F.array_min(
        F.array(*[F.struct(_squared_distance(features, c).alias("d2"), F.lit(i).alias("id")) for i, c in enumerate(centers)])
    )


def nearest_centroid(
    df: DataFrame,
    features: Sequence[str],
    centers: Sequence[Sequence[float]],
    cluster: str = "cluster",
    distance: str | None = "distance",
) -> DataFrame:
    """Add the index of the nearest centre (Euclidean; the lowest index wins a tie).

    ``centers`` are model-sized literals, so this is a projection with no join or shuffle.
    """
    if not centers:
        raise ValueError("no centroids")
    best = _nearest(features, centers)
    out = df.withColumn(cluster, best["id"].cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt(best["d2"]))
    return out


def _distances(units: np.ndarray, center: Sequence[float]) -> np.ndarray:
    """Squared distance of each point to a centre, summed feature by feature as ``nearest_centroid`` does."""
    total = np.zeros(len(units))
    for f, v in enumerate(center):
        total += (units[:, f] / 10.0**DECIMALS - v) ** 2
    return total


def _draws(marks: np.ndarray, number: int) -> np.ndarray:
    """Exponential draws that depend on each point's hash and the number of the draw only."""
    bits = marks.view("u8") + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return -np.log(((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54)


def _over_points(points: DataFrame, make: Callable[[np.ndarray, np.ndarray], list[tuple]], schema: str) -> list[Row]:
    """Rows that ``make`` returns for the hashes and coordinates of each task's points; a few per task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([c.to_numpy() for c in b.columns]) for b in batches if len(b)]
        if parts:
            whole = np.concatenate(parts)
            made = make(np.ascontiguousarray(whole[:, 0]), whole[:, 1:])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], names=names)

    return points.mapInArrow(run, schema).collect()


def _seeds(points: DataFrame, k: int, starts: int) -> list[list[list[float]]]:
    """Greedy k-means++ seeds of every start, two passes per seed.

    The lowest of exponential draws at rate d2 falls on a point with probability proportional to its
    squared distance d2 from the seeds so far.  Of ``TRIALS`` points drawn so, the one that leaves the
    lowest total distance becomes the seed.
    """
    centers: list[list[list[float]]] = [[] for _ in range(starts)]

    def left(units: np.ndarray, start: int) -> np.ndarray:
        return np.min([_distances(units, c) for c in centers[start]], axis=0) if centers[start] else np.ones(len(units))

    for step in range(k):
        trials = range(TRIALS if step else 1)

        def draw(marks: np.ndarray, units: np.ndarray) -> list[tuple]:
            found = []
            for s in range(starts):
                far = left(units, s)
                for t in trials:
                    draws = np.where(far > 0, _draws(marks, (s * k + step) * TRIALS + t) / np.where(far > 0, far, 1), np.inf)
                    best = int(np.lexsort((marks, draws))[0])
                    found.append((s, t, float(draws[best]), int(marks[best]), (units[best] / 10.0**DECIMALS).tolist()))
            return found

        drawn = {}
        for r in sorted(_over_points(points, draw, "start long, trial long, draw double, mark long, point array<double>"), reverse=True):
            drawn[r["start"], r["trial"]] = r["point"] if r["draw"] < np.inf else None
        if None in drawn.values():
            raise ValueError(f"k-means found only {step} distinct points for k={k}")

        def cost(_: np.ndarray, units: np.ndarray) -> list[tuple]:
            return [(s, t, float(np.minimum(left(units, s), _distances(units, p)).sum())) for (s, t), p in drawn.items()]

        total = dict.fromkeys(drawn, 0.0)
        for r in _over_points(points, cost, "start long, trial long, cost double") if step else ():
            total[r["start"], r["trial"]] += r["cost"]
        for s in range(starts):
            centers[s].append(drawn[s, min(trials, key=lambda t: (round(total[s, t], 9), t))])
    return centers


def _by_cluster(points: DataFrame, centers: dict[int, list[list[float]]]) -> dict[tuple[int, int], tuple[int, list[int], float]]:
    """Members, sums of coordinates and cost per (start, cluster) of the points nearest to each centre."""

    def count(_: np.ndarray, units: np.ndarray) -> list[tuple]:
        found = []
        for s, own in centers.items():
            away = np.stack([_distances(units, c) for c in own])
            near = away.argmin(0)  # the lowest index wins a tie
            for i in np.unique(near).tolist():
                members = units[near == i]
                # In two halves, so that sums of many points fit their type.
                found.append((s, i, len(members), (members >> 24).sum(0).tolist(), (members & 0xFFFFFF).sum(0).tolist(), float(away[i, near == i].sum())))
        return found

    total: dict[tuple[int, int], tuple[int, list[int], float]] = {}
    for r in _over_points(points, count, "start long, cluster long, n long, high array<long>, low array<long>, cost double"):
        sums = [(h << 24) + low for h, low in zip(r["high"], r["low"], strict=True)]
        n, known, cost = total.get((r["start"], r["cluster"]), (0, [0] * len(sums), 0.0))
        total[r["start"], r["cluster"]] = (n + r["n"], [a + b for a, b in zip(known, sums, strict=True)], cost + r["cost"])
    return total


def fit_segments(
    points: DataFrame,
    features: Sequence[str],
    k: int = 5,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    key: str = "client",
) -> DataFrame:
    """k-means over one point per ``key``: best of ``starts`` seeded runs, lowest total cost.

    Returns (cluster, center, members, cost), clusters numbered by sorted centre.  Fewer points than
    ``k`` is an error, and so is a start whose centres still move after ``max_iter`` steps.
    """
    ship_package(points.sparkSession)
    n = points.count()
    if n < k:
        raise ValueError(f"k-means needs at least k={k} points, got {n}")
    units = [F.round(F.col(f).cast("double") * F.lit(10.0**DECIMALS)).cast("long").alias(f"_{i}") for i, f in enumerate(features)]
    data = points.select(F.xxhash64(F.lit(seed), key).alias("_mark"), *units).coalesce(-(-n // PART_POINTS)).persist()
    try:
        centers = dict(enumerate(_seeds(data, k, starts * SEEDINGS)))
        moving = dict(centers)
        for _ in range(max_iter):
            found = _by_cluster(data, moving)
            moved = {}
            for s, old in moving.items():
                new = [[total / (found[s, i][0] * 10**DECIMALS) for total in found[s, i][1]] if (s, i) in found else old[i] for i in range(k)]
                centers[s] = new
                if new != old:
                    moved[s] = new
            moving = moved
            if not moving:
                break
        else:
            raise RuntimeError(f"k-means did not settle within {max_iter} steps")
        final = _by_cluster(data, centers)
    finally:
        data.unpersist()
    full = [s for s in centers if all((s, i) in final for i in range(k))]
    if not full:
        raise ValueError(f"k-means left a cluster empty in every start for k={k}")
    best = min(full, key=lambda s: (round(sum(final[s, i][2] for i in range(k)), 9), s))
    order = sorted(range(k), key=lambda i: centers[best][i])
    rows = [(new, centers[best][i], final[best, i][0], final[best, i][2]) for new, i in enumerate(order)]
    return points.sparkSession.createDataFrame(rows, "cluster int, center array<double>, members bigint, cost double")


def centers_of(centroids: DataFrame) -> list[list[float]]:
    """Collect a centroid table (k rows) as lists ordered by cluster id 0..k-1."""
    rows = sorted(centroids.select("cluster", "center").collect(), key=lambda r: r["cluster"])
    if [r["cluster"] for r in rows] != list(range(len(rows))):
        raise ValueError("centroid ids must be 0..k-1")
    return [list(r["center"]) for r in rows]
