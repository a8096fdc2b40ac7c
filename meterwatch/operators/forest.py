"""Isolation forest per cluster (Liu, Ting and Zhou, 2008), grown and scored on executors.

* **Sample.**  Per cluster, psi = min(256, n) and a pool of m = min(n, trees * psi) rows with
  the lowest seeded hash of their key.  The hash is filtered first against a per-cluster
  threshold with a wide margin, so ranking only ever sees a bounded pool; a cluster that falls
  short is redone without the filter, so the pool is exact.  Tree t takes the pool positions
  (s_t + j) mod m for j < psi, with s_t hashed from (seed, cluster, t): psi distinct rows.
* **Grow.**  ``applyInPandas`` per (cluster, tree) on at most psi rows.  A node picks a feature
  that is not constant on its rows and a uniform split between that feature's minimum and
  maximum; ``x <= split`` goes left.  A node is a leaf with one row, identical rows, or at depth
  ceil(log2 psi).  Each tree's random stream is seeded from (seed, cluster, tree), so the input
  partitioning cannot change it.
* **Score.**  The forest is model-sized (at most trees * (2 psi - 1) nodes per cluster), so it
  is collected once and broadcast; an iterator ``pandas_udf`` looks up a whole Arrow batch in one
  tree after the other.  The splits of a tree cut the features' space into a grid whose cells each
  lie in one leaf, so a table of cells replaces the walk from node to node.  Path length h = edges
  to the leaf + c(leaf rows), and the raw score is -2^(-mean(h) / c(psi)); lower is more anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from meterwatch.schemas import TREES
from meterwatch.session import ship_package

EULER_GAMMA = 0.5772156649015329
MAX_SAMPLE = 256
N_TREES = 100
#: Cells that a tree's table may have; a tree with more, as with many features, is walked instead.
MAX_CELLS = 1 << 18


def path_constant(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def path_constant_col(n):
    """``path_constant`` as a column expression."""
    n = n.cast("double")
    general = F.lit(2.0) * (F.log(n - 1.0) + F.lit(EULER_GAMMA)) - F.lit(2.0) * (n - 1.0) / n
    return F.when(n <= 1, F.lit(0.0)).when(n == 2, F.lit(1.0)).otherwise(general)


def _unit_hash(*cols):
    """A seeded 64-bit hash of the columns mapped to [0, 1)."""
    return F.xxhash64(*cols).cast("double") / F.lit(18446744073709551616.0) + F.lit(0.5)


def sample_pool(
    df: DataFrame,
    key: Sequence[str],
    group: str = "cluster",
    seed: int = 42,
    max_sample: int = MAX_SAMPLE,
    n_trees: int = N_TREES,
) -> DataFrame:
    """The per-cluster pool: rows with the m lowest seeded key hashes, numbered 0..m-1 as ``pos``.

    Adds ``psi`` and ``m`` per cluster.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.select(
        group,
        "_n",
        F.least(F.col("_n"), F.lit(max_sample)).alias("psi"),
    ).withColumn("m", F.least(F.col("_n"), F.col("psi") * n_trees))
    margin = F.col("m") + F.sqrt(F.col("m").cast("double")) * 8 + 64
    sizes = sizes.withColumn("_t", F.least(F.lit(1.0), margin / F.col("_n")))
    h = _unit_hash(F.lit(seed), *[F.col(k) for k in key])
    withh = df.withColumn("_h", h).join(F.broadcast(sizes), group)

    def ranked(cands: DataFrame) -> DataFrame:
        w = Window.partitionBy(group).orderBy("_h", *key)
        return cands.withColumn("pos", F.row_number().over(w) - 1).where(F.col("pos") < F.col("m"))

    pool = ranked(withh.where(F.col("_h") < F.col("_t")))
    got = pool.groupBy(group).agg(F.count(F.lit(1)).alias("_got"))
    short = sizes.join(got, group, "left").where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("m"))
    short_ids = [r[group] for r in short.select(group).collect()]
    if short_ids:
        pool = pool.where(~F.col(group).isin(short_ids)).unionByName(
            ranked(withh.where(F.col(group).isin(short_ids)))
        )
    return pool.drop("_h", "_t", "_n")


def tree_members(pool: DataFrame, group: str = "cluster", seed: int = 42, n_trees: int = N_TREES) -> DataFrame:
    """Rows of each tree: positions (s_t + j) mod m, j < psi, joined to the pool on position."""
    sizes = pool.select(group, "psi", "m").distinct()
    trees = sizes.select(group, "psi", "m", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col(group), F.col("tree")), F.col("m"))
    slots = trees.select(
        group, "tree", "m", start.alias("_s"), F.explode(F.sequence(F.lit(0), F.col("psi") - 1)).alias("_j")
    ).select(group, "tree", F.pmod(F.col("_s") + F.col("_j"), F.col("m")).alias("pos"))
    return slots.join(pool, [group, "pos"])


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of x; nodes as (node, feature, split, left, right, n)."""
    nodes: list[tuple] = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    pending: dict[int, tuple] = {}
    while stack:
        node, idx, depth = stack.pop(0)
        sub = x[idx]
        n = len(idx)
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if n <= 1 or depth >= max_depth or varying.size == 0:
            pending[node] = (node, None, None, None, None, n)
            continue
        f = int(varying[rng.integers(varying.size)])
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= split
        left, right = next_id, next_id + 1
        next_id += 2
        pending[node] = (node, f, split, left, right, n)
        stack.append((left, idx[go_left], depth + 1))
        stack.append((right, idx[~go_left], depth + 1))
    for node in sorted(pending):
        nodes.append(pending[node])
    return nodes


def fit_forest(
    members: DataFrame,
    features: Sequence[str],
    group: str = "cluster",
    seed: int = 42,
) -> DataFrame:
    """Grow one tree per (cluster, tree) group of ``tree_members`` rows; returns the node table."""
    features = list(features)
    cols = [group, "tree", "pos", "psi", *features]
    ship_package(members.sparkSession)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        cluster, tree = int(pdf[group].iloc[0]), int(pdf["tree"].iloc[0])
        psi = int(pdf["psi"].iloc[0])
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        rng = np.random.default_rng([seed, cluster, tree])
        x = pdf[features].to_numpy(dtype="float64")
        rows = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "split", "left_node", "right_node", "n_rows"])
        out.insert(0, "tree", tree)
        out.insert(0, "cluster", cluster)
        return out.astype(
            {"cluster": "int32", "tree": "int32", "node": "int32", "feature": "Int32",
             "split": "float64", "left_node": "Int32", "right_node": "Int32", "n_rows": "int32"}
        )

    return members.select(*cols).groupBy(group, "tree").applyInPandas(grow, TREES)


def _pack(rows: list) -> dict[int, dict[str, np.ndarray]]:
    """Pack collected node rows into per-cluster arrays [trees, nodes]."""
    by_cluster: dict[int, list] = {}
    for r in rows:
        by_cluster.setdefault(int(r["cluster"]), []).append(r)
    packed = {}
    for c, rs in by_cluster.items():
        n_trees = max(int(r["tree"]) for r in rs) + 1
        n_nodes = max(int(r["node"]) for r in rs) + 1
        feature = np.full((n_trees, n_nodes), -1, dtype=np.int64)
        split = np.zeros((n_trees, n_nodes))
        left = np.zeros((n_trees, n_nodes), dtype=np.int64)
        right = np.zeros((n_trees, n_nodes), dtype=np.int64)
        leaf_value = np.zeros((n_trees, n_nodes))
        depth = np.zeros((n_trees, n_nodes))
        rs = sorted(rs, key=lambda r: (r["tree"], r["node"]))
        for r in rs:
            t, n = int(r["tree"]), int(r["node"])
            if r["feature"] is not None:
                feature[t, n] = int(r["feature"])
                split[t, n] = float(r["split"])
                left[t, n] = int(r["left_node"])
                right[t, n] = int(r["right_node"])
                depth[t, int(r["left_node"])] = depth[t, n] + 1
                depth[t, int(r["right_node"])] = depth[t, n] + 1
        for r in rs:
            t, n = int(r["tree"]), int(r["node"])
            if r["feature"] is None:
                leaf_value[t, n] = depth[t, n] + path_constant(int(r["n_rows"]))
        packed[c] = dict(feature=feature, split=split, left=left, right=right, leaf=leaf_value)
    return packed


def _grids(forest: dict[str, np.ndarray], n_features: int) -> tuple[list[np.ndarray], dict[int, tuple]]:
    """The forest's splits per feature, and the table of each tree whose grid has at most ``MAX_CELLS`` cells.

    A table is (steps, leaves, values): for each feature, how far a value between two of the forest's splits moves
    within the grid; the leaf of each cell; and the path length of each leaf.
    """
    feature, split = forest["feature"], forest["split"]
    cuts = [np.unique(split[feature == f]) for f in range(n_features)]
    grids = {}
    for t in range(len(feature)):
        own = [np.unique(split[t][feature[t] == f]) for f in range(n_features)]
        shape = [len(c) + 1 for c in own]
        if math.prod(shape) > MAX_CELLS:
            continue
        cells, values = np.zeros(shape, dtype=np.uint32), []
        stack = [(0, (slice(None),) * n_features)]
        while stack:
            node, box = stack.pop()
            f = feature[t, node]
            if f < 0:
                cells[box] = len(values)
                values.append(forest["leaf"][t, node])
                continue
            at = int(np.searchsorted(own[f], split[t, node])) + 1
            stack.append((forest["left"][t, node], (*box[:f], slice(box[f].start, at), *box[f + 1 :])))
            stack.append((forest["right"][t, node], (*box[:f], slice(at, box[f].stop), *box[f + 1 :])))
        steps = [np.searchsorted(c, np.append(every, np.inf)) * math.prod(shape[f + 1 :]) for f, (c, every) in enumerate(zip(own, cuts))]
        grids[t] = (steps, cells.ravel().astype(np.min_scalar_type(len(values))), np.array(values))
    return cuts, grids


def _walked(forest: dict[str, np.ndarray], t: int, x: np.ndarray) -> np.ndarray:
    """Path length of each row of x in tree t, from node to node."""
    feature, rows = forest["feature"][t], np.arange(len(x))
    node = np.zeros(len(x), dtype=np.int64)
    while (internal := feature[node] >= 0).any():
        left = x[rows, np.where(internal, feature[node], 0)] <= forest["split"][t][node]
        node = np.where(internal, np.where(left, forest["left"][t][node], forest["right"][t][node]), node)
    return forest["leaf"][t][node]


def mean_path_length(forest: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Mean over trees of the path length of each row of x; the tables are made once and kept with the forest."""
    if "grids" not in forest:
        forest["grids"] = _grids(forest, x.shape[1])
    cuts, grids = forest["grids"]
    places = [np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]
    total, n_trees = np.zeros(len(x)), len(forest["feature"])
    cell, step = np.empty(len(x), dtype=np.intp), np.empty(len(x), dtype=np.intp)
    for t in range(n_trees):
        if t in grids:
            steps, leaves, values = grids[t]
            # All places are in range; "clip" only spares numpy a check and a copy.
            cell.fill(0)
            for s, p in zip(steps, places):
                cell += s.take(p, out=step, mode="clip")
            total += values.take(leaves.take(cell, mode="clip"), mode="clip")
        else:
            total += _walked(forest, t, x)
    return total / n_trees


def score_forest(
    df: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    group: str = "cluster",
    out: str = "path_length",
) -> DataFrame:
    """Add the mean path length of each row under its group's forest (NULL without a forest).

    The node table is collected once (it is model-sized) and broadcast to executors.
    """
    ship_package(df.sparkSession)
    packed = _pack(trees.collect())
    bc = df.sparkSession.sparkContext.broadcast(packed)
    features = list(features)

    @pandas_udf("double")
    def path_length(it: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        forests = bc.value
        for cluster, *xs in it:
            x = np.column_stack([s.to_numpy(dtype="float64", na_value=np.nan) for s in xs])
            res = np.full(len(cluster), np.nan)
            cl = cluster.to_numpy(dtype="float64", na_value=np.nan)
            for c in np.unique(cl[~np.isnan(cl)]):
                forest = forests.get(int(c))
                mask = cl == c
                if forest is not None:
                    res[mask] = mean_path_length(forest, x[mask])
            yield pd.Series(res)

    return df.withColumn(out, path_length(F.col(group), *[F.col(f) for f in features]))


def raw_score(path_length: str = "path_length", sample_size: str = "sample_size"):
    """-2^(-h / c(psi)) from the mean path length and the cluster's sample size."""
    c = path_constant_col(F.col(sample_size))
    return -F.pow(F.lit(2.0), -F.col(path_length) / c)
