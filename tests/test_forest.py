import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.operators import forest


def test_path_constant():
    got = [forest.path_constant(n) for n in (1, 2, 3, 4, 256)]
    assert got == pytest.approx([0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


def _planted(spark):
    rnd = random.Random(11)
    rows, rid = [], 0
    for c in range(2):
        for _ in range(2000):
            rows.append((rid, c, rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1), 0))
            rid += 1
        for _ in range(20):
            sign = [rnd.choice((-1, 1)) for _ in range(3)]
            rows.append((rid, c, *[s * rnd.uniform(8, 12) for s in sign], 1))
            rid += 1
    return spark.createDataFrame(rows, "reading_id long, cluster int, a double, b double, c double, planted int")


def test_planted_outliers_score_lowest(spark):
    df = _planted(spark)
    feats = ["a", "b", "c"]
    pool = forest.sample_pool(df, ["reading_id"])
    trees = forest.fit_forest(forest.tree_members(pool), feats).cache()
    assert trees.select("cluster", "tree").distinct().count() == 200
    leaves = trees.where("feature is null").groupBy("cluster", "tree").agg(F.sum("n_rows").alias("s"))
    assert leaves.where("s <> 256").count() == 0
    sizes = pool.select("cluster", F.col("psi").alias("sample_size")).distinct()
    scored = forest.score_forest(df, trees, feats).join(sizes, "cluster").withColumn("raw", forest.raw_score())
    stats = scored.agg(F.min("raw"), F.max("raw")).collect()[0]
    assert -1 <= stats[0] and stats[1] < 0
    for c in range(2):
        part = scored.where(F.col("cluster") == c).orderBy("raw").limit(41).collect()
        assert {r["reading_id"] for r in part if r["planted"] == 1} == {
            r["reading_id"] for r in df.where(f"cluster = {c} and planted = 1").collect()
        }
    again = forest.fit_forest(forest.tree_members(forest.sample_pool(df.repartition(5), ["reading_id"])), feats)
    assert again.exceptAll(trees).count() == 0


@pytest.mark.parametrize("most", [0, 2000, 1 << 18])
def test_cell_tables_lead_to_the_leaves_of_a_walk(monkeypatch, most):
    monkeypatch.setattr(forest, "MAX_CELLS", most)
    rng = np.random.default_rng(5)
    names = ["node", "feature", "split", "left_node", "right_node", "n_rows"]
    trees = [[dict(zip(names, n)) for n in forest.grow_tree(rng.normal(size=(64, 3)).round(1), rng, 6)] for _ in range(8)]
    packed = forest._pack([{"cluster": 0, "tree": t, **n} for t, nodes in enumerate(trees) for n in nodes])[0]
    x = rng.normal(size=(300, 3)).round(1)
    splits = [n for n in trees[0] if n["feature"] is not None]
    for row, n in zip(x, splits):
        row[n["feature"]] = n["split"]  # exactly on a split goes left
    x[-3:] = [[np.nan, 0, 0], [0, np.inf, 0], [0, 0, -np.inf]]

    def walk(nodes, row):
        node, depth = nodes[0], 0
        while node["feature"] is not None:
            node = nodes[node["left_node" if row[node["feature"]] <= node["split"] else "right_node"]]
            depth += 1
        return depth + forest.path_constant(node["n_rows"])

    assert forest.mean_path_length(packed, x) == pytest.approx([np.mean([walk(t, row) for t in trees]) for row in x])
    assert (len(packed["grids"][1]) > 0) == (most > 0)
