import random

import pytest
from pyspark.sql import functions as F

from meterwatch.operators import scaling, segments


def test_scaler_population_scale_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = scaling.fit_scaler(df, ["a", "b"]).collect()[0]
    assert s["mean_a"] == pytest.approx(2) and s["scale_a"] == pytest.approx(0.816497, abs=1e-6)
    assert s["scale_b"] == 1.0
    mean, scale = scaling.scaler_arrays(s, ["a", "b"])
    z = scaling.apply_scaler_values(df, ["a", "b"], mean, scale, ["za", "zb"]).orderBy("a").collect()
    assert [r["za"] for r in z] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert [r["zb"] for r in z] == [0.0, 0.0, 0.0]


def test_centroid_tie_goes_to_lower_index(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    got = segments.nearest_centroid(df, ["x"], [[-10.0], [5.0], [-1.0], [1.0]]).collect()[0]
    assert got["cluster"] == 2 and got["distance"] == 1.0


def test_planted_segments_are_recovered(spark):
    rnd = random.Random(3)
    centres = [(0, 0, 0), (50, 0, 0), (0, 50, 0), (0, 0, 50), (50, 50, 50)]
    rows = []
    for g, c in enumerate(centres):
        for j in range(8):
            rows.append((f"g{g}c{j}", g, *[v + rnd.gauss(0, 0.5) for v in c]))
    pts = spark.createDataFrame(rows, "client string, planted int, x double, y double, z double")
    model = segments.fit_segments(pts, ["x", "y", "z"], k=5, starts=3)
    centers = segments.centers_of(model)
    assigned = segments.nearest_centroid(pts, ["x", "y", "z"], centers)
    pairs = assigned.select("planted", "cluster").distinct().collect()
    assert len(pairs) == 5 and len({p["cluster"] for p in pairs}) == 5
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in ("x", "y", "z")]).collect()
    for m in means:
        assert [m["x"], m["y"], m["z"]] == pytest.approx(centers[m["cluster"]], abs=1e-9)
    again = segments.centers_of(segments.fit_segments(pts.repartition(3), ["x", "y", "z"], k=5, starts=3))
    assert [v for c in again for v in c] == pytest.approx([v for c in centers for v in c])


def test_partitions_do_not_change_the_segments(spark):
    points = spark.range(300).selectExpr("string(id) as client", "double(hash(id) % 1000) / 300 as x", "double(hash(id, 1) % 1000) / 300 as y")
    fits = [segments.fit_segments(points.repartition(n), ["x", "y"], starts=3).collect() for n in (1, 7)]
    assert [(r["center"], r["members"]) for r in fits[0]] == [(r["center"], r["members"]) for r in fits[1]]
    assert sum(r["members"] for r in fits[0]) == 300


def test_too_few_distinct_points(spark):
    points = spark.range(9).selectExpr("string(id) as client", "double(id % 3) as x")
    with pytest.raises(ValueError):
        segments.fit_segments(points, ["x"], k=5)
