import pytest

from meterwatch.functions.metrics import clip_rate
from meterwatch.operators import evaluation


def test_training_gate(spark):
    rows = [(0, 1), (1, 0), (1, 0), (2, 1), (2, 1), (3, 0), (3, 1)]
    df = spark.createDataFrame(rows, "cluster int, proxy_flag int")
    got = {r["cluster"]: r["eligible"] for r in evaluation.trainable_clusters(evaluation.label_stats(df)).collect()}
    assert got == {0: False, 1: False, 2: False, 3: True, 4: False}


def test_clip(spark):
    df = spark.createDataFrame([(0.0001,), (0.2,), (0.6,)], "r double")
    assert [r[0] for r in df.select(clip_rate("r")).collect()] == pytest.approx([0.001, 0.2, 0.499])


def test_sweep_tie_takes_lowest_threshold(spark):
    rows = [(0, s, y) for s, y in zip([-0.205, -0.055, 0.015, 0.105, 0.205], [1, 0, 1, 0, 0])]
    df = spark.createDataFrame(rows, "cluster int, score double, proxy_flag int")
    sweep = evaluation.threshold_sweep(df)
    assert sweep.count() == 201
    top = sweep.where("f1 >= 0.8 - 1e-12").orderBy("i").collect()
    assert [r["i"] for r in top] == list(range(102, 111))
    best = evaluation.best_threshold(sweep).collect()[0]
    assert best["i"] == 102 and best["threshold"] == pytest.approx(0.02)
    assert best["precision"] == pytest.approx(2 / 3) and best["recall"] == 1 and best["f1"] == pytest.approx(0.8)


def test_score_on_a_grid_point_is_not_below_it(spark):
    df = spark.createDataFrame([(0, 0.0, 1), (0, 0.5, 0)], "cluster int, score double, proxy_flag int")
    best = evaluation.best_threshold(evaluation.threshold_sweep(df)).collect()[0]
    assert best["i"] == 101 and best["f1"] == 1.0


def test_sweep_equals_direct_comparisons(spark):
    import random

    rnd = random.Random(5)
    rows = [(c, rnd.uniform(-1.1, 1.1), rnd.randrange(2)) for c in range(3) for _ in range(300)]
    rows += [(0, -1.0, 1), (0, 1.0, 0), (1, 0.37, 1)]
    df = spark.createDataFrame(rows, "cluster int, score double, proxy_flag int")
    got = {(r["cluster"], r["i"]): (r["tp"], r["fp"], r["fn"]) for r in evaluation.threshold_sweep(df).collect()}
    for c in range(3):
        mine = [(s, y) for cc, s, y in rows if cc == c]
        for i in range(201):
            t = i * 0.01 - 1.0
            tp = sum(1 for s, y in mine if s < t and y == 1)
            fp = sum(1 for s, y in mine if s < t and y == 0)
            fn = sum(1 for s, y in mine if not s < t and y == 1)
            assert got[(c, i)] == (tp, fp, fn)


def test_nothing_predicted(spark):
    df = spark.createDataFrame([(0, 1, 0), (0, 0, 0)], "cluster int, proxy_flag int, prediction int")
    r = evaluation.binary_metrics(df).collect()[0]
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
