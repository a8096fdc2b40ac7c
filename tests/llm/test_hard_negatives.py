"""Hard negatives against sorting all rows by score, with ties, repeated vectors and rows that take no part."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, key string"


def expected(rows, anchor_every, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], lab) for i, v, lab, *_ in rows if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in usable:
        if a % anchor_every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in usable if len(v) == len(va))
        own = [(i, -s) for s, i, lab in scored if lab == la and i != a][:positives]
        for p, ps in own:
            fits = [(i, -s) for s, i, lab in scored if lab != la and 30 * ps <= -100 * s <= 90 * ps][:negatives]
            out |= {(a, p, rank, i, ps, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    made = []
    for i in range(900):
        centre = centres[0 if i % 3 == 0 else rng.randrange(4)]
        made.append((i, [float(round((c + rng.gauss(0, 0.8)) * 4) / 16) for c in centre], rng.randrange(3), "r", "k"))
    for i in range(300, 360):  # a group of equal vectors
        made[i] = (i, made[300][1], i % 3, "r", "k")
    made[20] = (20, [1.0, 2.0], 1, "r", "k")
    made[21] = (21, [2.0, 2.0], 1, "r", "k")
    made[22] = (22, [1.5, 2.0], 2, "r", "k")
    for i, v in enumerate([None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [0.0] * 6]):
        made[40 + i] = (40 + i, v, 1, "r", "k")
    made[60] = (60, made[60][1], None, "r", "k")
    return made


def mined(spark, rows, every):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len({*found})
    return {tuple(r) for r in found}


def test_equals_sorting_all_rows(spark, rows, monkeypatch):
    want = expected(rows, 20)
    assert len(want) > 1000
    assert mined(spark, rows, 20) == want
    # Several groups of anchors give the same rows.
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    assert mined(spark, rows, 20) == want


def test_search_stops_early_in_several_blocks(rows):
    """Blocks of one search share their windows, and most rows of later blocks are never scored."""
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 100, (20_000, 2)))
    keys, labels = np.arange(20_000), np.arange(20_000) % 2
    anchors = hard_negatives.Anchors(keys[:3], labels[:3], [*vectors[:3]])
    search = hard_negatives.Search(anchors, hard_negatives.Windows(np.arange(3), np.full(3, -(2**62)), np.full(3, 2**62), 4, False))
    scored = []
    offer = search._offer
    search._offer = lambda scores, *rest: (scored.append(len(scores)), offer(scores, *rest))
    for i in range(0, 20_000, 5_000):
        search.add(keys[i : i + 5_000], labels[i : i + 5_000], vectors[i : i + 5_000])
    for a in range(3):
        other = [i for i in range(20_000) if labels[i] != labels[a]]
        want = sorted(other, key=lambda i: (-int(vectors[i] @ vectors[a]), i))[:4]
        assert search.key[search.window == a].tolist() == want
    assert sum(scored) < 10_000


def test_very_large_components(spark):
    # Scores of about 6e17 are beyond what floating-point numbers hold exactly.
    rows = [(i, [3.0e6 + (i % 5) * 2.0, -float(i)], i % 2, "r", "k") for i in range(40)]
    assert mined(spark, rows, 10) == expected(rows, 10)
    rows[7] = (7, [3.0e38, 3.0e38], 1, "r", "k")
    assert all(abs(r[4]) < 2**63 for r in mined(spark, rows, 10))


def test_no_anchors_and_empty_table(spark, rows):
    assert mined(spark, rows[1:10], 20) == set()
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
