"""Detectors tested on later readings: the cut in time, and counts on made-up readings with planted outliers."""

import math
import random
from datetime import datetime, timedelta

import pytest

from meterwatch.plans.backtest import detector_backtest, time_at_share

READINGS = "reading_id long, client string, ts timestamp_ntz, pressure double, temperature double, volume double"


@pytest.mark.parametrize("n", [1, 9, 10, 11, 137])
def test_cut_in_time(spark, n):
    rng = random.Random(n)
    times = [datetime(2024, 1, 1) + timedelta(days=rng.choice([0, 0, 0, 1, 400]), microseconds=rng.choice([0, 1, 7_200_000_001, 86_399_999_999])) for _ in range(n)]
    readings = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    assert time_at_share(readings) == sorted(times)[math.ceil(8 * n / 10) - 1]
    assert time_at_share(readings.limit(0)) is None


def test_planted_outliers(spark):
    rng = random.Random(1)
    rows = []
    for i in range(2000):
        group = i % 5
        later, outlier = i >= 1600, i % 40 < 5 and i % 3 == 0
        volume = group * 100 + rng.random() + (30 if outlier else 0)
        client = f"c{group}{i // 5 % 4}"
        rows.append((i, client, datetime(2024, 1, 1) + timedelta(minutes=i), group % 2 * 50 + rng.random(), group // 2 * 50 + rng.random(), volume))
        assert later == (i >= math.ceil(0.8 * 2000))
    found = {r["cluster"]: r for r in detector_backtest(spark.createDataFrame(rows, READINGS)).collect()}
    assert set(found) == {0, 1, 2, 3, 4}
    assert sorted(r["readings"] for r in found.values()) == [80] * 5

    # Clusters are the five groups; each one's bounds are discrete percentiles of its training rows.
    positives = []
    for group in range(5):
        train = [r for r in rows[:1600] if r[0] % 5 == group]
        bounds = [[sorted(r[m] for r in train)[math.ceil(q * len(train)) - 1] for q in (0.1, 0.9)] for m in (3, 4, 5)]
        positives.append(sum(any(r[m] < low or r[m] > high for m, (low, high) in zip((3, 4, 5), bounds, strict=True)) for r in rows[1600:] if r[0] % 5 == group))
    assert sorted(r["positives"] for r in found.values()) == sorted(positives)
    planted = sum(1 for r in rows[1600:] if r[0] % 40 < 5 and r[0] % 3 == 0)
    assert sum(r["hits"] for r in found.values()) >= planted > 10
    for r in found.values():
        assert r["precision"] == pytest.approx(r["hits"] / r["flagged"] if r["flagged"] else 0)
        assert r["recall"] == pytest.approx(r["hits"] / r["positives"])
        assert r["f1"] == pytest.approx(2 * r["hits"] / (r["flagged"] + r["positives"]))
        assert 0 < r["training_f1"] <= 1
