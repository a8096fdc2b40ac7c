"""Detectors: the report equals metrics recomputed from the scored rows; far outliers are found and explained."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from meterwatch.operators.evaluation import binary_metrics
from meterwatch.plans.training import fit_detectors


@pytest.fixture(scope="module")
def rows(spark):
    """Readings of two clusters; the first 20 are far off in one measure, pressure or volume."""
    return spark.range(600).selectExpr(
        "id as reading_id", "'a' as client", "cast(id % 2 as int) as cluster",
        "double(hash(id) % 100) / 50 + if(id < 10, 40, 0) as pressure",
        "double(hash(id, 1) % 100) / 50 as temperature",
        "double(hash(id, 2) % 100) / 50 - if(id between 10 and 19, 40, 0) as volume",
        "cast(id < 20 as int) as proxy_flag",
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return fit_detectors(rows)


def test_report_equals_recomputed_metrics(fitted):
    detectors, trees, scored = fitted
    assert trees.select("cluster", "tree").distinct().count() == 200
    limits = detectors.select("cluster", "threshold")
    judged = scored.join(limits, "cluster").withColumn("prediction", (F.col("score") < F.col("threshold")).cast("int"))
    want = {r["cluster"]: r["f1"] for r in binary_metrics(judged).collect()}
    got = {r["cluster"]: r["f1"] for r in detectors.collect()}
    assert set(got) == {0, 1} and got == pytest.approx(want)
    assert min(got.values()) > 0.9
