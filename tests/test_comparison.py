"""Models of several runs: matched clusters, clients that change segment, drift of detectors and changed answers."""

from datetime import datetime

import pytest
from meterwatch.operators.requests import response_label


def test_labels(spark):
    rows = spark.createDataFrame([(1,), (0,), (None,)], "prediction int").select(response_label()).collect()
    assert [r[0] for r in rows] == ["Anómalo", "Normal", None]
