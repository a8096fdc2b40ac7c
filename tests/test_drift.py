"""Request drift equals a plain calculation over the same values."""

import math
from datetime import datetime

import pytest

from meterwatch.operators.drift import request_drift


def test_drift_equals_plain_calculation(spark):
    readings = [(float(i % 37), float(i), 5.0) for i in range(203)]
    requests = [(datetime(2024, 1 + i % 2, 3), float(i), float(7 * i), 5.0 + i % 2, None) for i in range(40)]
    requests.append((datetime(2024, 3, 1), None, None, None, "refused"))
    got = request_drift(
        spark.createDataFrame(requests, "received_at timestamp_ntz, presion double, temperatura double, volumen double, error string"),
        spark.createDataFrame(readings, "pressure double, temperature double, volume double"),
    ).collect()
    assert len(got) == 6
    for row in got:
        at = ("pressure", "temperature", "volume").index(row["measure"])
        known = sorted(r[at] for r in readings)
        sent = [r[1 + at] for r in requests if r[0].month == row["month"]]
        cuts = [known[math.ceil(j * len(known) / 10) - 1] for j in range(1, 10)]

        def shares(values):
            bins = [sum(c < v for c in cuts) for v in values]
            return [max(bins.count(b) / len(bins), 0.0001) for b in range(10)]

        want = sum((q - p) * math.log(q / p) for q, p in zip(shares(sent), shares(known)))
        assert row["requests"] == 20 and row["psi"] == pytest.approx(want)
