"""Monthly consumption: the newest version of a reading counts, and readings are dealt out once."""

import datetime as dt

import pytest

from meterwatch.operators.consumption import monthly_consumption


def test_readings_are_dealt_out_once(spark):
    at, sent = dt.datetime, dt.datetime(2024, 2, 2)
    rows = [
        (1, "a", at(2024, 1, 31, 22), 5.0, sent),
        (2, "a", at(2024, 1, 31, 22), 10.0, sent + dt.timedelta(1)),  # replaces the one before
        (3, "a", at(2024, 1, 31, 23, 30), 20.0, sent),
        (4, "a", at(2024, 2, 1, 1), 0.0, sent),
    ]
    readings = spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, volume double, delivered_at timestamp_ntz")
    table = monthly_consumption(readings)
    assert ", ts#" not in "".join(x for x in table._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x)
    got = {(r["year"], r["month"]): (r["consumption"], r["covered_hours"]) for r in table.collect()}
    assert got == {(2024, 1): pytest.approx((25.0, 2.0)), (2024, 2): pytest.approx((20.0, 3.0))}
