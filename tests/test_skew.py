"""Joins of readings to client tables give the same rows whichever way they run."""

import pytest

from meterwatch.operators import skew


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_and_large_client_tables(spark, monkeypatch, how):
    rows = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(30)] + [(30, None)], "reading_id long, client string")
    clients = spark.createDataFrame([("a", 1), ("b", None)], "client string, cluster int")
    small = skew.join_clients(rows, clients, how=how)
    assert "Exchange hashpartitioning" not in small._jdf.queryExecution().toString()  # the readings stay where they are
    monkeypatch.setattr(skew, "BROADCAST_CLIENTS", 1)
    large = skew.join_clients(rows, clients, how=how)
    assert small.columns == large.columns == ["client", "reading_id", "cluster"]
    assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)
    assert small.count() == (20 if how == "inner" else 31)
