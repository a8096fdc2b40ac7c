import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwatch.operators import smoothing


def _series(spark, values, client="A"):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, client, base + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, pressure double")


def test_global_frame_four_before_three_after(spark):
    got = smoothing.moving_average_global(_series(spark, range(1, 11))).orderBy("ts").collect()
    assert [r["pressure_smooth"] for r in got] == pytest.approx([2.5, 3, 3.5, 4, 4.5, 5.5, 6.5, 7, 7.5, 8])


def test_client_frame_three_each_side(spark):
    got = smoothing.moving_average_by_client(_series(spark, range(1, 11))).orderBy("ts").collect()
    assert [r["pressure_smooth"] for r in got] == pytest.approx([2.5, 3, 3.5, 4, 5, 6, 7, 7.5, 8, 8.5])


def test_mixed_clients(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3):
        rows.append((2 * i, "A", base + dt.timedelta(hours=i), 1.0))
        rows.append((2 * i + 1, "B", base + dt.timedelta(hours=i), 100.0))
    df = spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, pressure double")
    glob = smoothing.moving_average_global(df).orderBy("ts", "client").collect()
    assert [r["pressure_smooth"] for r in glob] == pytest.approx([50.5, 40.6, 50.5, 50.5, 50.5, 60.4])
    per = smoothing.moving_average_by_client(df).collect()
    assert {(r["client"], r["pressure_smooth"]) for r in per} == {("A", 1.0), ("B", 100.0)}


def test_blocks_equal_the_plain_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        client = "HOT" if i % 3 else f"C{i % 17}"
        rows.append((i, client, base + dt.timedelta(seconds=rnd.randrange(0, 40000)), rnd.uniform(0, 20)))
    df = spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, pressure double")
    for keys, order, pre, fol in ((), ["ts", "client", "reading_id"], 4, 3), (["client"], ["ts", "reading_id"], 3, 3):
        blocked = smoothing.moving_average(df, "pressure", order, keys, pre, fol, out="m", block_rows=64)
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-pre, fol) if keys else Window.orderBy(*order).rowsBetween(-pre, fol)
        plain = df.withColumn("m_plain", F.avg("pressure").over(w))
        joined = blocked.join(plain.select("reading_id", "m_plain"), "reading_id")
        assert joined.count() == 3000
        assert joined.where(F.abs(F.col("m") - F.col("m_plain")) > 1e-9).count() == 0
