"""Labels on arrival equal those of a plain version that keeps all volumes of all earlier deliveries."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs, schemas
from meterwatch.operators.cleaning import cast_measures, valid_readings
from meterwatch.streaming import arrivals
from meterwatch.streaming.sources import meter_reading_stream


def check(raw, labels):
    """Counts and flags have to be exact, bounds may be off by the stated error of their rank."""
    volumes = {}
    for r in cast_measures(raw).select("reading_id", "client", "delivered_at", "volume").collect():
        volumes.setdefault(r["client"], []).append(r)
    valid = {r["reading_id"] for r in valid_readings(raw).select("reading_id").collect()}
    found = {r["reading_id"]: r for r in labels.collect()}
    assert found.keys() == valid and labels.count() == len(valid)
    for rows in volumes.values():
        for moment in {r["delivered_at"] for r in rows}:
            known = sorted(r["volume"] for r in rows if r["delivered_at"] < moment and r["volume"] is not None and r["volume"] == r["volume"])
            for r in rows:
                if r["delivered_at"] == moment and r["reading_id"] in valid:
                    got = found[r["reading_id"]]
                    assert got["earlier_values"] == len(known)
                    if not known:
                        assert (got["p10"], got["p90"], got["anomaly_flag"]) == (None, None, 0)
                        continue
                    for bound, q in (("p10", 0.1), ("p90", 0.9)):
                        low, high = bisect_left(known, got[bound]), bisect_right(known, got[bound]) - 1
                        rank, allowed = q * (len(known) - 1), 0.001 * len(known) + 1
                        assert low <= high and low - allowed <= rank <= high + allowed
                    assert got["anomaly_flag"] == int(r["volume"] < got["p10"] or r["volume"] > got["p90"])


def test_whole_table_and_a_second_call(spark, small_dir, tmp_path):
    labels = jobs.label_on_arrival(spark, small_dir, str(tmp_path))
    check(jobs.raw(spark, small_dir), labels)
    assert jobs.label_on_arrival(spark, small_dir, str(tmp_path)).count() == labels.count()


@pytest.fixture(scope="module")
def deliveries(spark):
    """Ten files; two at a time are delivered at the same moment."""
    rows = []
    for i in range(300):
        volume = ["1.5", "n/a", None, "NaN", str(i % 37), str(-i)][i % 6]
        pressure = "1" if i % 5 else None
        rows.append((i, "f.xlsx", i, ["c", "c ", "d"][i % 3], "2024-01-01 10:00", pressure, "2", volume, None, datetime(2024, 2, 1) + timedelta(i // 60)))
    return rows


def test_one_file_at_a_time(spark, deliveries, tmp_path):
    folder, root = f"{tmp_path}/arrivals", f"{tmp_path}/labels"
    for part in range(10):
        rows = spark.createDataFrame(deliveries[30 * part : 30 * part + 30], schemas.METER_READINGS)
        rows.coalesce(1).write.mode("append").parquet(folder)
        if part in (3, 9):  # stopped and started again in between
            arrivals.label_on_arrival(meter_reading_stream(spark, folder, max_files_per_trigger=1), root).awaitTermination()
    check(spark.createDataFrame(deliveries, schemas.METER_READINGS), arrivals.arrival_labels(spark, root))


def test_repeated_batch_counts_once(spark, deliveries, tmp_path):
    for number in (0, 0, 1, 1, 2):
        part = deliveries[120 * number : 120 * number + 120]
        arrivals.label_batch(spark.createDataFrame(part, schemas.METER_READINGS), number, str(tmp_path))
    check(spark.createDataFrame(deliveries, schemas.METER_READINGS), arrivals.arrival_labels(spark, str(tmp_path)))


def test_rank_error_of_a_large_client(spark):
    n = 300_000
    moments = F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 4 as int))")
    rows = spark.range(n).select(F.lit("c").alias("client"), moments.alias("delivered_at"), F.pmod(F.xxhash64("id"), F.lit(2**40)).cast("string").alias("volume"))
    last = rows.agg(F.max("delivered_at")).first()[0]
    got = arrivals.bands_before(arrivals.merged_sketches(arrivals.volume_sketches(rows))).where(F.col("delivered_at") == F.lit(last)).first()
    known = rows.where(F.col("delivered_at") < F.lit(last)).select(F.col("volume").cast("double").alias("v"))
    assert got["earlier_values"] == known.count() == 225_000
    for bound, q in (("p10", 0.1), ("p90", 0.9)):
        assert known.where(F.col("v") == got[bound]).count()
        assert abs(known.where(F.col("v") < got[bound]).count() - q * 224_999) <= 226
