"""The stored table of current readings, for any split and order of the arrivals and after stops."""

import random
from datetime import datetime

import pytest

from meterwatch import schemas
from meterwatch.streaming import merging, runs
from meterwatch.streaming.sources import meter_reading_stream


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(2)
    rows = []
    for i in range(400):
        resend = rng.random() < 0.4
        volume = rng.choice(["1.5", "2", "n/a", None, "3"])
        when = datetime(2024, 2, rng.randint(1, 9))
        rows.append((i, "a_resend.xlsx" if resend else "a.xlsx", rng.randint(2, 40), rng.choice(["c", "c ", "C"]), "2024-01-01 10:00", "1", "2", volume, None, when))
    return rows


def expected(rows):
    valid = [r for r in rows if r[7] not in ("n/a", None)]
    readings = {}
    for r in sorted(valid, key=lambda r: (r[9], r[0])):
        key = ("a.xlsx", r[3], r[2])
        readings[key] = (r[0], float(r[7]), r[9], readings.get(key, (0, 0, 0, 0))[3] + 1)
    return readings


def stored(spark, root):
    rows = merging.current_readings(spark, root).collect()
    found = {(r["file"], r["client"], r["sheet_row"]): (r["reading_id"], r["volume"], r["delivered_at"], r["versions"]) for r in rows}
    assert len(found) == len(rows)
    return found


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, schemas.METER_READINGS).coalesce(1).write.mode("append").parquet(folder)


def test_files_in_any_order_with_stops(spark, deliveries, tmp_path):
    shuffled = random.Random(9).sample(deliveries, len(deliveries))
    arrivals, root = f"{tmp_path}/arrivals", f"{tmp_path}/table"
    sizes = [150, 1, 0, 99, 40, 30, 20, 15, 25, 20]
    done = 0
    for stop in (4, 7, 10):  # the stream is stopped and started again twice
        for size in sizes[{4: 0, 7: 4, 10: 7}[stop] : stop]:
            deliver(spark, shuffled[done : done + size], arrivals)
            done += size
        stream = meter_reading_stream(spark, arrivals, max_files_per_trigger=1)
        merging.merge_deliveries(stream, root).awaitTermination()
        assert stored(spark, root) == expected(shuffled[:done])
    assert done == len(deliveries)
    # Eight batches have been merged into one run, so three runs are read for ten batches.
    assert len(runs.widest(runs.complete_runs(spark, root))) == 3


def test_repeated_and_broken_batches(spark, deliveries, tmp_path):
    batches = [spark.createDataFrame(deliveries[i::3], schemas.METER_READINGS) for i in range(3)]
    root = str(tmp_path)
    for number in (0, 1, 1, 2, 2):
        merging.store_batch(batches[number], number, root)
    assert stored(spark, root) == expected(deliveries)
    # A write that was cut off leaves a folder without a mark of success.
    (tmp_path / "runs" / "3-3-cut").mkdir()
    assert stored(spark, root) == expected(deliveries)


def test_nothing_delivered(spark, tmp_path):
    assert merging.current_readings(spark, str(tmp_path)).count() == 0
