"""Averages written by the stream equal those over the whole table, however the readings arrive."""

import random
from datetime import datetime, timedelta

import pytest

from meterwatch import jobs, schemas
from meterwatch.operators.cleaning import valid_readings
from meterwatch.operators.smoothing import moving_average_by_client
from meterwatch.streaming import smoothing
from meterwatch.streaming.sources import meter_reading_stream

START = datetime(2024, 1, 1)


def averages(rows):
    found = {r["reading_id"]: r["pressure_smooth"] for r in rows.select("reading_id", "pressure_smooth").collect()}
    assert len(found) == rows.count()
    return found


def test_whole_table(spark, small_dir, tmp_path):
    final = averages(jobs.stream_moving_average(spark, small_dir, str(tmp_path)))
    expected = averages(jobs.moving_average_by_client(spark, small_dir))
    assert len(final) > 0.8 * len(expected)
    assert final == pytest.approx({i: expected[i] for i in final})


def test_late_readings_and_stops(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(600):  # about one reading an hour, delivered up to five days later
        at = START + timedelta(hours=i // 2, minutes=rng.choice([0, 0, 7]))
        sent = at + timedelta(hours=rng.choice([1, 2, 30, 119]))
        rows.append((i, "f.xlsx", i, ["c", "d"][i % 2], str(at), str(rng.randint(1, 90)) if i % 11 else "n/a", "1", "1", None, sent))
    rows.sort(key=lambda r: r[9])
    folder, root = f"{tmp_path}/arrivals", f"{tmp_path}/smoothed"
    expected = averages(moving_average_by_client(valid_readings(spark.createDataFrame(rows, schemas.METER_READINGS))))
    for part in range(6):
        spark.createDataFrame(rows[100 * part : 100 * part + 100], schemas.METER_READINGS).coalesce(1).write.mode("append").parquet(folder)
        if part in (2, 5):  # stopped and started again in between
            smoothing.stream_moving_average(meter_reading_stream(spark, folder, max_files_per_trigger=1), root, 5).awaitTermination()
    final = averages(smoothing.final_averages(spark, root))
    assert 300 < len(final) < len(expected)
    assert final == pytest.approx({i: expected[i] for i in final})

    # A reading that is far too late is written without an average, and a repeated batch adds nothing.
    late = (999, "f.xlsx", 1, "c", str(START), "5", "1", "1", None, rows[-1][9])
    for _ in range(2):
        smoothing.smooth_batch(spark.createDataFrame([late], schemas.METER_READINGS), 6, root, 5)
    again = averages(smoothing.final_averages(spark, root))
    assert again.pop(999) is None and again == final
