"""Lasting new levels of a client's volume are found where they were planted, and nowhere else."""

import datetime as dt
import random

from meterwatch.operators import seasons
from meterwatch.operators.seasons import level_shifts


def test_planted_shifts(spark):
    rng = random.Random(6)
    start, rows = dt.datetime(2024, 1, 1), []
    levels = {"steady": lambda d: 10, "replaced": lambda d: 10 if d < 40 else 25, "twice": lambda d: 30 if d < 30 else 12 if d < 70 else 40, "short": lambda d: 5 if d < 13 else 50}
    for client, level in levels.items():
        for day in range(100 if client != "short" else 26):
            for _ in range(12 if client == "replaced" else 3):
                spike = rng.random() < 0.05  # single odd readings are no new level
                rows.append((len(rows), client, start + dt.timedelta(days=day, minutes=rng.randrange(1440)), level(day) + rng.random() + (200 if spike and client == "replaced" else 0)))
    found = level_shifts(spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, volume double")).collect()
    days = {client: sorted((r["shift_date"] - start.date()).days for r in found if r["client"] == client) for client in levels}
    assert days == {"steady": [], "replaced": [40], "twice": [30, 70], "short": []}
    assert all(abs(r["volume_before"] - r["volume_after"]) > 10 for r in found)


def test_seasonal_anomalies_copy_no_slots(spark, monkeypatch):
    copied, join = [], seasons.join_salted
    monkeypatch.setattr(seasons, "join_salted", lambda rows, few, keys, how="inner": copied.append(list(keys)) or join(rows, few, keys, how))
    volumes = [10.0, 11.0, 12.0, 13.0, 14.0, 90.0]
    monday = dt.datetime(2024, 1, 1, 8)
    rows = [(i, "a", monday + dt.timedelta(weeks=i), v) for i, v in enumerate(volumes)] + [(9, "a", monday + dt.timedelta(days=1), 5.0)]
    found = seasons.seasonal_anomalies(spark.createDataFrame(rows, "reading_id long, client string, ts timestamp_ntz, volume double")).collect()
    assert {r["reading_id"]: (r["usual_volume"], r["spread"], r["anomaly_flag"]) for r in found} == {**{i: (12.5, 1.5, int(i == 5)) for i in range(6)}, 9: (None, None, None)}
    assert copied == [["client"]]  # there are few clients, but many slots
