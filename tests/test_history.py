"""Late deliveries, gaps and episodes compared with plain loops over each client's readings."""

from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.operators import history
from meterwatch.operators.cleaning import drop_incomplete, type_readings
from meterwatch.plans.trusted import labelled_readings


def _by_client(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["client"]].append(r)
    return out


def test_late_readings(spark, small_dir):
    raw = jobs.raw(spark, small_dir)
    rows = drop_incomplete(type_readings(raw), keep=None).select("reading_id", "client", "ts", "delivered_at").collect()

    def latest_before(readings):
        """Latest time among strictly earlier deliveries, by delivery."""
        seen, out = None, {}
        for when, batch in groupby(sorted(readings, key=lambda r: r["delivered_at"]), key=lambda r: r["delivered_at"]):
            out[when] = seen
            seen = max([r["ts"] for r in batch] + ([seen] if seen else []))
        return out

    overall, want = latest_before(rows), {}
    for readings in _by_client(rows).values():
        own = latest_before(readings)
        for r in readings:
            latest = own[r["delivered_at"]]
            if latest and latest > r["ts"]:
                delays = (latest - r["ts"]).total_seconds(), (overall[r["delivered_at"]] - r["ts"]).total_seconds()
                want[r["reading_id"]] = (latest, *map(pytest.approx, delays))
    got = {r["reading_id"]: (r["latest_ts"], r["delay_seconds"], r["stream_delay_seconds"]) for r in history.late_readings(raw).collect()}
    assert want and got == want


def test_gaps(spark, small_dir):
    valid = jobs.valid(spark, small_dir)
    want = {}
    for client, readings in _by_client(valid.select("client", "ts").collect()).items():
        times = sorted({r["ts"] for r in readings})
        steps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        for start, step in zip(times, steps):
            if step > 3 * median(steps):
                want[client, start] = (pytest.approx(step), pytest.approx(median(steps)))
    got = {(r["client"], r["gap_start"]): (r["gap_seconds"], r["median_seconds"]) for r in history.client_gap_report(valid).collect()}
    assert want and got == want


def test_episodes(spark, small_dir):
    labelled = labelled_readings(jobs.raw(spark, small_dir))
    want = set()
    for client, readings in _by_client(labelled.collect()).items():
        readings.sort(key=lambda r: (r["ts"], r["reading_id"]))
        for flag, run in groupby(readings, key=lambda r: r["anomaly_flag"]):
            run = list(run)
            volumes = [r["volume"] for r in run]
            if flag:
                want.add((client, run[0]["reading_id"], run[0]["ts"], run[-1]["ts"], len(run), min(volumes), max(volumes)))
    got = history.anomaly_episodes(labelled).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_reports_of_no_rows(spark, make_raw):
    raw = make_raw([(1, "a", "#N/A", "1", "2", "3")]).where(F.lit(False))
    assert history.late_readings(raw).count() == 0
    assert history.client_gap_report(drop_incomplete(type_readings(raw))).count() == 0
    assert history.anomaly_episodes(labelled_readings(raw)).count() == 0


def test_late_readings_look_up_deliveries_without_parsing_again(make_raw):
    late = history.late_readings(make_raw([(1, "a", "2024-01-01", "1", "2", "3")]))
    assert late._jdf.queryExecution().optimizedPlan().toString().count("source_file") == 1  # scans of the raw rows
