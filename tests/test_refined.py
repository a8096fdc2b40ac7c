"""Clusters and proxy labels of refined rows against plain Python, and models that follow their data."""

import math
import random
from collections import defaultdict

from meterwatch import jobs, schemas
from meterwatch.plans.refined import refined_rows

MEASURES = schemas.MEASURES


def made_rows(clients=12, readings=30, seed=4, shift=0.0):
    rng = random.Random(seed)
    rows = []
    for c in range(clients):
        size = readings * (20 if c == 0 else 1)  # one client has most of the rows
        rows += [(f"c{c}", [c % 5 * 10 + rng.gauss(shift, 1), c % 3 * 4 + rng.gauss(0, 1), rng.gauss(5, 1)]) for _ in range(size)]
    return rows


def test_clusters_and_proxy_labels(spark):
    rows = made_rows()
    trusted = spark.createDataFrame([(i, c, *v) for i, (c, v) in enumerate(rows)], "reading_id long, client string, pressure double, temperature double, volume double")
    for f in schemas.TRUSTED.fields:
        if f.name not in trusted.columns:
            trusted = trusted.selectExpr("*", f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}")
    refined, model = refined_rows(trusted, "2024-01-31", exact_bands=True)
    got = {r["reading_id"]: r for r in refined.collect()}
    assert len(got) == len(rows)

    scaler, centers = model.scaler.first(), [r["center"] for r in sorted(model.centroids.collect())]
    values = defaultdict(list)
    for client, v in rows:
        values[client].append(v)
    cluster_of = {}
    for client, vs in values.items():
        z = [(sum(v[m] for v in vs) / len(vs) - scaler["mean"][m]) / scaler["scale"][m] for m in range(3)]
        cluster_of[client] = min(range(5), key=lambda i: (sum((a - b) ** 2 for a, b in zip(z, centers[i], strict=True)), i))
    members = defaultdict(list)
    for client, v in rows:
        members[cluster_of[client]].append(v)
    # Discrete percentiles: the smallest value that enough of the rows do not exceed.
    bounds = {c: [[sorted(v[m] for v in vs)[math.ceil(q * len(vs)) - 1] for q in (0.1, 0.9)] for m in range(3)] for c, vs in members.items()}
    assert len(bounds) == 5
    for i, (client, v) in enumerate(rows):
        cluster = cluster_of[client]
        flag = any(x < low or x > high for x, (low, high) in zip(v, bounds[cluster], strict=True))
        assert (got[i]["cluster"], got[i]["proxy_flag"]) == (cluster, int(flag))


def test_new_deliveries_give_a_new_model(spark, make_raw, tmp_path):
    def deliver(shift):
        rows = [(i, c, f"2024-01-{1 + i % 28:02d} 10:00:00", *map(str, v)) for i, (c, v) in enumerate(made_rows(8, 12, shift=shift))]
        make_raw(rows).write.mode("overwrite").parquet(f"{tmp_path}/meter_readings.parquet")
        return jobs.trained(spark, str(tmp_path), "2024-02-01")

    first = deliver(0.0)
    assert jobs.trained(spark, str(tmp_path), "2024-02-01") == first
    assert deliver(3.0)[2] != first[2]
