import math

import pytest

from meterwatch.operators import bands, cleaning, quantiles
from meterwatch.operators.quantiles import exact_percentiles
from meterwatch.operators.reports import flagged_readings_by_client
from meterwatch.plans.trusted import labelled_readings


def _label(make_raw, volumes, pressures=None):
    rows = []
    for i, v in enumerate(volumes):
        p = "1" if pressures is None else pressures[i]
        rows.append((i + 1, "A", f"2024-01-{i + 1:02d} 00:00:00", p, "1", v))
    raw = make_raw(rows)
    b = bands.client_bands(raw)
    labelled = bands.band_label(cleaning.valid_readings(raw), b)
    return b.collect()[0], {float(r["volume"]): r["anomaly_flag"] for r in labelled.collect()}


def test_strict_bounds(make_raw):
    band, flags = _label(make_raw, [str(v) for v in range(0, 101, 10)])
    assert band["p10"] == pytest.approx(10) and band["p90"] == pytest.approx(90)
    assert [v for v, f in flags.items() if f] == [0.0, 100.0]


def test_band_is_taken_before_cleaning(make_raw):
    band, flags = _label(make_raw, ["1", "2", "3", "4", "100"], pressures=["1", "1", "1", "1", None])
    assert band["p10"] == pytest.approx(1.4) and band["p90"] == pytest.approx(61.6)
    assert len(flags) == 4
    assert [v for v, f in flags.items() if f] == [1.0]


def test_nan_volume_is_skipped(make_raw):
    band, _ = _label(make_raw, ["1", "2", "3", "NaN"])
    assert band["p90"] == pytest.approx(2.8)
    assert not math.isnan(band["p90"])


def test_one_reading_is_normal(make_raw):
    band, flags = _label(make_raw, ["7"])
    assert band["p10"] == band["p90"] == 7.0
    assert flags == {7.0: 0}


def test_interpolated_and_discrete_percentiles_differ(spark, make_raw):
    _, flags = _label(make_raw, [str(v) for v in range(1, 11)])
    assert [v for v, f in flags.items() if f] == [1.0, 10.0]
    df = spark.createDataFrame([(0, float(v), float(v), float(v)) for v in range(1, 11)], "cluster int, pressure double, temperature double, volume double")
    exact = bands.cluster_bands_exact(df).collect()[0]
    assert (exact["volume_p10"], exact["volume_p90"]) == (1.0, 9.0)
    flagged = bands.feature_band_flags(df, bands.cluster_bands_exact(df)).where("volume_flag = 1").collect()
    assert len(flagged) == 1


def test_exact_bands_on_a_hot_group(spark):
    # one group holds most rows: the refinement must still give the exact values
    n = 20000
    df = spark.range(n).selectExpr(
        "cast(case when id < 15000 then 0 else 1 + id % 4 end as int) as cluster",
        "cast((id * 7919) % 10007 as double) as pressure",
        "cast(id % 97 as double) as temperature",
        "cast((id * 31) % 1009 as double) / 10 as volume",
    )
    got = {r["cluster"]: r for r in bands.cluster_bands_exact(df).collect()}
    pdf = df.toPandas()
    for c, g in pdf.groupby("cluster"):
        for m in ("pressure", "temperature", "volume"):
            s = g[m].sort_values().to_numpy()
            for q in (0.1, 0.9):
                expect = s[max(0, math.ceil(round(q * len(s), 9)) - 1)]
                assert got[c][f"{m}_p{int(q * 100)}"] == expect


def test_band_of_a_client_with_more_rows_than_one_ranking_takes(spark):
    rows = spark.range(50000).selectExpr("id as reading_id", "'big' as client", "double((id * 7919) % 49999) / 7 as volume")
    band = bands.client_bands_typed(rows).first()
    volumes = rows.toPandas()["volume"]
    assert (band["p10"], band["p90"]) == pytest.approx((volumes.quantile(0.1), volumes.quantile(0.9)))


def test_the_largest_client_is_spread_over_tasks(spark, make_raw, capsys):
    raw = make_raw([(i, "a", "2024-01-01", "1", "1", str(i)) for i in range(9)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        flagged_readings_by_client(labelled_readings(raw)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    counted, joined = plan.index("hashpartitioning(client#"), plan.index(", _salt#")
    assert counted < joined  # the count has an exchange of its own above the join
    assert "_salt" not in plan[counted : plan.index(")", counted)]


def test_the_source_of_a_large_group_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(30000).selectExpr("'big' as client", "double((id * 7919) % 29989) as volume").mapInPandas(count, "client string, volume double")
    found = exact_percentiles(rows, ["client"], "volume", {"median": 0.5}).first()
    assert found["median"] == pytest.approx(14994, abs=6)
    assert read.value == 30000


def test_exact_bands_read_their_rows_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "cluster int, pressure double, temperature double, volume double"
    rows = spark.range(60000).selectExpr("int(id % 2) as cluster", "double((id * 7919) % 59999) as pressure", "double(5) as temperature", "pow(1.001, id % 30011) as volume")
    found = {r["cluster"]: r for r in bands.cluster_bands_exact(rows.mapInPandas(count, schema)).collect()}
    assert read.value == 120000
    for cluster, own in rows.toPandas().groupby("cluster"):
        for m in ("pressure", "temperature", "volume"):
            values = sorted(own[m])
            assert (found[cluster][f"{m}_p10"], found[cluster][f"{m}_p90"]) == (values[2999], values[26999])


def test_exact_bands_where_the_sketch_is_wrong(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH", 8)
    monkeypatch.setattr(quantiles, "NEAR", 0.0)
    rows = spark.range(40001).selectExpr("0 as cluster", "double((id * 7919) % 40001) as pressure", "double(null) as temperature", "double('NaN') as volume")
    found = bands.cluster_bands_exact(rows).first()
    assert (found["pressure_p10"], found["pressure_p90"], found["temperature_p10"], found["volume_p90"]) == (4000, 36000, None, None)
