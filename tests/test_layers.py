"""Layers: reruns replace one date, tables follow added columns and refuse changed types."""

import pytest

from meterwatch import schemas
from meterwatch.sources import layers
from meterwatch.sources.models import Model, load_model, save_model


def test_layer_and_table(spark, tmp_path):
    path, home = str(tmp_path / "layer"), str(tmp_path / "home")

    def write(rows, schema="a int, processing_date string", **kw):
        layers.write_layer(spark.createDataFrame(rows, schema), path, **kw)

    write([(1, "2024-01-01"), (2, "2024-01-02")])
    write([(3, "2024-01-02")])
    assert sorted(map(tuple, layers.read_layer(spark, path).collect())) == [(1, "2024-01-01"), (3, "2024-01-02")]
    write([(4, "2024-01-02")], mode="append")
    layers.register_table(spark, "layer_test", "rows", path, home)
    counts = {r["processing_date"]: r["rows"] for r in layers.partition_rows(spark, "layer_test", "rows").collect()}
    assert counts == {"2024-01-01": 1, "2024-01-02": 2}

    write([(5, "x", "2024-01-03")], "a int, b string, processing_date string")
    layers.register_table(spark, "layer_test", "rows", path, home)
    found = layers.layer_sql(spark, "select a, b from layer_test.rows where processing_date >= '2024-01-02'", str(tmp_path / "result"))
    assert sorted(map(tuple, found.collect())) == [(3, None), (4, None), (5, "x")]

    # A table of that name elsewhere is only replaced on request.
    other = str(tmp_path / "other")
    layers.write_layer(spark.createDataFrame([(9, "2024-01-01")], "a int, processing_date string"), other)
    with pytest.raises(ValueError, match="already a table"):
        layers.register_table(spark, "layer_test", "rows", other, home)
    layers.register_table(spark, "layer_test", "rows", other, home, replace=True)
    assert spark.table("layer_test.rows").count() == 1
    layers.register_table(spark, "layer_test", "rows", path, home, replace=True)
    assert spark.table("layer_test.rows").count() == 4

    write([("y", "2024-01-04")], "a string, processing_date string")
    with pytest.raises(Exception, match="(?i)merge"):
        layers.register_table(spark, "layer_test", "rows", path, home)


def test_scan_takes_the_latest_date(spark, tmp_path):
    path = str(tmp_path / "layer")
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "reading_id long, processing_date string")
    layers.write_layer(rows, path)
    assert [r["reading_id"] for r in layers.layer_scan(spark, path, rows.schema).collect()] == [2]
    assert [r["reading_id"] for r in layers.layer_scan(spark, path, rows.schema, "2024-01-01").collect()] == [1]
    assert layers.layer_scan(spark, path, rows.schema, "2023-01-01").count() == 0


def test_model_without_detectors(spark, tmp_path):
    scaler = spark.createDataFrame([(["volume"], [1.0], [2.0])], schemas.SCALER)
    centroids = spark.createDataFrame([(0, [0.5]), (1, [1.5])], schemas.CENTROIDS)
    root = save_model(Model(scaler, centroids), str(tmp_path / "model"))
    loaded = load_model(spark, root)
    assert loaded.scaler.collect() == scaler.collect() and sorted(loaded.centroids.collect()) == sorted(centroids.collect())
    assert loaded.detectors.count() == 0
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "nothing"))
