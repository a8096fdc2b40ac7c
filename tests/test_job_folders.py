"""Single jobs read and write the folders that a caller names."""

from meterwatch import jobs, schemas
from meterwatch.sources.layers import layer_scan
from meterwatch.sources.models import load_model


def test_layers_in_given_folders(spark, small_dir, tmp_path):
    date = "2024-05-01"
    trusted, refined, model = (f"{tmp_path}/{name}" for name in ("trusted", "refined", "model"))
    written = jobs.build_trusted(spark, small_dir, date, trusted)
    assert layer_scan(spark, trusted, schemas.TRUSTED, date).count() == written.count()
    # The raw tables aren't needed again: the refined layer is made from the stored trusted one.
    out = jobs.build_refined(spark, "no such folder", date, trusted, refined, model)
    assert out.count() == written.count() == layer_scan(spark, refined, schemas.REFINED, date).count()
    assert load_model(spark, model).centroids.count() == 5


def test_predictions_by_a_stored_model(spark, small_dir, tmp_path):
    model = jobs.trained(spark, small_dir)[2]
    batch = jobs.predict_batch(spark, small_dir, model, f"{tmp_path}/batch")
    assert spark.read.parquet(f"{tmp_path}/batch").count() == batch.count() > 0
    for _ in range(2):  # a second call finds no new requests
        stream = jobs.predict_stream(spark, small_dir, model, f"{tmp_path}/stream")
        assert sorted(stream.select("request_id", "response").collect()) == sorted(batch.select("request_id", "response").collect())
