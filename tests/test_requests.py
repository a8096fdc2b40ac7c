"""Request bodies are valid only as one strict JSON object with three numeric fields."""

import shutil

import pytest

from meterwatch import jobs
from meterwatch.operators.requests import validate_requests
from meterwatch.streaming.sources import meter_reading_stream, stream_path

GOOD = '{"presion": 1.5, "temperatura": "\\t20 ", "volumen": 3e1, "extra": {"a": 1}}'


@pytest.mark.parametrize(
    ("body", "valid"),
    [
        (GOOD, True),
        ("\n\t" + GOOD + " ", True),
        (GOOD + " xyz", False),
        (GOOD + GOOD, False),
        (GOOD + "," + GOOD, False),
        (GOOD.replace('"presion"', "'presion'"), False),
        (GOOD[:-3], False),
        (GOOD.replace("1.5", '"25,5"'), False),
        (GOOD.replace("presion", "Presion"), False),
        ('{"presion": 1, "volumen": 2}', False),
        ("{}", False),
        ("[]", False),
        ("null", False),
        ("", False),
        ("text", False),
        (None, False),
    ],
)
def test_bodies(spark, body, valid):
    row = validate_requests(spark.createDataFrame([(1, body)], "request_id long, body string")).first()
    assert (row["error"] is None) == valid
    assert (row["presion"], row["temperatura"], row["volumen"]) == ((1.5, 20.0, 30.0) if valid else (None, None, None))


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_table_of_any_layout(spark, make_raw, tmp_path, files):
    raw = make_raw([(i, "a", f"2024-01-0{i} 10:00", " 1\t", "2", "3") for i in range(1, 8)])
    stored = tmp_path / "meter_readings.parquet"
    if files > 1:
        raw.repartition(files).write.parquet(str(stored))
    else:
        raw.coalesce(1).write.parquet(str(tmp_path / "parts"))
        shutil.copy(next((tmp_path / "parts").glob("part-*.parquet")), stored)
    name = f"seen_{files}"
    query = meter_reading_stream(spark, stream_path(str(tmp_path), "meter_readings")).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 7
    assert jobs.stream_clean_readings(spark, str(tmp_path)).count() == 7


def test_a_filter_does_not_repeat_the_parse(spark):
    requests = spark.createDataFrame([(1, GOOD), (2, "{}")], "request_id long, body string")
    good = validate_requests(requests).where("error is null")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r["request_id"], r["presion"], r["temperatura"], r["volumen"]) for r in good.collect()] == [(1, 1.5, 20.0, 30.0)]
