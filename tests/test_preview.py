"""The preview shows the labels that the trusted layer will hold."""

from meterwatch import jobs
from meterwatch.plans.trusted import labelled_readings, preview


def test_preview_equals_the_full_labels(spark, small_dir):
    raw = jobs.raw(spark, small_dir)
    full = labelled_readings(raw).select("reading_id", "anomaly_label").orderBy("reading_id")
    assert sorted(preview(raw).collect()) == full.limit(20).collect()


def test_preview_of_a_short_table(spark, make_raw):
    raw = make_raw([(1, "a", "2024-01-01", "1", "2", "3"), (2, "a", "#N/A", "1", "2", "3")])
    assert [r["reading_id"] for r in preview(raw).collect()] == [1]


def test_the_shown_readings_are_looked_up_once(make_raw):
    shown = preview(make_raw([(i, "a", "2024-01-01", "1", "2", str(i)) for i in range(30)]), 3)
    assert "source_file" not in shown._jdf.queryExecution().optimizedPlan().toString()  # no further scan of the raw rows
    assert sorted(r["reading_id"] for r in shown.collect()) == [0, 1, 2]
