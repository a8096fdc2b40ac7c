import datetime as dt
import math

import pytest

from meterwatch.operators import cleaning


def test_parse_and_cast_odd_texts(make_raw):
    raw = make_raw(
        [
            (1, "A", "2024-01-05 10:00:00", "1.5", "20", "100"),
            (2, "A", " 2024-01-06 ", "NaN", "x", ""),
            (3, "A", "not a date", "1,5", "#N/A", "3"),
            (4, "A", None, None, None, None),
        ]
    )
    got = {r["reading_id"]: r for r in cleaning.type_readings(raw).collect()}
    assert got[1]["ts"] == dt.datetime(2024, 1, 5, 10)
    assert got[1]["pressure"] == 1.5 and got[1]["volume"] == 100.0
    assert got[2]["ts"] == dt.datetime(2024, 1, 6)
    assert math.isnan(got[2]["pressure"])
    assert got[2]["temperature"] is None and got[2]["volume"] is None
    assert got[3]["ts"] is None and got[3]["pressure"] is None and got[3]["temperature"] is None
    assert got[4]["ts"] is None and got[4]["volume"] is None


def test_drop_incomplete_keeps_only_complete_rows(make_raw):
    raw = make_raw(
        [
            (1, "A", "2024-01-05 10:00:00", "1", "2", "3"),
            (2, "A", "2024-01-05 11:00:00", "NaN", "2", "3"),
            (3, "A", "2024-01-05 12:00:00", "1", None, "3"),
            (4, "B", "bad", "1", "2", "3"),
            (5, "B", "2024-01-05 12:00:00", "1", "2", "3"),
        ]
    )
    valid = cleaning.valid_readings(raw)
    assert sorted(r["reading_id"] for r in valid.collect()) == [1, 5]
    assert valid.columns == ["reading_id", "client", "ts", "pressure", "temperature", "volume"]


def test_stage_counts_per_file(make_raw):
    raw = make_raw([(1, "A", "2024-01-05", "1", "2", "3"), (2, "A", "x", "1", "2", "3")])
    row = cleaning.stage_counts(raw).collect()[0]
    assert (row["loaded"], row["valid"], row["dropped"]) == (2, 1, 1)


def test_repeated_readings_counts_copies(make_raw):
    raw = make_raw(
        [
            (1, "A", "2024-01-05 10:00:00", "1", "2", "3"),
            (2, "A", "2024-01-05 10:00:00", "1", "2", "4"),
            (3, "A", "2024-01-05 10:00:00", "1", "2", "4"),
            (4, "A", "2024-01-05 11:00:00", "1", "2", "3"),
        ]
    )
    rows = cleaning.repeated_readings(raw).collect()
    assert len(rows) == 1
    assert (rows[0]["copies"], rows[0]["volumes"], rows[0]["first_reading_id"]) == (3, 2, 1)


def test_empty_result_refused(make_raw):
    raw = make_raw([(1, "A", "bad", "1", "2", "3")])
    with pytest.raises(ValueError):
        cleaning.require_rows(cleaning.valid_readings(raw), "trusted layer")


def test_a_filter_on_typed_cells_parses_them_once(make_raw):
    raw = make_raw([(1, "a", "2024-01-01", "1", "2", "3"), (2, "a", "2024-01-01", "x", "2", "3")])
    valid = cleaning.valid_readings(raw)
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 4
    assert [r["reading_id"] for r in valid.collect()] == [1]
