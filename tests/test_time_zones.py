"""Wall-clock times give the same averages in every session time zone."""

import pytest

from meterwatch.operators import cleaning
from meterwatch.operators.smoothing import moving_average_by_client, moving_average_global


@pytest.mark.parametrize("zone", ["America/New_York", "America/Lima"])
@pytest.mark.parametrize("average", [moving_average_global, moving_average_by_client])
def test_averages_over_a_clock_change(spark, make_raw, zone, average):
    raw = make_raw([(h * 60 + m, f"c{m % 2}", f"2024-03-10 0{h}:{m:02}:00", str(h * 60 + m), "2", "3") for h in range(5) for m in range(0, 60, 7)])

    def result():
        return sorted((r["reading_id"], r["pressure_smooth"]) for r in average(cleaning.valid_readings(raw)).collect())

    want = result()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert result() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
