import datetime as dt

from pyspark.sql import functions as F

from meterwatch.functions.calendar import easter_sunday
from meterwatch.operators import holidays


def test_easter_sunday(spark):
    df = spark.createDataFrame([(2019,), (2023,), (2024,)], "year int")
    got = [r["d"] for r in df.select(easter_sunday("year").alias("d")).orderBy("d").collect()]
    assert got == [dt.date(2019, 4, 21), dt.date(2023, 4, 9), dt.date(2024, 3, 31)]


def test_holiday_edge_and_duplicate_calendar_dates(spark):
    readings = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 23, 59, 59)), (2, dt.datetime(2024, 1, 2, 0, 0, 0))],
        "reading_id long, ts timestamp_ntz",
    )
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 1),)], "holiday_date date")
    joined = {r["reading_id"]: r["is_holiday"] for r in holidays.holiday_flag(readings, calendar).collect()}
    assert joined == {1: True, 2: False}
    rule = {r["reading_id"]: r["is_holiday"] for r in holidays.holiday_flag(readings).collect()}
    assert rule == joined


def test_rule_and_calendar_join_agree(spark):
    days = spark.range(0, 3 * 366).select(
        F.col("id").alias("reading_id"),
        F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("id").cast("int")).cast("timestamp_ntz").alias("ts"),
    )
    years = holidays.distinct_years(days)
    cal = holidays.holiday_calendar(years)
    a = holidays.holiday_flag(days, cal).select("reading_id", F.col("is_holiday").alias("a"))
    b = holidays.holiday_flag(days).select("reading_id", F.col("is_holiday").alias("b"))
    assert a.join(b, "reading_id").where("a <> b").count() == 0
    last = dt.date(2022, 1, 1) + dt.timedelta(days=3 * 366 - 1)
    assert a.where("a").count() == cal.where(F.col("holiday_date") <= F.lit(last)).count()
