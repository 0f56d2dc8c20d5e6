"""Column decoders on hand-made values, including malformed ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import columns as C


def _one(spark, expr, value, type_="double"):
    df = spark.createDataFrame([(value,)], f"x {type_}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "offset, expected",
    [
        (20545.0, dt.date(2016, 4, 1)),
        (20545.9, dt.date(2016, 4, 1)),
        (-1.0, dt.date(1959, 12, 31)),
        (-0.5, dt.date(1959, 12, 31)),
        (0.0, None),
        (None, None),
        (float("nan"), None),
        (1e12, None),
    ],
)
def test_sas_days_to_date(spark, offset, expected):
    assert _one(spark, C.sas_days_to_date, offset) == expected


def test_zero_offset_can_be_a_date(spark):
    assert _one(spark, lambda c: C.sas_days_to_date(c, zero_is_missing=False), 0.0) == dt.date(1960, 1, 1)


@pytest.mark.parametrize(
    "text, lat, lon",
    [
        (" 40.25, -74.5 ", 40.25, -74.5),
        ("40.25,-74.5,9", 40.25, -74.5),
        ("40.25", 40.25, None),
        (None, None, None),
        ("x,y", None, None),
        ("n/a, n/a", None, None),
        ("NaN, 3", None, 3.0),
        ("\t12.5 ,\t-3 \n", 12.5, -3.0),
    ],
)
def test_coordinates(spark, text, lat, lon):
    got_lat = _one(spark, C.parse_latitude, text, "string")
    got_lon = _one(spark, C.parse_longitude, text, "string")
    assert (got_lat is None) == (lat is None) and (lat is None or math.isclose(got_lat, lat, rel_tol=1e-6))
    assert (got_lon is None) == (lon is None) and (lon is None or math.isclose(got_lon, lon, rel_tol=1e-6))


@pytest.mark.parametrize(
    "region, state",
    [("US-CA", "CA"), ("US-U-A", "A"), ("CA", "CA"), ("US-", ""), (None, None), (" US-U-A ", "A"), ("\tUS-ME\t", "ME")],
)
def test_region_suffix(spark, region, state):
    assert _one(spark, C.region_suffix, region, "string") == state


@pytest.mark.parametrize(
    "day, year, week, weekday, iso_year",
    [(dt.date(2016, 1, 1), 2016, 53, 6, 2015), (dt.date(2016, 4, 3), 2016, 13, 1, 2016)],
)
def test_calendar_parts(spark, day, year, week, weekday, iso_year):
    assert _one(spark, C.date_year, day, "date") == year
    assert _one(spark, C.date_iso_week, day, "date") == week
    assert _one(spark, C.date_weekday, day, "date") == weekday
    assert _one(spark, C.date_iso_year, day, "date") == iso_year


def test_week_start_is_monday(spark):
    assert _one(spark, C.date_week_start, dt.date(2016, 4, 3), "date") == dt.date(2016, 3, 28)
    assert _one(spark, C.date_week_start, dt.date(2016, 3, 28), "date") == dt.date(2016, 3, 28)


@pytest.mark.parametrize("value, expected", [(2.7, 2), (-2.7, -2), (float("nan"), None), (5.5e10, None), (None, None)])
def test_to_int_truncates(spark, value, expected):
    assert _one(spark, C.to_int, value) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("20160230", None), ("20160229", dt.date(2016, 2, 29)), ("2016022", None), ("D/S", None), (None, None)],
)
def test_yyyymmdd(spark, text, expected):
    assert _one(spark, C.yyyymmdd_to_date, text, "string") == expected


@pytest.mark.parametrize("text, expected", [("12312016", dt.date(2016, 12, 31)), ("D/S", None), ("13012016", None)])
def test_mmddyyyy(spark, text, expected):
    assert _one(spark, C.mmddyyyy_to_date, text, "string") == expected


@pytest.mark.parametrize("text, expected", [("12", 12), (" -40 ", -40), ("12.5", None), ("", None), ("abc", None)])
def test_integer_or_null(spark, text, expected):
    assert _one(spark, C.integer_or_null, text, "string") == expected


def test_stable_id_marks_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, "a")], "p string, q string")
    ids = [r[0] for r in df.select(C.stable_id("p", "q")).collect()]
    assert len(set(ids)) == 3 and all(i >= 0 for i in ids)


def test_percent_guards_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a int, b int")
    assert [r[0] for r in df.select(C.percent(F.col("a"), F.col("b"))).collect()] == [None, None, 25.0]
