"""Property tests: column decoders against plain-Python statements of the same rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import columns as C

EPOCH = dt.date(1960, 1, 1)
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_sas_date(x):
    if x is None or math.isnan(x) or x == 0:
        return None
    days = math.floor(x)
    try:
        return EPOCH + dt.timedelta(days=days)
    except OverflowError:
        return None


def py_part(text, index):
    if text is None:
        return None
    parts = text.strip().split(",")
    if len(parts) < index:
        return None
    part = parts[index - 1].strip()
    return float(part) if DECIMAL.match(part) else None


def py_region(text):
    if text is None:
        return None
    return text.strip().rsplit("-", 1)[-1]


offsets = st.one_of(
    st.none(),
    st.just(0.0),
    st.just(float("nan")),
    st.floats(min_value=-700000, max_value=2900000, allow_nan=False),
    st.integers(min_value=-30000, max_value=40000).map(float),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(offsets, min_size=1, max_size=40))
def test_sas_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.sas_days_to_date("x")).collect()]
    assert got == [py_sas_date(v) for v in values]


number_text = st.one_of(
    st.floats(min_value=-180, max_value=180, allow_nan=False).map(lambda f: f"{f:.5f}"),
    st.integers(min_value=-90, max_value=90).map(str),
    st.sampled_from(["n/a", "", " ", "NaN", "x1", "1.2.3", ".5", "-0.25", "+3"]),
)
coordinates = st.one_of(
    st.none(),
    st.lists(number_text, min_size=1, max_size=3).map(lambda parts: ", ".join(parts)),
    st.tuples(number_text, number_text).map(lambda p: f"  {p[0]},{p[1]} "),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(coordinates, min_size=1, max_size=30))
def test_coordinates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select(C.parse_latitude("c"), C.parse_longitude("c")).collect()
    for (lat, lon), text in zip(got, values):
        for value, expected in ((lat, py_part(text, 1)), (lon, py_part(text, 2))):
            assert (value is None) == (expected is None), text
            if expected is not None:
                assert math.isclose(value, expected, rel_tol=1e-6, abs_tol=1e-6), text


regions = st.one_of(
    st.none(),
    st.text(alphabet="US-ABCXYZ ", min_size=0, max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(regions, min_size=1, max_size=30))
def test_region_suffix_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(C.region_suffix("r")).collect()]
    assert got == [py_region(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=40))
def test_calendar_parts_match_python(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(
        C.date_iso_week("d"), C.date_iso_year("d"), C.date_weekday("d"), C.date_week_start("d"), F.col("d")
    ).collect()
    for week, iso_year, weekday, start, d in got:
        y, w, wd = d.isocalendar()
        assert (week, iso_year) == (w, y)
        assert weekday == wd % 7 + 1
        assert start == d - dt.timedelta(days=wd - 1)
