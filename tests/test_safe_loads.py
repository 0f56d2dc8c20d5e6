"""Loads that would empty a table, and results worked out by hand. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.profile import drop_sparse_columns
from starmart.operators.quality import EmptyTableError
from starmart.plans import reports, warehouse as W
from starmart.plans.tables import build_weather
from starmart.sources.feeds import ARRIVALS, TEMPERATURES, read_feed


def test_empty_feed_keeps_the_stored_table(spark, sf_small, workdir):
    raw = read_feed(spark, sf_small, TEMPERATURES)
    before = W.load_weather(spark, raw, workdir).table.count()
    with pytest.raises(EmptyTableError):
        W.load_weather(spark, raw.limit(0), workdir)
    assert W.read_table(spark, W.table_path(workdir, W.WEATHER_TABLE), W.WEATHER_TABLE).count() == before > 0


def test_empty_month_keeps_its_stored_rows(spark, sf_small, workdir):
    raw = read_feed(spark, sf_small, ARRIVALS)
    W.refresh_month(spark, raw, workdir, 2016, 4)
    before = W.read_fact_month(spark, workdir, 2016, 4).count()
    with pytest.raises(EmptyTableError):
        W.refresh_month(spark, raw.where("i94mon <> 4"), workdir, 2016, 4)
    assert W.read_fact_month(spark, workdir, 2016, 4).count() == before > 0


def test_refreshed_dates_are_in_the_calendar(spark, sf_small, workdir):
    W.refresh_month(spark, read_feed(spark, sf_small, ARRIVALS), workdir, 2016, 4)
    days = W.rebuild_calendar(spark, workdir).table
    dates = W.read_fact_month(spark, workdir, 2016, 4).select("arrival_date").where("arrival_date is not null")
    assert dates.join(days, dates["arrival_date"] == days["arrival_date"], "left_anti").isEmpty()


def test_weather_ids_survive_repartitioning(spark, sf_small):
    raw = read_feed(spark, sf_small, TEMPERATURES)
    ids = [sorted(r["id"] for r in build_weather(x).collect()) for x in (raw, raw.repartition(7).orderBy(F.rand(1)))]
    assert ids[0] == ids[1] and len(set(ids[0])) == len(ids[0]) > 0


def test_column_at_the_threshold_stays(spark):
    rows = [(1, None, None)] * 4 + [(1, "x", None)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    assert drop_sparse_columns(df, 80.0).columns == ["a", "b"]
    assert drop_sparse_columns(df.limit(0), 80.0).columns == ["a", "b", "c"]


def test_overstays_and_weekdays_by_hand(spark):
    day = dt.date(2016, 4, 3)  # a Sunday
    rows = [
        (245, 2016, 4, day, dt.date(2016, 5, 2), "05012016", "NYC"),
        (245, 2016, 4, day, dt.date(2016, 5, 1), "05012016", "NYC"),
        (245, 2016, 4, None, dt.date(2016, 5, 1), "D/S", "NYC"),
        (None, 2016, 4, day, None, "05012016", "LOS"),
    ]
    names = "country_residence_code int, arrival_year int, arrival_month int, arrival_date date, departure_date date"
    fact = spark.createDataFrame(rows, f"{names}, allowed_stay_until string, admission_port string")
    stays = {tuple(r) for r in reports.overstays_by_residence_country(fact).collect()}
    assert stays == {(245, 2016, 4, 2, 1, 50.0), (None, 2016, 4, 0, 0, None)}
    days = {(r[0], r[1]): (r[2], round(r[3], 2)) for r in reports.port_weekday_profile(fact).collect()}
    assert days == {("NYC", 1): (2, 66.67), ("NYC", None): (1, 33.33), ("LOS", 1): (1, 100.0)}
