"""Jobs whose results leave some values open: checked on everything that is fixed."""

import datetime as dt

from pyspark.sql import functions as F

from starmart import runners as R
from starmart.plans import reference_sql as S
from tests.compare import differences, duckdb_rows


def _without_id_matches(spark, job, sql, data_dir):
    df = job(spark, data_dir)
    assert df.select("id").distinct().count() == df.count()
    assert dict(df.dtypes)["id"] == "bigint"
    cols, rows = duckdb_rows(data_dir, sql)
    problems = differences(df.drop("id"), cols, rows)
    assert not problems, "\n".join(problems)


def test_load_demographics(spark, sf_mid, data_root):
    for d in (sf_mid, f"{data_root}/odd"):
        _without_id_matches(spark, R.load_demographics, S.DEMOGRAPHICS_ROWS, d)


def test_load_weather(spark, sf_mid, data_root):
    for d in (sf_mid, f"{data_root}/odd"):
        _without_id_matches(spark, R.load_weather, S.WEATHER_ROWS, d)


def test_load_calendar(spark, sf_mid, data_root):
    for d in (sf_mid, f"{data_root}/odd"):
        _without_id_matches(spark, R.load_calendar, S.CALENDAR_FROM_RAW, d)


def test_preview_rows_are_input_rows(spark, sf_small):
    preview = R.preview_rows(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/i94_arrivals.parquet")
    assert preview.count() == 3 and preview.columns == raw.columns
    assert preview.exceptAll(raw).count() == 0


def test_latest_weather_rows(spark, data_root):
    d = f"{data_root}/odd"
    got = R.latest_weather_rows(spark, d, k=5).collect()
    assert len(got) == 5
    dates = [r["datetime"] for r in got]
    assert dates == sorted(dates, reverse=True)
    raw = spark.read.parquet(f"{d}/state_temperatures.parquet").where(F.col("Country") == "United States")
    newest = raw.select(F.max(F.to_date("dt"))).first()[0]
    assert dates[0] == newest and isinstance(newest, dt.date)


def test_describe_feeds(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = R.describe_feeds(spark, d).collect()
    arrivals = [r for r in rows if r["table_name"] == "i94_arrivals"]
    assert [r["column_name"] for r in arrivals][:3] == ["cicid", "i94yr", "i94mon"]
    assert {r["data_type"] for r in rows} == {"double", "string", "int"}
    assert all(r["nullable"] for r in rows) and len({r["table_name"] for r in rows}) == 4
