"""Stored tables: round trips, partition replacement, staging, merging."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.plans import tables as T, warehouse as W
from starmart.sources.feeds import ARRIVALS, read_feed


def _raw(spark, sf_small):
    return read_feed(spark, sf_small, ARRIVALS)


def test_fact_round_trip_keeps_types_and_rows(spark, sf_small, workdir):
    raw = _raw(spark, sf_small)
    result = W.load_arrivals(spark, raw, workdir)
    assert result.table.schema == T.FACT_SCHEMA
    built = T.build_arrivals(raw)
    assert result.table.exceptAll(built).count() == 0 and built.exceptAll(result.table).count() == 0
    check = result.check.first()
    assert check["table_name"] == "immigration" and check["passed"] and check["row_count"] == built.count()
    months = {d for d in os.listdir(os.path.join(workdir, "immigration")) if d.startswith("arrival_year=")}
    assert months == {"arrival_year=2016"}


def test_read_fact_month_prunes_partitions(spark, sf_small, workdir):
    W.load_arrivals(spark, _raw(spark, sf_small), workdir)
    month = W.read_fact_month(spark, workdir, 2016, 4)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_year" in plan and "(arrival_month" in plan
    assert month.where((F.col("arrival_month") != 4) | (F.col("arrival_year") != 2016)).count() == 0
    assert dict(month.dtypes)["arrival_month"] == "int"


def test_static_overwrite_replaces_and_refresh_keeps_other_months(spark, sf_small, workdir):
    raw = _raw(spark, sf_small)
    april, may = W.month_rows(raw, 2016, 4), W.month_rows(raw, 2016, 5)
    W.load_arrivals(spark, april, workdir)
    W.load_arrivals(spark, may, workdir)
    stored = W.read_table(spark, W.table_path(workdir, W.IMMIGRATION), W.IMMIGRATION)
    assert {r[0] for r in stored.select("arrival_month").distinct().collect()} == {5}
    W.refresh_month(spark, raw, workdir, 2016, 4)
    W.refresh_month(spark, raw, workdir, 2016, 5)
    W.refresh_month(spark, raw, workdir, 2016, 5)
    stored = W.read_table(spark, W.table_path(workdir, W.IMMIGRATION), W.IMMIGRATION)
    assert {r[0] for r in stored.select("arrival_month").distinct().collect()} == {4, 5}
    expected = T.build_arrivals(april).count() + T.build_arrivals(may).count()
    assert stored.count() == expected


def test_empty_load_fails(spark, sf_small, workdir):
    raw = _raw(spark, sf_small).where("cicid IS NULL")
    with pytest.raises(Exception):
        W.load_arrivals(spark, raw, workdir)


def test_stage_refuses_existing_target(spark, sf_small, workdir):
    raw = _raw(spark, sf_small)
    target = os.path.join(workdir, "staged")
    staged = W.stage_parquet(spark, raw, target)
    assert staged.schema == raw.schema
    assert staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0
    before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException):
        W.stage_parquet(spark, raw, target)
    assert sorted(os.listdir(target)) == before


def test_warehouse_report(spark, sf_small, workdir):
    from starmart.sources.feeds import read_feeds

    report = {r["table_name"]: r for r in W.load_warehouse(spark, read_feeds(spark, sf_small), workdir).collect()}
    assert set(report) == {"immigration", "demographics", "airport", "weather", "time"}
    assert all(r["passed"] and r["row_count"] > 0 for r in report.values())
    assert sorted(os.listdir(workdir)) == ["airport", "demographics", "immigration", "time", "weather"]
    demo = W.read_table(spark, os.path.join(workdir, "demographics"), W.DEMOGRAPHICS_TABLE)
    assert demo.select("id").distinct().count() == demo.count()
    weather = W.read_table(spark, os.path.join(workdir, "weather"), W.WEATHER_TABLE)
    assert weather.select("id").distinct().count() == weather.count()


def test_uri_roots_work_like_paths(spark, sf_small, workdir):
    from starmart.sources.feeds import DEMOGRAPHICS

    raw = read_feed(spark, sf_small, DEMOGRAPHICS)
    result = W.load_demographics(spark, raw, f"file://{workdir}/")
    assert result.check.first()["passed"]
    assert os.path.isdir(os.path.join(workdir, "demographics"))
    assert result.table.count() == T.build_demographics(raw).count()


def test_validate_and_load_splits_every_row(spark, sf_small, workdir):
    from starmart.plans.audits import VALIDATION_RULES, fit_arrivals
    from starmart.plans.validation import validate_and_load

    raw = _raw(spark, sf_small)
    result = validate_and_load(spark, raw, workdir)
    report = result.report.first()
    assert report["kept_rows"] + report["quarantined_rows"] == raw.count()
    assert result.quarantine.count() == report["quarantined_rows"]
    assert result.quarantine.columns == raw.columns + ["reason"]
    assert {r[0] for r in result.quarantine.select("reason").distinct().collect()} <= set(VALIDATION_RULES)
    assert result.fact.table.count() == T.build_arrivals(fit_arrivals(raw)).count()
    bad_dates = result.quarantine.where("reason = 'departure_before_arrival'").collect()
    assert all(r["depdate"] < r["arrdate"] for r in bad_dates)
