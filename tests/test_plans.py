"""Physical plans: no Python evaluation, pruned scans, pushed filters, broadcast joins."""

import contextlib
import io
import re

import pytest

from starmart import runners as R
from starmart.plans import tables as T
from starmart.sources.feeds import TEMPERATURES, read_feed


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scan(plan: str) -> str:
    """The detail block of the first Parquet scan in a formatted plan."""
    start = re.search(r"\(\d+\) Scan parquet", plan).start()
    return plan[start : plan.index("\n\n", start)]


REPORTS = [
    R.arrival_trends,
    R.enriched_arrivals,
    R.state_profile,
    R.conflicting_arrival_versions,
    R.airport_coordinate_failures,
    R.weather_anomalies,
    R.missing_profile,
    R.overstays_by_visa,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_fact_build_reads_only_needed_columns(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/i94_arrivals.parquet")
    cols = ["arrival_year", "arrival_month", "state_code", "visa_type", "arrival_date", "departure_date"]
    scan = _scan(_plan(T.build_arrivals(raw, columns=cols)))
    for unused in ("occup", "gender", "airline", "admnum", "visapost", "fltno"):
        assert unused not in scan
    assert "PushedFilters: [IsNotNull(cicid)]" in scan
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mon:double,arrdate:double,i94addr:string" in scan


def test_reports_read_only_needed_columns_of_the_stored_fact(spark, sf_small):
    scan = _scan(_plan(R.arrival_trends(spark, sf_small)))
    assert "ReadSchema: struct<arrival_date:date,state_code:string,departure_date:date,visa_type:string>" in scan
    for unused in ("gender", "airline", "admission_number", "flight_number"):
        assert unused not in scan


def test_weather_filters_reach_the_scan(spark, sf_small):
    scan = _scan(_plan(T.build_weather(read_feed(spark, sf_small, TEMPERATURES))))
    assert "EqualTo(Country,United States)" in scan and "GreaterThanOrEqual(dt,2013)" in scan


def test_dimension_joins_are_broadcast(spark, sf_small):
    plan = _plan(R.enriched_arrivals(spark, sf_small))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_version_resolution_reduces_before_the_shuffle(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/i94_arrivals.parquet")
    plan = _plan(T.build_arrivals(raw))
    tree = plan[: plan.index("\n\n")]
    assert "WindowGroupLimit" in tree
    details = plan[plan.index("\n\n"):]
    assert "Partial" in details and "Final" in details
