"""Reports over an arrivals feed that comes as many files."""

import os
import shutil
import tempfile

import pytest

from starmart import runners
from starmart.sources.feeds import ARRIVALS, FEED_NAMES, feed_path

REPORTS = [
    "age_profile_by_visa",
    "airline_share_by_port",
    "approx_stay_quantiles",
    "approx_distinct_admissions",
    "arrival_trends",
    "approx_top_residence_countries",
    "arrivals_by_port_month",
    "birth_decade_arrivals",
    "calendar_gaps",
    "daily_arrivals",
    "country_birth_vs_residence",
    "enriched_arrivals",
    "flight_loads",
    "iso_week_arrivals",
    "gender_mix_by_state",
    "filing_lag_profile",
    "join_airports",
    "join_calendar",
    "join_demographics",
    "join_weather",
    "join_coverage",
    "monthly_growth_by_state",
    "overstays_by_residence_country",
]


@pytest.fixture(scope="module")
def many_files(spark, sf_small):
    """The small feeds, with each arrival in all of 200 files, so that the fact stays the same."""
    folder = tempfile.mkdtemp(prefix="starmart-test-")
    for name in FEED_NAMES:
        if name != ARRIVALS:
            shutil.copy(feed_path(sf_small, name), folder)
    os.mkdir(feed_path(folder, ARRIVALS))
    for n in range(200):
        shutil.copy(feed_path(sf_small, ARRIVALS), os.path.join(feed_path(folder, ARRIVALS), f"{n}.parquet"))
    return folder


@pytest.mark.parametrize("report", REPORTS)
def test_report_does_not_depend_on_the_number_of_files(spark, sf_small, many_files, report):
    found, expected = (getattr(runners, report)(spark, folder).collect() for folder in (many_files, sf_small))
    assert expected and sorted(map(repr, found)) == sorted(map(repr, expected))
