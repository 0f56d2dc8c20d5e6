"""Presence, correlation and missing-value reports against results worked out in plain Python."""

import os
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from starmart.operators.profile import missing_profile
from starmart.plans import reports
from starmart.plans import warehouse as W
from starmart.sources.feeds import ARRIVALS, read_feed


def test_presence_matches_a_count_of_every_day(spark):
    rng = random.Random(1)
    day = lambda n: date(2016, 1, 1) + timedelta(n)
    visits = [(rng.choice(["AA", "BB", None, "bb"]), day(rng.randrange(40)), day(rng.randrange(70)) if n % 4 else None) for n in range(500)]
    visits += [("CC", None, day(3)), ("DD", day(90), day(2)), (" E", day(5), day(5))]
    found = reports.visitors_present_by_day(spark.createDataFrame(visits, "state_code string, arrival_date date, departure_date date"))
    sound = [v for v in visits if v[1] and (v[2] is None or v[2] >= v[1])]
    low, high = min(v[1] for v in sound), max(v[1] for v in sound)
    expected = set()
    for state in {v[0] for v in sound}:
        own = [v for v in sound if v[0] == state]
        for d in (low + timedelta(n) for n in range((high - low).days + 1)):
            present = sum(a <= d and (b is None or d <= b) for _, a, b in own)
            expected.add((state, d, sum(a == d for _, a, _ in own), sum(b == d for *_, b in own), present))
    rows = found.select("state_code", "day", "arrivals", "departures", "present").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_presence_of_nobody(spark):
    assert reports.visitors_present_by_day(spark.createDataFrame([], "state_code string, arrival_date date, departure_date date")).collect() == []


def test_arrivals_follow_temperature(spark):
    # Arrivals by state, year and month; BB has none in one month, CC no temperature, DD one that never changes.
    counts = {("AA", 2015, 1): 2, ("AA", 2016, 1): 4, ("AA", 2016, 2): 9, ("BB", 2016, 1): 5, ("CC", 2016, 2): 1, ("DD", 2016, 1): 3, (None, 2016, 3): 1}
    fact = spark.createDataFrame([k for k, n in counts.items() for _ in range(n)], "state_code string, arrival_year int, arrival_month int")
    names = spark.createDataFrame([("A land", "AA"), ("B land", "BB"), ("C land", "CC"), ("D land", "DD")], "state string, state_code string")
    warm = [("A land", 1, -2.0), ("A land", 1, 0.0), ("A land", 2, 6.0), ("B land", 1, 3.0), ("B land", 2, 8.0), ("D land", 1, 4.0), ("D land", 2, 4.0)]
    weather = spark.createDataFrame(warm, "state string, month int, avg_temp double")
    found = {r["state_code"]: tuple(r)[1:] for r in reports.weather_travel_correlation(fact, names, weather).collect()}
    for state, x, y in (("AA", [-1, -1, 6], [2, 4, 9]), ("BB", [3, 3, 8], [0, 5, 0])):
        assert found[state] == pytest.approx((3, sum(y), np.corrcoef(x, y)[0, 1], np.polyfit(x, y, 1)[0]))
    assert found["CC"] == (0, 0, None, None) and found["DD"] == (3, 3, None, None) and len(found) == 4


def test_missing_counts_are_replaced_by_month(spark, data_root, workdir):
    raw = read_feed(spark, os.path.join(data_root, "sf0.001"), ARRIVALS)
    path = os.path.join(workdir, "missing")
    late = raw.where("i94mon = 4").limit(20)
    W.store_missing_counts(spark, raw.where("i94mon <> 4").union(late), path)
    kept = {f: os.path.getmtime(f) for d, _, names in os.walk(path) for f in (os.path.join(d, n) for n in names) if "month=5" in d}
    stored = W.store_missing_counts(spark, raw, path, (2016, 4))
    assert kept and all(os.path.getmtime(f) == t for f, t in kept.items())
    missing, total = Counter(), Counter()
    for row in stored.collect():
        missing[row["column_name"]] += row["missing_count"]
        total[row["column_name"]] += row["row_count"]
        assert row["missing_pct"] == pytest.approx(100 * row["missing_count"] / row["row_count"])
    assert {(r["column_name"], r["missing_count"], r["row_count"]) for r in missing_profile(raw).collect()} == {
        (c, missing[c], total[c]) for c in raw.columns
    }
