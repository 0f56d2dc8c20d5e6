"""Approximate reports checked against exact answers computed on the driver."""

from collections import Counter, defaultdict

from starmart import runners as R


def test_stay_quantiles_within_rank_error(spark, sf_mid):
    fact = R.current_fact(spark, sf_mid, "visa_type", "arrival_date", "departure_date").collect()
    stays = defaultdict(list)
    for r in fact:
        if r["arrival_date"] is not None and r["departure_date"] is not None:
            stays[r["visa_type"]].append((r["departure_date"] - r["arrival_date"]).days)
    got = {r["visa_type"]: r for r in R.approx_stay_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(stays)
    for visa, values in stays.items():
        n = len(values)
        assert got[visa]["departed"] == n
        for q, col in ((0.5, "p50_stay_days"), (0.9, "p90_stay_days")):
            v = got[visa][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_admissions_within_ten_percent(spark, sf_mid):
    fact = R.current_fact(spark, sf_mid, "admission_port", "arrival_year", "arrival_month", "admission_number")
    exact = defaultdict(set)
    rows = Counter()
    for r in fact.collect():
        k = (r["admission_port"], r["arrival_year"], r["arrival_month"])
        rows[k] += 1
        if r["admission_number"] is not None:
            exact[k].add(r["admission_number"])
    got = R.approx_distinct_admissions(spark, sf_mid).collect()
    assert len(got) == len(rows)
    for r in got:
        k = (r["admission_port"], r["arrival_year"], r["arrival_month"])
        n = len(exact[k])
        assert r["rows"] == rows[k]
        assert (r["distinct_admissions"] == 0) == (n == 0)
        assert abs(r["distinct_admissions"] - n) <= 0.1 * n


def test_top_residence_countries_meet_the_limits(spark, sf_mid):
    codes = Counter(
        r[0]
        for r in R.current_fact(spark, sf_mid, "country_residence_code").collect()
        if r[0] is not None
    )
    total = sum(codes.values())
    got = {r["country_residence_code"]: r["est_arrivals"] for r in R.approx_top_residence_countries(spark, sf_mid).collect()}
    for code, n in codes.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - codes[code]) <= 0.005 * total
