"""Version resolution of arrival records, checked by brute force on small data."""

import math
from collections import defaultdict

from starmart.plans import tables as T
from starmart.sources.feeds import ARRIVALS_SCHEMA


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _raw_rows(spark, rows):
    names = ARRIVALS_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ARRIVALS_SCHEMA)


def _base(**kw):
    """A raw arrival row; every value is made up for the test."""
    row = {n: None for n in ARRIVALS_SCHEMA.fieldNames()}
    row.update(i94yr=2016.0, i94mon=4.0, i94port="AAA", i94visa=2.0, count=1.0, admnum=5.5e10, visatype="WT")
    row.update(kw)
    return row


def test_newest_version_wins(spark):
    rows = [
        _base(cicid=1.0, i94mon=4.0, dtadfile="20160401", gender="F"),
        _base(cicid=1.0, i94mon=5.0, dtadfile="20160301", gender="M"),  # later file month wins
        _base(cicid=2.0, i94mon=4.0, dtadfile=None, gender="F"),
        _base(cicid=2.0, i94mon=4.0, dtadfile="20160402", gender="X"),  # NULL date-added is oldest
        _base(cicid=None, gender="U"),  # rows without an id are dropped
        _base(cicid=3.0, i94bir=float("nan")),
        _base(cicid=3.0, i94bir=float("nan")),  # exact repeats collapse
    ]
    fact = T.build_arrivals(_raw_rows(spark, rows)).collect()
    got = {r["record_id"]: r for r in fact}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["gender"] == "M" and got[1]["arrival_month"] == 5
    assert got[2]["gender"] == "X"
    assert math.isnan(got[3]["age"])


def test_current_fact_versions(spark, data_root):
    """Each kept row is a newest version of its record, whatever columns are kept."""
    raw = spark.read.parquet(f"{data_root}/odd/i94_arrivals.parquet")
    cols = ["record_id", "visa_type", "age", "state_code", "gender"]
    got = T.build_arrivals(raw, columns=cols).collect()
    versions = defaultdict(list)
    for r in T.arrival_rows(raw.where("cicid IS NOT NULL"), keep_source_key=True).collect():
        versions[r["_cicid"]].append(r)
    allowed = {}
    for cid, rs in versions.items():
        best = max((r["arrival_year"], r["arrival_month"], _key(r["date_file_added"])) for r in rs)
        allowed[int(cid)] = {
            tuple(_key(r[c]) for c in cols)
            for r in rs
            if (r["arrival_year"], r["arrival_month"], _key(r["date_file_added"])) == best
        }
    assert len(got) == len(allowed)
    for r in got:
        assert tuple(_key(r[c]) for c in cols) in allowed[r["record_id"]]


def test_dedupe_false_keeps_every_row(spark):
    rows = [_base(cicid=1.0), _base(cicid=1.0), _base(cicid=None), _base(cicid=None)]
    assert T.build_arrivals(_raw_rows(spark, rows), dedupe=False).count() == 4
    assert T.build_arrivals(_raw_rows(spark, rows)).count() == 1


def test_survivor_ignores_partitioning(spark):
    rows = [_base(cicid=float(i % 7), dtadfile=f"201604{i % 3 + 10}", gender=g) for i, g in enumerate("MFXUMFXUMF")]
    df = _raw_rows(spark, rows)
    a = sorted(map(tuple, T.build_arrivals(df).collect()))
    b = sorted(map(tuple, T.build_arrivals(df.repartition(5)).collect()))
    assert a == b
