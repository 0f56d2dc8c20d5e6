"""SAS extracts decoded on executors match the values written."""

import os

import pandas as pd

from starmart.sources.feeds import ARRIVALS_SCHEMA
from starmart.sources.sas import scan_sas
from tests.xport import write_xport

COLUMNS = [(f.name, "char" if f.dataType.simpleString() == "string" else "num", 8) for f in ARRIVALS_SCHEMA.fields]


def _row(i):
    """A raw arrival row; every value is made up for the test."""
    values = {
        "cicid": float(i) if i % 3 else None,
        "i94yr": 2016.0,
        "i94mon": 4.0,
        "i94port": "PQR",
        "arrdate": 20545.0 + i + 0.5 * (i % 2),
        "i94bir": float("nan") if i == 2 else 30.0 + i,
        "i94addr": "AB" if i % 2 else "",
        "admnum": 55000000000.0 + i,
        "count": 1.0,
        "visatype": "WT",
        "dtadfile": "20160401",
    }
    return tuple(values.get(name) for name, _, _ in COLUMNS)


def test_xport_round_trip_through_pandas(workdir):
    path = os.path.join(workdir, "a.xpt")
    write_xport(path, COLUMNS, [_row(i) for i in range(5)])
    df = pd.read_sas(path, format="xport", encoding="latin-1")
    assert list(df.columns) == [c for c, _, _ in COLUMNS]
    assert df["admnum"].tolist() == [55000000000.0 + i for i in range(5)]
    assert df["arrdate"].tolist()[1] == 20546.5


def test_scan_sas_decodes_files_in_parallel(spark, workdir):
    folder = os.path.join(workdir, "extracts")
    os.makedirs(folder)
    write_xport(os.path.join(folder, "apr.xpt"), COLUMNS, [_row(i) for i in range(0, 6)])
    write_xport(os.path.join(folder, "may.xpt"), COLUMNS, [_row(i) for i in range(6, 10)])
    df = scan_sas(spark, folder, chunk_rows=4)
    assert df.schema == ARRIVALS_SCHEMA
    rows = sorted(df.collect(), key=lambda r: r["admnum"])
    assert len(rows) == 10
    assert [r["cicid"] for r in rows[:4]] == [None, 1.0, 2.0, None]
    assert rows[2]["i94bir"] is None and rows[3]["i94bir"] == 33.0
    assert rows[1]["i94addr"] == "AB" and rows[0]["i94addr"] is None
    assert rows[3]["arrdate"] == 20548.5 and rows[0]["occup"] is None
