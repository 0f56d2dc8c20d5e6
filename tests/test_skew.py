"""Hot keys and the shuffle fallback of size-checked broadcasts."""
from starmart.plans import reports
from starmart.plans import tables as T
from tests.test_versions import _base, _raw_rows


def test_hot_record_id_collapses_to_one_row(spark):
    rows = [_base(cicid=7.0, dtadfile=f"201604{10 + i % 20}", i94port="HOT") for i in range(300)]
    rows += [_base(cicid=float(100 + i), i94port="P%02d" % (i % 5)) for i in range(600)]
    fact = T.build_arrivals(_raw_rows(spark, rows).repartition(8))
    assert fact.count() == 601
    hot = fact.where("record_id = 7").collect()
    assert len(hot) == 1 and hot[0]["date_file_added"] == "20160429"
    ports = {r["admission_port"]: r["arrivals"] for r in reports.top_ports(fact, 10).collect()}
    assert ports["HOT"] == 1 and sum(ports.values()) == 601
