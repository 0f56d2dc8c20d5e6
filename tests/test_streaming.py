"""File-stream jobs: restarts resume without losing or repeating records."""

import os
from collections import Counter

from starmart.operators.joins import broadcast_if_small
from starmart.plans import warehouse
from starmart.streaming import arrivals as S
from tests.test_versions import _base, _raw_rows


def _land(spark, folder, rows):
    _raw_rows(spark, rows).coalesce(1).write.parquet(folder)


def test_fact_stream_survives_restarts(spark, workdir):
    landing = os.path.join(workdir, "landing")
    fact, ckpt = os.path.join(workdir, "fact"), os.path.join(workdir, "ckpt")
    glob = os.path.join(landing, "*")
    _land(spark, os.path.join(landing, "1"), [_base(cicid=1.0), _base(cicid=2.0), _base(cicid=None)])
    S.start_fact_stream(spark, glob, fact, ckpt).awaitTermination()
    _land(spark, os.path.join(landing, "2"), [_base(cicid=2.0, i94mon=5.0), _base(cicid=3.0), _base(cicid=3.0)])
    S.start_fact_stream(spark, glob, fact, ckpt).awaitTermination()
    S.start_fact_stream(spark, glob, fact, ckpt).awaitTermination()
    ids = [r[0] for r in S.read_streamed_fact(spark, fact).select("record_id").collect()]
    assert sorted(ids) == [1, 2, 3]


def test_port_counts_stream_counts_every_row_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    counts, ckpt = os.path.join(workdir, "counts"), os.path.join(workdir, "ckpt")
    glob = os.path.join(landing, "*")
    first = [_base(cicid=1.0, i94port="AAA"), _base(cicid=None, i94port="AAA"), _base(cicid=2.0, i94port="BBB")]
    second = [_base(cicid=1.0, i94port="AAA"), _base(cicid=3.0, i94port="BBB", i94mon=5.0)]
    _land(spark, os.path.join(landing, "1"), first)
    S.start_port_count_stream(spark, glob, counts, ckpt).awaitTermination()
    _land(spark, os.path.join(landing, "2"), second)
    S.start_port_count_stream(spark, glob, counts, ckpt).awaitTermination()
    S.start_port_count_stream(spark, glob, counts, ckpt).awaitTermination()
    got = {(r[0], r[1], r[2]): r[3] for r in S.read_port_counts(spark, counts).collect()}
    expected = Counter((r["i94port"], 2016, int(r["i94mon"])) for r in first + second)
    assert got == dict(expected)


def test_fact_stream_stopped_while_running_resumes(spark, workdir):
    import time

    landing = os.path.join(workdir, "landing")
    fact, ckpt = os.path.join(workdir, "fact"), os.path.join(workdir, "ckpt")
    glob = os.path.join(landing, "*")
    for wave in range(4):
        rows = [_base(cicid=float(wave * 10 + i), i94mon=float(1 + wave)) for i in range(10)]
        rows.append(_base(cicid=float(wave * 10)))  # a repeated record id in every file
        _land(spark, os.path.join(landing, str(wave)), rows)
    q = S.start_fact_stream(spark, glob, fact, ckpt, available_now=False, interval="0 seconds", max_files_per_trigger=1)
    deadline = time.time() + 60
    while not q.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    S.start_fact_stream(spark, glob, fact, ckpt, max_files_per_trigger=1).awaitTermination()
    ids = [r[0] for r in S.read_streamed_fact(spark, fact).select("record_id").collect()]
    assert sorted(ids) == list(range(40))


def test_many_ids_are_not_gathered_on_the_driver(spark, workdir, monkeypatch):
    fact = warehouse.table_path(workdir, warehouse.IMMIGRATION)
    S.append_new_records(_raw_rows(spark, [_base(cicid=float(i)) for i in range(20)]), fact)
    monkeypatch.setattr(S, "broadcast_if_small", lambda ids: broadcast_if_small(ids, 5))
    fresh = S.new_records(_raw_rows(spark, [_base(cicid=float(i)) for i in range(10, 30)]), fact)
    assert sorted(r["record_id"] for r in fresh.collect()) == list(range(20, 30))
    assert "Broadcast" not in fresh._jdf.queryExecution().toString()
