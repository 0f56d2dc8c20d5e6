"""Vector codes against a search of all entries."""

import hashlib
import math

import numpy as np
import pytest

from starmart.llm import vector_codes
from starmart.llm.metric_tree import Tree
from starmart.llm.queries import vector_compression

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def all_entries(rows: list[tuple], parts: int, size: int, scale: int, rounds: int):
    """Codes, errors and codebooks in plain integers."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(parts)]

    def nearest(p: int, x: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        near = {i: [nearest(p, v[p])[1] for p in range(parts)] for i, v in cut.items()}
        for p in range(parts):
            held = [[cut[i][p] for i in cut if near[i][p] == e] for e in range(len(books[p]))]
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else old for h, old in zip(held, books[p])]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [3, 40, 4000])
def test_tree_finds_the_lowest_nearest_point(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (200, 3))
    queries = np.concatenate([rng.integers(-spread, spread, (2000, 3)), points])
    apart = ((queries[:, None] - points) ** 2).sum(axis=2)
    index, least = Tree(points).nearest(queries)
    assert (index == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def test_codes_match_a_search_of_all_entries(spark):
    rng = np.random.default_rng(1)
    rows = [(n * 3, rng.normal(size=8).astype(np.float32).tolist(), n % 3 or None) for n in range(300)]
    rows += [(2000 + n, rows[5][1], 1) for n in range(200)]
    odd = [None, [], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] * 8, [1.0] * 4, [1e30] * 8]
    table = [(*r, "own", "own") for r in [*rows, *((5000 + n, v, 1) for n, v in enumerate(odd))]]
    codes, books = vector_codes.encode(spark.createDataFrame(table, SCHEMA).repartition(5), parts=4, size=20)
    expected, entries = all_entries(rows, 4, 20, 256, 2)
    found = vector_codes.add_label_error(codes).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == len(rows)
    assert books.entries.tolist() == entries
    labels = {i: x for i, _, x in rows}
    for row in found:
        assert row["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == row["label"])
    some = found[:50]
    away = np.stack([np.floor(256 * np.array(dict((i, v) for i, v, _ in rows)[r["vec_id"]])) for r in some])
    assert ((away - 256 * books.restore([r["code"] for r in some])) ** 2).sum(axis=1).astype(int).tolist() == [r["error"] for r in some]


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [1.0] * 4, None, "", "")] * 3 + [(None, [1.0] * 4, None, "", "")], SCHEMA)
    codes, books = vector_codes.encode(same, parts=2)
    assert [tuple(r)[2:] for r in codes.collect()] == [("0000", 0)] * 4 and books.entries.shape == (2, 4, 2)
    codes, _ = vector_codes.encode(same.where("vec_id > 1"), parts=2)
    assert vector_codes.add_label_error(codes).collect() == []


def test_query_digests_every_entry(spark, sf_small):
    found = vector_compression(spark, sf_small).toPandas()
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, entries = all_entries([tuple(r) for r in rows], 16, 64, 256, 2)
    assert {i: (c, e) for i, c, e in zip(found["vec_id"], found["code"], found["error"])} == expected
    numbers = ",".join(str(x) for book in entries for e in book for x in e)
    assert set(found["codebooks_sha256"]) == {hashlib.sha256(numbers.encode()).hexdigest()}
