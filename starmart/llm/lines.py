"""Dropping lines that an earlier document already holds.

The index of known lines is a log-structured set: every batch of documents adds one
sorted run of line hashes, and when a level has ``FANOUT`` runs they are merged into one
run of the next level, so ``n`` batches leave about ``log n`` runs to look through. A new
batch anti-joins its own hashes with the runs; what is left is new and becomes its run.

Only hashes, ids and line numbers are shuffled to find repeats. A line that a third of
all documents hold is reduced to one row per task before it moves, and the later check is
keyed by line and document together, so it is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.storage import discard, store, stored

BLANKS = b" \t\n\x0b\f\r"
FANOUT = 3
KEY = ["k1", "k2"]


def line_keys(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row (doc_id, line, k1, k2) per line whose key has ``min_chars`` code points or more.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case; k1 and k2 are its 128-bit hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, digests = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for n, line in enumerate(text.as_py().encode().split(b"\n")):
                    key = line.strip(BLANKS).lower()  # of bytes: A-Z only
                    if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                        ids.append(doc_id)
                        numbers.append(n)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), *map(pa.array, halves.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", *KEY])

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, line int, k1 long, k2 long")


class LineIndex:
    """Known lines in levels of sorted runs; a run has (k1, k2, doc_id of the holder)."""

    def __init__(self) -> None:
        self.levels: list[list[tuple[DataFrame, str]]] = []

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch that no earlier batch held, with their smallest doc_id in it."""
        new = batch.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))
        for level in self.levels:
            for run, _ in level:
                new = new.join(run.select(*KEY), KEY, "left_anti")
        self._push(0, new)

    def _push(self, level: int, rows: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(rows.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._push(level + 1, reduce(DataFrame.union, [run for run, _ in full]).repartition(*KEY))
            for run, path in full:
                discard(run, path)

    def holders(self) -> DataFrame:
        """All known lines with the document that keeps them."""
        return reduce(DataFrame.union, [run for level in self.levels for run, _ in level])


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(text: str | None, dropped: np.ndarray | None) -> str | None:
        if text is None or dropped is None:
            return text
        gone = set(dropped.tolist())
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)

    return pd.Series([cut(t, d) for t, d in zip(text, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, n_batches: int = 4) -> DataFrame:
    """``docs`` with their texts cut, and ``n_lines`` (before) and ``n_dropped`` added.

    A line stays in the document of the smallest ``doc_id`` that holds it, each time it
    stands there, and goes from all others. Shorter lines always stay. Documents enter the
    index in ``n_batches`` ranges of rising ids. A NULL text has one empty line and stays
    NULL; a document without an id keeps all its lines, and no line is dropped for its sake.
    """
    lines = stored(line_keys(docs, min_chars), "line-keys")
    index = LineIndex()
    ends = lines.approxQuantile("doc_id", [k / n_batches for k in range(1, n_batches)], 0.01)
    for low, high in zip([None, *ends], [*ends, None]):
        batch = lines if low is None else lines.where(F.col("doc_id") > int(low))
        index.add(batch if high is None else batch.where(F.col("doc_id") <= int(high)))
    repeats = lines.join(index.holders(), [*KEY, "doc_id"], "left_anti")
    dropped = repeats.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_dropped"))
    return (
        docs.join(dropped, F.col("doc_id") == F.col("_id"), "left")
        .withColumns(
            {
                "text": _without("text", "_dropped"),
                "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
            }
        )
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts cut as by ``drop_repeated_lines`` and all other columns as they came."""
    others = [c for c in docs.columns if c != "text"]
    cut = drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("doc")))
    return cut.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
