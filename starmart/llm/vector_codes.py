"""Vectors as short codes: product quantization with an exact metric tree over the entries.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook. Codebooks are learnt by k-means over all vectors: every
task sums up the parts it assigns, and only those sums, a row per entry and task, are
exchanged. All arithmetic is on integers, so codes do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.metric_tree import Tree
from starmart.llm.storage import stored

#: Components of vectors handled at once, which bounds a task's memory.
CHUNK = 4_000_000


@dataclass
class Codebooks:
    """``entries[p][e]`` is entry e for parts in position p, as integers ``scale`` times the components."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all integers by position, entry and component, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def restore(self, codes: list[str]) -> np.ndarray:
        """The vectors that codes stand for, as nearly as the codebooks tell."""
        number = np.array([list(bytes.fromhex(c)) for c in codes])
        parts = self.entries[np.arange(len(self.entries)), number]
        return parts.reshape(len(codes), -1) / self.scale


def _usable(vectors: DataFrame, parts: int, scale: int) -> tuple[DataFrame, int]:
    """The rows (vec_id, label, embedding) that get a code, and the length of their parts."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first is None:
        return rows, 0
    # Beyond this, the squared distance of two vectors would not fit into 64 bits.
    largest = math.isqrt(2**62 // first[0]) // 2 / scale
    fits = (F.size("embedding") == first[0]) & F.forall("embedding", lambda x: F.abs(x) < largest)
    return rows.where(fits), first[0] // parts


def _parts(batch: pa.RecordBatch, shape: tuple[int, int], scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Steps of a batch with their vectors' parts as integers: (position, vector, component)."""
    step = max(1, CHUNK // (shape[0] * shape[1]))
    for start in range(0, len(batch), step):
        rows = batch.slice(start, step)
        values = rows.column("embedding").flatten().to_numpy(zero_copy_only=False)
        whole = np.floor(scale * values).astype(np.int64).reshape(len(rows), *shape)
        yield rows, np.ascontiguousarray(whole.transpose(1, 0, 2))


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    positions, size, width = books.entries.shape
    trees, scale = [Tree(e) for e in books.entries], books.scale

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((positions, size), np.int64)
        total = np.zeros((positions, size, width), np.int64)
        for batch in batches:
            for _, parts in _parts(batch, (positions, width), scale):
                for p, tree in enumerate(trees):
                    index, _ = tree.nearest(parts[p])
                    count[p] += np.bincount(index, minlength=size)
                    np.add.at(total[p], index, parts[p])
        used = np.argwhere(count)
        columns = [*used.T, count[count > 0], *total[count > 0].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["position", "entry", "n", *(f"sum_{k}" for k in range(width))]
    told = rows.select("embedding").mapInArrow(sums, ", ".join(f"{n} long" for n in names))
    exact = [F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names[2:]]
    entries = books.entries.copy()
    for p, e, n, *total in told.groupBy("position", "entry").agg(*exact).collect():  # a row per entry at most
        entries[p, e] = [int(t) // int(n) for t in total]
    return Codebooks(entries, scale)


def encode(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """One row (vec_id, label, code, error) per vector, and the codebooks behind them.

    ``code`` has two hex digits for each part, ``error`` is the squared distance of the vector
    to what its code stands for, both times ``scale`` and rounded down. Codebooks start as the
    parts of the ``size`` (at most 256) vectors with the smallest ids, or of all if there are fewer.

    Left out are vectors that are NULL or empty, hold NULL, NaN or infinite components, cannot
    be cut into equal parts, or differ in length from the one with the smallest id; and those
    with components so large that squared distances exceed 64 bits (half a million at a length of 64).
    Repeated rows and repeated ids each keep their row; rows without an id come last.
    """
    rows, width = _usable(vectors, parts, scale)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).collect() if width else []
    start = np.array([r["embedding"] for r in first]).reshape(len(first), parts, width)
    books = Codebooks(np.floor(scale * start).astype(np.int64).transpose(1, 0, 2), scale)
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), books
    for _ in range(rounds):
        books = _improved(rows, books)
    trees = [Tree(e) for e in books.entries]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step, cut in _parts(batch, (parts, width), scale):
                found = [tree.nearest(part) for tree, part in zip(trees, cut)]
                number = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                error = np.sum([distance for _, distance in found], axis=0)
                text = number.tobytes().hex()
                code = [text[n : n + 2 * parts] for n in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [step.column("vec_id"), step.column("label"), pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    return rows.mapInArrow(codes, schema), books


def add_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over equal labels; rows without a label count together.

    It is NULL where it would exceed 64 bits.
    The sums are made in each task first, and Spark splits a label that holds many rows.
    """
    codes = stored(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
