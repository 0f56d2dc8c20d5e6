"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text and, among equal texts, by a hash of their id.
Exact byte counts below candidate boundaries are taken over all partitions; the probes
around each wanted boundary are refined until it is close enough; only then are rows
exchanged, once. Equal texts stay together unless a boundary would miss its mark by
more than the tolerance, so a group of copies of any size is split where it must be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 12  # probes per round and boundary: 4,096
KEY_BITS = 60  # of each of the two hashes
SALTS = 512  # row numbers are dealt in so many parts per shard


def add_keys(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1) and the two sort keys."""
    return docs.withColumns(
        {
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
            "text_key": F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS),
            "row_key": F.shiftrightunsigned(F.xxhash64(row_id), 64 - KEY_BITS),
        }
    )


@dataclass
class Cut:
    """A boundary being narrowed down: it lies among rows whose first ``depth`` key bits are ``prefix``."""

    target: float
    below: int = 0
    prefix: int = 0
    depth: int = 0
    done: bool = False

    def edge(self) -> tuple[int, int]:
        """The two keys of the first row at or above the boundary."""
        key = self.prefix << (2 * KEY_BITS - self.depth)
        return key >> KEY_BITS, key & ((1 << KEY_BITS) - 1)


def _slice(depth: int) -> Column:
    """Key bits ``depth`` to ``depth + BITS``; the two keys' lengths are multiples of BITS."""
    key, at = ("text_key", depth) if depth < KEY_BITS else ("row_key", depth - KEY_BITS)
    return F.shiftrightunsigned(key, KEY_BITS - BITS - at).bitwiseAND((1 << BITS) - 1)


def _under(prefix: int, depth: int) -> Column:
    """Rows whose keys begin with ``prefix``."""
    if depth <= KEY_BITS:
        return F.shiftrightunsigned("text_key", KEY_BITS - depth) == prefix if depth else F.lit(True)
    rest = depth - KEY_BITS
    return (F.col("text_key") == prefix >> rest) & (
        F.shiftrightunsigned("row_key", KEY_BITS - rest) == prefix & ((1 << rest) - 1)
    )


def find_boundaries(keyed: DataFrame, n_shards: int, tolerance: float = 0.005) -> list[tuple[int, int]]:
    """Keys at which shards 1 to ``n_shards - 1`` begin.

    Each round sums the bytes of the rows still in question by the next key bits, at most
    4,096 sums for each boundary, and moves the boundary into the part that its target
    falls in. It rests when an edge of that part is within ``tolerance`` of a shard's
    size, or when the part holds one row.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    cuts = [Cut(total * k / n_shards) for k in range(1, n_shards)]
    slack = tolerance * total / n_shards
    while unsettled := [c for c in cuts if not c.done]:
        depth = unsettled[0].depth
        if depth == 2 * KEY_BITS or not total:
            break
        open_parts = sorted({c.prefix for c in unsettled})
        part = F.coalesce(*(F.when(_under(p, depth), F.lit(i)) for i, p in enumerate(open_parts)))
        sums: dict[int, list[tuple[int, int, int]]] = {p: [] for p in open_parts}
        found = (
            keyed.select(part.alias("part"), _slice(depth).alias("at"), "size")
            .where("part is not null")
            .groupBy("part", "at")
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        )
        for r in found.collect():
            sums[open_parts[r["part"]]].append((r["at"], r["bytes"], r["rows"]))
        for c in unsettled:
            base = c.prefix << BITS
            for at, size, rows in sorted(sums[c.prefix]):
                if c.below + size < c.target:
                    c.below += size
                    continue
                low, high = c.target - c.below, c.below + size - c.target
                c.prefix, c.depth = base + at, depth + BITS
                if min(low, high) <= slack or rows == 1:
                    c.done = True
                    c.prefix += high < low
                break
    return [c.edge() for c in cuts]


def assign_shards(keyed: DataFrame, n_shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Takes the rows of ``add_keys``; store them first when the text is costly to read, as
    each round reads sizes and keys. An empty table stays empty; rows equal in text and id
    go to one shard. Row numbers are given in ``SALTS`` parts of each shard, each offset by
    the parts before it, so no task sorts a whole shard.
    """
    edges = find_boundaries(keyed, n_shards, tolerance)
    shard = F.lit(0)
    for text_key, row_key in edges:
        above = (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("row_key") >= row_key))
        shard = shard + above.cast("int")
    rows = keyed.withColumns({"shard": shard, "_salt": F.col("row_key") % SALTS})
    counts = rows.groupBy("shard", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    # At most n_shards * SALTS rows.
    offsets = F.broadcast(
        counts.select("shard", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_salt").orderBy("text_key", "row_key")
    return (
        rows.withColumn("_nth", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "_salt"])
        .withColumn("slot", F.col("_nth") + F.col("_offset"))
        .select(*keyed.columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order within each file."""
    sharded.drop("text_key", "row_key").repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
