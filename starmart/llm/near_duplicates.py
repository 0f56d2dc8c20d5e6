"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

A document is the set of its distinct five-word shingles. SuperMinHash gives each element
its ranks along one random permutation of the signature's places, which makes the places
less alike in error than independent hashes do, and stops as soon as no later rank can
lower any place. Bands of the signature deal documents into buckets.

Within a bucket pairs are not listed. In each turn a few members of every bucket that is
not yet one group are compared with all members of other groups, and then leave the bucket.
The first turns join nearly all buckets into one group each, those of thousands of near
copies included; where documents stay apart, more members leave in each turn until every
pair of different groups has been compared. So no link that would join two groups is lost,
whatever the size of a bucket. Equal sets are one document from the start.

Each link is confirmed on the documents' full shingle sets. Most pairs never get that far: a
set's marks are 1,024 bits, each the parity of the shingles that fall on it, so two sets differ
in at least as many shingles as their marks do in bits. A pair whose marks differ in more bits
than a link allows is none, which the join sees before it makes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.components import components
from starmart.llm.storage import stored
from starmart.operators.joins import broadcast_if_small

SHINGLE = 5
PLACES = 128
#: With 32 bands of 4 places, a pair with a similarity of 0.75 shares no band once in 190,000 times.
BANDS = 32
RANK_BITS = np.uint64(56)
#: 64-bit words of a set's marks.
WORDS = 16
MARKS = [f"mark_{k}" for k in range(WORDS)]
#: Shingles whose signatures are made at once, which bounds a task's memory.
CHUNK = 500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A text of
    fewer than five words is one shingle, a text without words none.
    """
    words = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), len(words))] if words else [], np.uint64)
    found = hashes[: len(hashes) - SHINGLE + 1]
    for k in range(1, SHINGLE):
        found = _mixed(found + np.uint64(k)) + hashes[k : len(hashes) - SHINGLE + 1 + k]
    return np.unique(_mixed(found))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per set; sets must not be empty."""
    sizes = [len(s) for s in sets]
    least = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    draws: list[np.ndarray] = []
    for turn in range(PLACES):
        random = _mixed(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        draws.append((turn + (random & np.uint64(0xFFFFFF)) % np.uint64(PLACES - turn)).astype(np.int64))
        # The place an element takes in this turn, from the swaps of its earlier turns.
        place = draws[turn]
        for earlier in range(turn - 1, -1, -1):
            place = np.where(place == draws[earlier], earlier, place)
        rank = _mixed(random) >> (np.uint64(64) - RANK_BITS) | np.uint64(turn) << RANK_BITS
        np.minimum.at(least.reshape(-1), owner * PLACES + place, rank)
        going = (least.max(axis=1) >= np.uint64(turn + 1) << RANK_BITS)[owner]
        if not going.any():
            break
        if not going.all():
            element, owner, draws = element[going], owner[going], [d[going] for d in draws]
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket number per band and row."""
    rows = signature.reshape(len(signature), BANDS, -1)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        key = _mixed(key + rows[:, :, k])
    return key.astype(np.int64)


def marks(found: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles on each of the bits."""
    bits = np.bincount((found % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_shingles, s1, s2, bands, marks) per document; s1 and s2 name its set.

    A document without shingles has NULL for its set and no bands.
    """

    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(full)) if full else [])
        names = [np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64).tolist() if len(s) else (None, None) for s in sets]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([n[0] for n in names], pa.int64()),
                pa.array([n[1] for n in names], pa.int64()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                pa.array([marks(s) for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "s1", "s2", "bands", "marks"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                sets.append(shingles(text.as_py() or ""))
                size += len(sets[-1])
                if size >= CHUNK:
                    yield rows(ids, sets)
                    ids, sets, size = [], [], 0
            yield rows(ids, sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>, marks array<long>"
    )


def full_sets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, shingles) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py() or "").view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` per cent of their union."""
    for side in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
        pairs = pairs.join(own, side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.where(100 * shared >= percent * union).select("a", "b")


def _next_turn(members: DataFrame, groups: DataFrame | None, leaving: int) -> DataFrame:
    """The members of unsettled buckets with their group (``of``), and which of them leave.

    ``groups`` is None if they are as in the turn before.

    Buckets whose members are of one group are settled and go. About ``leaving`` members
    outside the largest group of a bucket leave it, and all of them if there are no more. They
    are chosen by a hash of their id, so the same documents leave all their buckets.
    """
    own = F.col("of") if "of" in members.columns else F.col("doc_id")
    if groups is not None:
        # Stored, as the sums by bucket and the result both read it.
        members = stored(members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left"), "members")
        own = F.coalesce("component", "doc_id")
    members = members.select("bucket", "doc_id", "n_shingles", *MARKS, own.alias("of"))
    open_buckets = (
        members.groupBy("bucket", "of")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "of")).alias("largest"), F.sum("n").alias("n"))
        .where("largest.n < n")
    )
    chance = F.lit(leaving) / (F.col("n") - F.col("largest.n"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chance * (1 << 30)
    return members.join(open_buckets, "bucket").select(*members.columns, ((F.col("of") != F.col("largest.of")) & chosen).alias("leaves"))


def _pairs(turn: DataFrame, percent: int) -> DataFrame:
    """Each leaving member with the members of other groups in its buckets, where sizes and marks allow a link.

    With n shingles in both sets together, linked ones differ in n * (100 - percent) / (100 + percent) at most.
    """
    one = turn.where("leaves").select("bucket", *(F.col(c).alias(f"_{c}") for c in ("doc_id", "n_shingles", "of", *MARKS)))
    small, large = F.least("n_shingles", "_n_shingles"), F.greatest("n_shingles", "_n_shingles")
    apart = reduce(Column.__add__, (F.bit_count(F.col(m).bitwiseXOR(F.col(f"_{m}"))) for m in MARKS))
    near = (100 * small >= percent * large) & ((100 + percent) * apart <= (100 - percent) * (small + large))
    both = turn.join(one, "bucket").where((F.col("of") != F.col("_of")) & near)
    return both.select(F.least("doc_id", "_doc_id").alias("a"), F.greatest("doc_id", "_doc_id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) per document.

    Documents link when they share at least ``percent`` per cent of their shingles.
    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks the
    documents that are their own. Documents without words (or with a NULL text) and rows
    without an id link with nothing.
    """
    sketches = stored(sketch(docs), "sketches")
    firsts = sketches.where("s1 is not null").groupBy("s1", "s2").agg(F.min("doc_id").alias("doc_id"))
    # Most buckets have one member, so marks are added once these are gone.
    buckets = sketches.join(firsts, ["s1", "s2", "doc_id"]).select(F.explode("bands").alias("bucket"), "s1", "doc_id")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    compared = stored(buckets.join(shared, "bucket"), "buckets")
    ids = broadcast_if_small(compared.select("doc_id").distinct())
    known = sketches.join(ids, "doc_id", "left_semi").select(
        "s1", "doc_id", "n_shingles", *(F.col("marks")[k].alias(m) for k, m in enumerate(MARKS))
    )
    members = stored(compared.join(known.dropDuplicates(["s1", "doc_id"]), ["s1", "doc_id"]).drop("s1"), "members")
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = stored(full_sets(texts), "shingles")
    groups, joined = None, None
    leaving = 4
    while not (turn := stored(_next_turn(members, joined, leaving), "buckets")).isEmpty():
        links = stored(confirm(_pairs(turn, percent), sets, percent), "near-links")
        joined = None
        if not links.isEmpty():
            # An id's link to its group stands for all links found before.
            groups = joined = components(links if groups is None else links.union(groups.select("id", "component")))
        members, leaving = turn.where("not leaves"), 16 * leaving
    named = firsts.withColumn("component_id", F.col("doc_id")).drop("doc_id")
    if groups is not None:
        named = firsts.join(groups, firsts["doc_id"] == groups["id"], "left").select(
            "s1", "s2", F.coalesce("component", "doc_id").alias("component_id")
        )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, ["s1", "s2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without the later members of each group of near duplicates."""
    dropped = group_near_duplicates(docs, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
