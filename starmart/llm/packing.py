"""Packing tokenized documents into sequences of fixed length.

Pieces are dealt over parts of bounded size and each part is packed by best-fit
decreasing. A lower bound from dual feasible functions certifies each part: with as many
sequences as its bound, no packing of that part is better. Parts with a gap then give
back all sequences that are not full, and certified parts the emptiest one (what rounding
up cost them); these pieces are exchanged, dealt over fewer parts and packed again, until
the bound of what is left is met or another exchange saves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from starmart.llm.bpe import encode_in_chunks, load
from starmart.llm.storage import store, stored

#: Pieces that one task packs.
PART_PIECES = 200_000
#: Documents whose ids a task holds at once.
STEP = 1_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, kind: str = "<u4") -> DataFrame:
    """One row (doc_id, piece, start, length, ids) per piece of each tokenized document.

    A document's ids are those of its text, then ``end_id``; a NULL text is empty. Only
    documents longer than ``length`` are cut: the first piece takes the remainder and all
    others are full. ``ids`` holds numbers of a numpy ``kind``: little-endian, unsigned, of 32 bits.
    """

    size = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(n, STEP) for b in batches for n in range(0, max(len(b), 1), STEP)):
            rows: list[tuple] = []
            numbers = batch.column(0).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(numbers, encode_in_chunks(load(tokenizer), texts)):
                raw = np.append(ids, end_id).astype(kind).tobytes()
                total = len(raw) // size
                start, end = 0, (total - 1) % length + 1
                for piece in range(-(-total // length)):
                    rows.append((doc_id, piece, start, end - start, raw[size * start : size * end]))
                    start, end = end, end + length
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs at least; ``counts[n]`` pieces have length n, up to the capacity.

    For each threshold t up to half the capacity, lengths above capacity - t count as a
    whole sequence and lengths below t as nothing: a dual feasible function.
    """
    capacity = len(counts) - 1
    number, weight = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    medium = weight[capacity - t] - np.where(t > 0, weight[t - 1], 0)
    return int((-(-(large * capacity + medium) // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, which must fall, and the room left in each sequence."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the room they have
    some = 0  # bit r: rooms[r] is not empty
    place, offset, left = [], [], []
    for n in lengths.tolist():
        if fits := some >> n:
            room = n + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        place.append(at)
        offset.append(capacity - room)
        left[at] = room = room - n
        if room:
            rooms[room].append(at)
            some |= 1 << room
    return np.array(place, np.int64), np.array(offset, np.int64), np.array(left, np.int64)


def _pack_parts(pieces: DataFrame, capacity: int, parts: int, turn: int) -> DataFrame:
    """Pack each part; adds sequence_id, offset and ``settled`` (the sequence is not given back)."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = part["length"].to_numpy()
        place, offset, left = best_fit_decreasing(lengths, capacity)
        settled = left == 0
        if len(left) == lower_bound(np.bincount(lengths, minlength=capacity + 1)):
            settled[:] = True
            settled[left.argmax()] = left.max() == 0
        number = turn << 56 | int(part["_part"].iloc[0]) << 32
        return part.drop(columns="_part").assign(sequence_id=place + number, offset=offset, settled=settled[place])

    schema = StructType(pieces.schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    part = F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(parts)).alias("_part")
    return pieces.select("*", part).groupBy("_part").applyInPandas(pack, schema.add("settled", BooleanType()))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to pieces.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and any other columns, which
    travel along; leave the ids out where only the plan is wanted.
    """
    placed: list[DataFrame] = []
    rest, last, turn, before = stored(pieces, "pieces"), None, 0, None
    parts = -(-rest.count() // PART_PIECES) or 1
    while True:
        packed = stored(_pack_parts(rest, capacity, parts, turn), "packed")
        given_back = packed.where("not settled")
        # One row per length: at most ``capacity`` rows.
        found = given_back.groupBy("length").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("offset") == 0).cast("long")).alias("sequences")
        )
        sizes = found.toPandas()
        sequences = int(sizes["sequences"].sum())
        if before is not None and sequences + packed.where("settled and offset = 0").count() >= before:
            placed.append(last)  # the exchange saved nothing
            break
        placed.append(packed.where("settled").drop("settled"))
        last, before = given_back.drop("settled"), sequences
        counts = np.zeros(capacity + 1, np.int64)
        counts[sizes["length"]] = sizes["n"]
        if sequences == lower_bound(counts):
            placed.append(last)
            break
        rest, turn = given_back.select(pieces.columns), turn + 1
        parts = max(parts // 8, -(-int(sizes["n"].sum()) // PART_PIECES))
    return reduce(DataFrame.union, placed)


def sequences(packed: DataFrame) -> DataFrame:
    """One row (sequence_id, length, ids, pieces) per sequence, from packed pieces that carry their ids.

    ``pieces`` tells in order which document's tokens lie where.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
            F.transform("parts", lambda x: x.dropFields("ids")).alias("pieces"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """The documents' tokens in sequences of up to ``length``, as ``sequences`` gives them.

    The plan is made without the ids, which are many times larger. They come back by a number
    that each piece gets when it is stored, so documents may share an id or have none. Until
    then ids take 16 bits each where the vocabulary allows it.
    """
    kind = "<u2" if len(load(tokenizer).token_length) <= 1 << 16 else "<u4"

    @F.pandas_udf("binary")
    def widened(ids: pd.Series) -> pd.Series:
        return ids.map(lambda raw: np.frombuffer(raw, kind).astype("<u4").tobytes())

    pieces = token_pieces(docs, tokenizer, length, kind=kind).withColumn("row", F.monotonically_increasing_id())
    pieces, _ = store(pieces, "token-pieces", "zstd")
    plan = pack_pieces(pieces.select(F.col("row").alias("doc_id"), "piece", "length"), length)
    packed = sequences(pieces.join(plan.select(F.col("doc_id").alias("row"), "sequence_id", "offset"), "row"))
    return packed.withColumn("ids", widened("ids"))
