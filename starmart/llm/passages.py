"""Cutting passages that an earlier document already holds, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a document
with a smaller id: when the longest previous factor at some start before it, the longest
string there that an earlier document holds too, reaches ``LENGTH``. Previous factors come from
the suffix order: the suffixes next to one that belong to smaller documents share the most with it.

One suffix order of a large corpus fits no task, so texts are compared in pieces. In every string
of 50 bytes the 16-byte gram with the smallest hash is its anchor: equal strings have equal
anchors. A piece is a run of strings with one anchor. Only pieces whose anchor is found twice are
compared, all those of an anchor in one part, byte by byte. The pieces of a very frequent anchor
may differ in every document around it; they are split into their strings, dealt by their own hash.

Texts lie in blocks of bounded size. A block names each anchor, piece and string once, with its
smallest document, so a passage in a third of all documents costs one entry for each block. All
steps are one job that shuffles the texts once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
REACH = LENGTH - GRAM  # places in a string where its anchor can start, less one
BLOCK_BYTES = 4_000_000
STEP_BYTES = 500_000  # texts hashed at a time
FREQUENT = 10_000  # runs with one anchor from which on they are split into strings
WORDS = (0, 8, 16, 24, 32, 40, LENGTH - 8)  # places of the words that make up a string


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every window of ``width`` entries."""
    size = 1
    while 2 * size <= width:
        x, size = best(x[:-size], x[size:]), 2 * size
    return best(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def anchors(raw: bytes) -> np.ndarray:
    """The hash of the anchor of each string in at least ``LENGTH`` bytes."""
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    return _sliding(_mixed(_mixed(words[: len(raw) - GRAM + 1]) + words[8:]), REACH + 1, np.minimum)


def _steps(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``STEP_BYTES`` together, with the number of the first."""
    first, size = 0, 0
    for n, raw in enumerate(texts):
        size += len(raw)
        if size >= STEP_BYTES or n == len(texts) - 1:
            yield first, texts[first : n + 1]
            first, size = n + 1, 0


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Maximal runs of neighbouring strings with one anchor: its hash, the text, and where the run's bytes start and stop."""
    found = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    for first, some in _steps(texts):
        raw, sizes = b"".join(some), np.array([len(t) for t in some])
        if len(raw) < LENGTH:
            continue
        least, ends = anchors(raw), np.cumsum(sizes)
        owner = np.repeat(np.arange(len(some)), sizes)[: len(least)]
        # The last 49 bytes of a text start no string, so runs never cross into the next text.
        at = np.flatnonzero(np.arange(LENGTH, len(raw) + 1) <= ends[owner])
        if len(at):
            new = np.append(True, (np.diff(least[at]) != 0) | (np.diff(at) > 1))
            begin, last = at[new], at[np.append(new[1:], True)]
            text = owner[begin]
            shift = (ends - sizes)[text]
            found.append((least[begin], text + first, begin - shift, last + LENGTH - shift))
    return tuple(np.concatenate(column) for column in zip(*found))


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` numbers counted up from each of ``first``, end to end."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def n_strings(pieces: list[bytes]) -> np.ndarray:
    return np.array([len(p) - LENGTH + 1 for p in pieces], np.int64)


class Distinct:
    """Each piece once, with the smallest document that holds it. Pieces come in order of their documents."""

    def __init__(self, pieces: Iterable[bytes], docs: np.ndarray) -> None:
        places: dict[bytes, int] = {}
        self.which = np.array([places.setdefault(p, len(places)) for p in pieces], np.int64)
        self.pieces = list(places)
        self.later = np.empty(0, bool)
        self.docs = np.empty(0, np.int64)
        if self.pieces:
            self.docs = docs[np.unique(self.which, return_index=True)[1]]
            self.later = docs > self.docs[self.which]

    def each(self, held: np.ndarray) -> np.ndarray:
        """What is ``held`` of the distinct pieces' strings, for the strings of all pieces: later copies are held whole."""
        sizes = n_strings(self.pieces)
        own = sizes[self.which]
        return held[_spread((np.cumsum(sizes) - sizes)[self.which], own)] | np.repeat(self.later, own)


def reach_length(pieces: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each string of the pieces, whether its longest previous factor reaches ``LENGTH``.

    Suffixes are ordered by their first ``LENGTH`` bytes and then by document. So the previous
    smaller document of a suffix stands before it among those that start alike, if there is one, and the
    next smaller one stands behind them all, where less than ``LENGTH`` bytes agree.
    """
    sizes = n_strings(pieces)
    if not len(sizes):
        return np.empty(0, bool)
    raw = b"".join(pieces)
    lengths = sizes + LENGTH - 1
    starts, doc = _spread(np.cumsum(lengths) - lengths, sizes), np.repeat(docs, sizes)
    text = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))
    words = [text[starts + k].astype(np.uint64) for k in WORDS]
    order = np.lexsort((doc, *reversed(words)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([w[order[1:]] != w[order[:-1]] for w in words], axis=0)
    smallest = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    held = np.empty(len(order), bool)
    held[order] = smallest < doc[order]
    return held


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Entries by part of their key, as (part, positions)."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(part[own[0]]), own


def _short(keys: np.ndarray) -> bytes:
    """Half of each key: enough to tell keys of one part apart, and a mix-up only adds a comparison."""
    return (keys >> np.uint64(32)).astype(np.uint32).tobytes()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def _rows(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table([pa.array(v, k) for v, k in zip(columns, schema.values())], names=list(schema))


PLACE = {"part": pa.int64(), "block": pa.int64()}
COUNTS = PLACE | {"keys": pa.binary(), "counts": pa.binary()}
PIECES = PLACE | {"keys": pa.binary(), "docs": pa.binary(), "sizes": pa.binary(), "raw": pa.binary()}
ANSWERS = PLACE | {"on_pieces": pa.bool_(), "answer": pa.binary()}


def _ddl(schema: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in schema.items())


def _answers(table: pa.Table, on_pieces: bool, answers: Iterable[bytes]) -> pa.Table:
    where = zip(table.column("part").to_pylist(), table.column("block").to_pylist(), answers)
    return _rows(ANSWERS, [(part, block, on_pieces, answer) for part, block, answer in where])


class Block:
    """The texts of one block in order of their ids, and their runs."""

    def __init__(self, table: pa.Table, parts: int) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("raw", "ascending")])
        self.parts = parts
        self.ids = table.column("doc_id").to_numpy().astype(np.int64)
        self.texts = table.column("raw").to_pylist()
        anchor, self.owner, self.start, self.stop = runs(self.texts)
        self.keys, self.key, self.counts = np.unique(_mixed(anchor), return_inverse=True, return_counts=True)

    def compare(self, told: pa.Table) -> None:
        """Keep the runs whose anchor is found twice, as distinct pieces and, for frequent anchors, strings."""
        answers = dict(zip(told.column("part").to_pylist(), told.column("answer").to_pylist()))
        times = np.zeros(len(self.keys), np.uint8)
        for part, own in _dealt(self.keys, self.parts):
            times[own] = np.frombuffer(answers[part], np.uint8)
        shared = times[self.key] > 0
        self.owner, self.start, self.stop, key = (x[shared] for x in (self.owner, self.start, self.stop, self.key))
        cut = zip(self.owner.tolist(), self.start.tolist(), self.stop.tolist())
        self.runs = Distinct((self.texts[n][a:b] for n, a, b in cut), self.ids[self.owner])
        keys = np.empty(len(self.runs.pieces), np.int64)
        keys[self.runs.which] = key
        self.frequent = times[keys] > 1
        split = [(p, d) for p, d, f in zip(self.runs.pieces, self.runs.docs, self.frequent) if f]
        docs = np.repeat(np.array([d for _, d in split], np.int64), n_strings([p for p, _ in split]))
        self.strings = Distinct((p[k : k + LENGTH] for p, _ in split for k in range(len(p) - LENGTH + 1)), docs)
        whole = np.flatnonzero(~self.frequent)
        self.sent = [self.runs.pieces[n] for n in whole] + self.strings.pieces
        self.sent_docs = np.concatenate([self.runs.docs[whole], self.strings.docs])
        self.sent_keys = np.concatenate([self.keys[keys[whole]], _names(self.strings.pieces)])

    def held(self, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Text and start of each string that an earlier document holds."""
        answers = dict(zip(told.column("part").to_pylist(), told.column("answer").to_pylist()))
        sizes = n_strings(self.sent)
        first = np.cumsum(sizes) - sizes
        held = np.zeros(sizes.sum(), bool)
        for part, own in _dealt(self.sent_keys, self.parts):
            held[_spread(first[own], sizes[own])] = np.unpackbits(np.frombuffer(answers[part], np.uint8), count=sizes[own].sum())
        n_whole = held.size - len(self.strings.pieces)
        frequent = np.repeat(self.frequent, n_strings(self.runs.pieces))
        pieces = np.empty(len(frequent), bool)
        pieces[~frequent], pieces[frequent] = held[:n_whole], self.strings.each(held[n_whole:])
        sizes = self.stop - self.start - LENGTH + 1
        earlier = self.runs.each(pieces)
        return np.repeat(self.owner, sizes)[earlier], _spread(self.start, sizes)[earlier]


def _names(strings: list[bytes]) -> np.ndarray:
    """A hash of each string of ``LENGTH`` bytes."""
    raw, name = b"".join(strings), np.zeros(len(strings), np.uint64)
    for k in WORDS if strings else ():
        name = _mixed(name + np.ndarray(len(strings), "<u8", raw, k, (LENGTH,)))
    return name


def _list_anchors(parts: int):
    def run(key: tuple, texts: pa.Table) -> pa.Table:
        block = Block(texts, parts)
        counts = block.counts.astype(np.uint32)
        return _rows(COUNTS, [(p, key[0].as_py(), _short(block.keys[own]), counts[own].tobytes()) for p, own in _dealt(block.keys, parts)])

    return run


def _count_anchors(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors are found once (0), more often (1) or very often (2)."""
    keys, counts = _joined(table.column("keys"), np.uint32), _joined(table.column("counts"), np.uint32)
    _, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, counts)[which]
    times = (total > 1).astype(np.uint8) + (total > FREQUENT)
    ends = np.cumsum([len(k.as_py()) // 4 for k in table.column("keys")])
    return _answers(table, False, (x.tobytes() for x in np.split(times, ends[:-1])))


def _list_pieces(parts: int):
    def run(key: tuple, texts: pa.Table, told: pa.Table) -> pa.Table:
        if not texts.num_rows or not told.num_rows:
            return _rows(PIECES, [])
        block = Block(texts, parts)
        block.compare(told)
        sizes = np.array([len(p) for p in block.sent], np.uint32)
        rows = []
        for part, own in _dealt(block.sent_keys, parts):
            raw = b"".join(block.sent[n] for n in own)
            rows.append((part, key[0].as_py(), _short(block.sent_keys[own]), block.sent_docs[own].tobytes(), sizes[own].tobytes(), raw))
        return _rows(PIECES, rows)

    return run


def _compare_pieces(table: pa.Table) -> pa.Table:
    """Tell each block which strings of its pieces a smaller document holds, a bit for each in the order they came."""
    keys, docs = _joined(table.column("keys"), np.uint32), _joined(table.column("docs"), np.int64)
    sizes = _joined(table.column("sizes"), np.uint32).astype(np.int64)
    raw, ends = b"".join(x.as_py() for x in table.column("raw")), np.cumsum(sizes)
    order = np.argsort(docs, kind="stable")
    distinct = Distinct((raw[a:b] for a, b in zip((ends - sizes)[order].tolist(), ends[order].tolist())), docs[order])
    # A piece that is the only one with its anchor has no other to share a string with.
    key = np.empty(len(distinct.pieces), np.uint32)
    key[distinct.which] = keys[order]
    _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
    several = counts[which] > 1
    held = np.zeros(n_strings(distinct.pieces).sum(), bool)
    held[np.repeat(several, n_strings(distinct.pieces))] = reach_length(
        [distinct.pieces[n] for n in np.flatnonzero(several)], distinct.docs[several]
    )
    strings = sizes - LENGTH + 1
    each = np.empty(strings.sum(), bool)
    each[_spread((np.cumsum(strings) - strings)[order], strings[order])] = distinct.each(held)
    rows = np.cumsum([len(k.as_py()) // 4 for k in table.column("keys")])
    return _answers(table, True, (np.packbits(x).tobytes() for x in np.split(each, np.cumsum(strings)[rows - 1][:-1])))


def _cut(parts: int):
    def run(key: tuple, texts: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(texts, parts)
        on_pieces = told.column("on_pieces")
        block.compare(told.filter(pc.invert(on_pieces)))
        return _without(block, *block.held(told.filter(on_pieces)))

    return run


def _without(block: Block, owner: np.ndarray, start: np.ndarray) -> pa.Table:
    """The texts of a block without the strings that start at the given places."""
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(block.texts) + 1))
    kept, spans = [], []
    for n, raw in enumerate(block.texts):
        starts = start[order[bounds[n] : bounds[n + 1]]]
        if not len(starts):
            kept.append(raw)
            spans.append([])
            continue
        change = np.zeros(len(raw) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table([pa.array(block.ids), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))], names=["doc_id", "kept", "removed"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row (doc_id, kept, removed) per document.

    ``kept`` are the UTF-8 bytes left, ``removed`` the spans of bytes that went. Strings are
    judged on the texts as they came, whatever is cut elsewhere. A NULL text is empty. Rows
    with one id don't cut each other. Rows without an id stay whole and cut no other, as no order
    places them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // BLOCK_BYTES) + 1
    doc_id = F.col("doc_id").cast("long")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.where("doc_id is not null").select(
        doc_id.alias("doc_id"), whole.alias("raw"), F.pmod(F.xxhash64(doc_id), F.lit(parts)).alias("block")
    )
    blocks = texts.groupBy("block")
    counted = blocks.applyInArrow(_list_anchors(parts), _ddl(COUNTS)).groupBy("part").applyInArrow(_count_anchors, _ddl(ANSWERS))
    pieces = blocks.cogroup(counted.groupBy("block")).applyInArrow(_list_pieces(parts), _ddl(PIECES))
    compared = pieces.groupBy("part").applyInArrow(_compare_pieces, _ddl(ANSWERS))
    span = "array<struct<start: long, end: long>>"
    cut = blocks.cogroup(counted.union(compared).groupBy("block")).applyInArrow(
        _cut(parts), f"doc_id long, kept binary, removed {span}"
    )
    return cut.union(docs.where("doc_id is null").select(doc_id, whole, F.array().cast(span)))
