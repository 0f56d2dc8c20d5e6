"""Byte-level BPE encoding and decoding with a pair occurrence index.

A batch of texts is cut into words by the byte-level split rule, and each distinct word
is encoded once. The distinct words' bytes stand in one array, and an index maps every
adjacent pair of symbols to all its positions in it. Merges are applied in rank order:
each takes its pair's positions from the index, joins them all at once and adds the new
pairs to the index. A merge can only make pairs of a higher rank, as its result is a new
symbol, so one ascending pass gives what merging word by word gives.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

SPACE, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters encoded at once, which bounds a task's memory.
CHUNK_CHARS = 1_000_000
#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 2_000_000


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Splitter:
    """Where words begin in an array of code points; keeps the classes of characters seen."""

    def __init__(self) -> None:
        self.rule = ByteLevel(add_prefix_space=False)
        self.classes = np.full(0x110000, 255, np.uint8)

    def _class(self, char: str) -> int:
        """The class that the library's own split rule gives a character."""
        for kind, mate in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self.rule.pre_tokenize_str(mate + char)) == 1:
                return kind
        return SPACE

    def starts(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Positions at which words begin; ``first`` marks the first character of each text."""
        kinds = self.classes[chars]
        if len(new := np.unique(chars[kinds == 255])):
            self.classes[new] = [self._class(chr(c)) for c in new.tolist()]
            kinds = self.classes[chars]
        n = len(chars)
        space, blank = kinds == SPACE, chars == 0x20
        last = np.append(first[1:], True)
        begins = first.copy()
        changed = kinds[1:] != kinds[:-1]
        # A blank joins the word after it; other white space before a word is a word of its own.
        begins[1:] |= changed & ~(blank[:-1] & ~space[1:])
        begins |= space & ~last & ~np.append(space[1:], True)
        # An apostrophe that begins a word may make a short one.
        for at in np.flatnonzero(begins & (chars == 0x27)).tolist():
            for tail in CONTRACTIONS:
                end = at + 1 + len(tail)
                if end <= n and not first[at + 1 : end].any() and all(chars[at + 1 + i] == ord(c) for i, c in enumerate(tail)):
                    begins[at + 1 : end] = False
                    if end < n and not (space[end] and not begins[end]):
                        begins[end] = True
                    break
        return np.flatnonzero(begins)


class Bpe:
    """Encoder and decoder for a ``tokenizers`` file of a byte-level BPE without normalizer."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        value = {c: b for b, c in enumerate(alphabet)}
        self.of_byte = np.array([vocab[c] for c in alphabet], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left, self.right, self.made = (
            np.array(ids, np.int64)
            for ids in ([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs], [vocab[a + b] for a, b in pairs])
        )
        keys = self.left << 32 | self.right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(value[c] for c in t) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_length = np.array([len(p) for p in parts], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.splitter = Splitter()
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_start, self.known_length = np.empty(0, np.int64), np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.rank[at], -1)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to the symbols; the ids left, and the word that each belongs to."""
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        edge = np.flatnonzero(np.append(word[1:] != word[:-1], True)) if n else np.empty(0, np.int64)
        after[edge] = -1
        before[np.append(0, edge[:-1] + 1)[: len(edge)]] = -1
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            if (ranks < 0).any():
                positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, start, end in zip(
                ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]
            ):
                if rank not in index:
                    heapq.heappush(queue, rank)
                index[rank].append(positions[start:end])

        enter(np.flatnonzero(after >= 0))
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            left, right, made = self.left[rank], self.right[rank], self.made[rank]
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right and len(at) > 1:  # in a run of equal symbols, every second position
                joined = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbols[at], symbols[gone] = made, -1
            after[at] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = at[inner]
            prior = before[at]
            prior = prior[prior >= 0]
            enter(np.unique(np.concatenate([prior, at[inner]])) if left == right else np.concatenate([prior, at[inner]]))
        left_over = symbols >= 0
        return symbols[left_over].astype(np.int32), word[left_over]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words and remember them."""
        if len(self.known) + len(hashes) > KNOWN_WORDS:
            self._forget()
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw], np.int64)
        ids, word = self.merge(self.of_byte[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), lengths))
        counts = np.bincount(word, minlength=len(raw))
        starts = np.cumsum(counts) - counts + len(self.known_ids)
        every = np.concatenate([self.known, hashes])
        order = np.argsort(every)
        self.known = every[order]
        self.known_start = np.concatenate([self.known_start, starts])[order]
        self.known_length = np.concatenate([self.known_length, counts])[order]
        self.known_ids = np.concatenate([self.known_ids, ids])

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without special tokens, one text after the other, and where each text ends."""
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        joined = "".join(texts)
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        first = np.zeros(len(chars), bool)
        first[(ends - sizes)[sizes > 0]] = True
        starts = self.splitter.starts(chars, first)
        lengths = np.diff(np.append(starts, len(chars)))
        # A word's hash sums its characters, each mixed with its place in the word.
        place = np.arange(len(chars)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(_mixed(chars.astype(np.uint64) | place.astype(np.uint64) << np.uint64(21)), starts)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if len(self.known):
            new |= at == len(self.known)
        if new.any():
            if len(self.known) + new.sum() > KNOWN_WORDS:
                new[:] = True
            spots = sample[new]
            self._learn(distinct[new], [joined[s : s + n] for s, n in zip(starts[spots].tolist(), lengths[spots].tolist())])
            at = np.searchsorted(self.known, distinct)
        at = at[which]
        counts = self.known_length[at]
        ids = self.known_ids[spread(self.known_start[at], counts)]
        total = np.append(0, np.cumsum(counts))
        return ids, total[np.searchsorted(starts, ends)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them without added special tokens."""
        ids, ends = self.encode_joined(texts)
        return np.split(ids, ends[:-1]) if texts else []

    def encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that ``encode`` gives, one text after the other, and where each text ends."""
        marks = [t for t in self.special if any(t in text for text in texts)]
        if not marks:
            return self._encode_plain(texts)
        found: list[np.ndarray] = []
        for text in texts:
            pieces: list[str | int] = [text]
            for mark in sorted(marks, key=len, reverse=True):
                pieces = [x for p in pieces for x in (_around(p, mark, self.special[mark]) if isinstance(p, str) else [p])]
            ids, ends = self._encode_plain([p for p in pieces if isinstance(p, str)])
            plain = iter(np.split(ids, ends[:-1]))
            found.append(np.concatenate([next(plain) if isinstance(p, str) else np.array([p], np.int32) for p in pieces]))
        return np.concatenate(found), np.cumsum([len(f) for f in found])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; broken characters become U+FFFD."""
        places = spread(self.token_start[ids], self.token_length[ids])
        return self.token_bytes[places].tobytes().decode("utf-8", "replace")


def _around(text: str, mark: str, number: int) -> list[str | int]:
    parts: list[str | int] = []
    for piece in text.split(mark):
        parts += [number, piece]
    return parts[1:]


@cache
def load(path: str) -> Bpe:
    """The encoder of a file, read once in each worker."""
    return Bpe(path)


def encode_in_chunks(bpe: Bpe, texts: list[str]) -> Iterator[np.ndarray]:
    """``encode`` in steps of about ``CHUNK_CHARS`` characters."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield from bpe.encode(chunk)
            chunk, size = [], 0
    yield from bpe.encode(chunk)


def add_ids(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of a text column as an array; a NULL text has none.

    ``tokenizer`` is the path of the tokenizer file, which every worker can read.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encode_in_chunks(load(tokenizer), texts.fillna("").tolist())), dtype=object)

    return docs.withColumn(to, ids(text))


def add_text(docs: DataFrame, tokenizer: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for; NULL stays NULL."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        bpe = load(tokenizer)
        return pd.Series([None if x is None else bpe.decode(np.asarray(x, np.int64)) for x in column], dtype=object)

    return docs.withColumn(to, decoded(ids))


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row (doc_id, n_tokens, ids_sha256, decoded_sha256) per document, encoded and decoded again.

    The digests are those of the decimal ids joined by commas, and of the decoded text in
    UTF-8. Only they leave a task, a text's ids and decoded text are dropped at once. A NULL
    text is empty; rows without or with equal ids each keep their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                told = []
                for ids in encode_in_chunks(bpe, [t or "" for t in rows.column("text").to_pylist()]):
                    numbers = ",".join(map(str, ids.tolist())).encode()
                    told.append((len(ids), hashlib.sha256(numbers).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
                counts, numbers, texts = zip(*told)
                columns = [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers), pa.array(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
