"""Language-model scores of documents: causal self-attention over subwords, and word frequencies.

The model gives each subword a chance from all that stand before it in its window. Attention
predicts its class out of a thousand. Common subwords have a class of their own, so attention
alone tells their chance. The others share classes of equal weight; counts over all texts it
learns from tell how often each subword of a class follows each kind of subword.

Every token of the texts to learn from is used once. Tasks learn from their own texts,
starting from the same weights, and Spark averages what they learnt, several times over the
texts. Only weights and counts leave a task, never texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import attention
from starmart.llm.bpe import Bpe, load, spread
from starmart.llm.storage import discard, store

CLASSES = 1024
#: Kinds of subwords that counts of what follows them tell apart.
KINDS = 32
#: Times that the tasks' weights are averaged.
ROUNDS = 4
#: Tokens handled at once, which bounds a task's memory.
CHUNK = 500_000
#: Bytes of text cut into words at once.
TEXT_BYTES = 8_000_000
#: What a subword's chance after a class owes to its overall count, in occurrences.
PRIOR = 20.0
#: Words whose counts every task holds; all others are looked up by a join.
COMMON_WORDS = 300_000


@dataclass
class Subwords:
    """What counts over all texts tell: each subword's class and kind, and its chance within the class after each kind."""

    of: np.ndarray  # class by subword
    kind: np.ndarray  # kind by subword
    end: int  # the subword that ends a text, and stands before its first
    within: np.ndarray  # natural logarithm, by kind before and subword

    def classes(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        return [self.of[t] for t in texts]

    def score(self, weights: attention.Weights, texts: list[np.ndarray]) -> np.ndarray:
        """The decimal logarithm of each text's chance; texts hold at least one subword."""
        row, begins = attention.windows(self.classes(texts), CLASSES, self.of[self.end], attention.STEP)
        found = [attention.surprise(weights, known, wanted) for known, wanted in attention.batches(row, begins, attention.STEP)]
        each = np.concatenate(found).astype(np.float64) + self.within[_before(self.kind, texts, self.end), np.concatenate(texts)]
        starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
        return np.add.reduceat(each, starts) / math.log(10)


def _before(kind: np.ndarray, texts: list[np.ndarray], end: int) -> np.ndarray:
    """The kind of the subword before each; ``end`` stands before the first of a text."""
    every = np.concatenate(texts)
    before = kind[np.append(end, every[:-1])]
    before[np.cumsum([0, *(len(t) for t in texts[:-1])])] = kind[end]
    return before


def _keep_memory() -> None:
    """Have the C library keep freed memory for the next arrays, as it does once a block this large was freed.

    Fresh memory for every array takes longer than the sums in it.
    """
    np.empty(30_000_000, np.uint8)


def _groups(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Steps of about ``CHUNK`` subwords: the rows, and the subwords of their column ``ids``."""
    _keep_memory()
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
        step = np.cumsum(lengths) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                rows = batch.slice(start, end - start)
                yield rows, [np.frombuffer(b.as_buffer(), kind) for b in rows.column("ids")]


def _counted(tokens: DataFrame, count: Callable[[list[np.ndarray]], np.ndarray], cells: int, kind: type) -> np.ndarray:
    """Sums of ``count`` over all texts; tasks pass on a row per cell that is not 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for _, texts in _groups(batches, kind):
            total += count(texts)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(total[cell])], ["cell", "n"])

    found = tokens.select("ids").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(cells)
    total[found["cell"].to_numpy(np.int64)] = found["n"]
    return total


def _shared_out(counts: np.ndarray, classes: int) -> np.ndarray:
    """A class for each subword: half of them for the most common ones, the others of equal weight."""
    order = np.argsort(-counts, kind="stable")
    own = classes // 2
    of = np.empty(len(counts), np.int16)
    of[order[:own]] = np.arange(own)
    rest = counts[order[own:]]
    place = (np.cumsum(rest) - rest) / rest.sum() * (classes - own)
    of[order[own:]] = own + np.minimum(place.astype(int), classes - own - 1)
    return of


def count_subwords(tokens: DataFrame, size: int, end_id: int, kind: type) -> tuple[Subwords, np.ndarray]:
    """Classes and chances of ``size`` subwords, and each class's share of all."""
    counts = _counted(tokens, lambda texts: np.bincount(np.concatenate(texts), minlength=size), size, kind) + 0.1
    of, kinds = _shared_out(counts, CLASSES), _shared_out(counts, KINDS)

    def pairs(texts: list[np.ndarray]) -> np.ndarray:
        before = _before(kinds, texts, end_id)
        return np.bincount(before.astype(np.int64) * size + np.concatenate(texts), minlength=KINDS * size)

    after = _counted(tokens, pairs, KINDS * size, kind).reshape(KINDS, size)
    total = np.bincount(of, counts, minlength=CLASSES)
    both = np.stack([np.bincount(of, a, minlength=CLASSES) for a in after])
    within = np.log((after + PRIOR * counts / total[of]) / (both[:, of] + PRIOR))
    return Subwords(of, kinds, end_id, within.astype(np.float32)), total / total.sum()


def learn(tokens: DataFrame, subwords: Subwords, share: np.ndarray, kind: type) -> attention.Weights:
    """Attention weights learnt from every window of every text, each used in one of the rounds."""
    weights = attention.initial(share)

    def run_round(turn: int, begin: attention.Weights) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, rng, seen = attention.Learner(begin), np.random.default_rng(turn), 0
            for _, texts in _groups(batches, kind):
                row, begins = attention.windows(subwords.classes(texts), CLASSES, subwords.of[subwords.end], attention.CONTEXT)
                mixed = rng.permutation(begins[turn::ROUNDS])
                seen += len(mixed)
                for known, wanted in attention.batches(row, mixed, attention.CONTEXT):
                    learner.learn(known, wanted)
            values = attention.flat(learner.weights).astype(np.float64) * seen
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), seen))], ["place", "value", "seen"]
                )

        return run

    for turn in range(ROUNDS):
        told = tokens.select("ids").mapInArrow(run_round(turn, weights), "place long, value double, seen long")
        mean = told.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()  # a row per weight
        if len(mean):
            weights = attention.unflat(mean.sort_values("place")["value"].to_numpy(), CLASSES)
    return weights


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about ``TEXT_BYTES`` of text."""
    _keep_memory()
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def encode(bpe: Bpe, texts: pa.Array, end_id: int, kind: type) -> pa.Array:
    """The subwords of each text and ``end_id``, as bytes. Texts are cut at blanks, and each distinct piece is encoded once, after a blank."""
    pieces = pc.split_pattern(texts.fill_null(""), " ")
    flat = pieces.flatten().dictionary_encode()
    found, stops = bpe.encode_joined([f" {p}" for p in flat.dictionary.to_pylist()])
    found, stops = np.append(found, end_id).astype(kind), np.append(stops, len(found) + 1)
    lengths = np.diff(stops, prepend=0)
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
    which = np.insert(flat.indices.to_numpy(zero_copy_only=False), ends, len(lengths) - 1)
    counts = lengths[which]
    ids = found[spread((stops - lengths)[which], counts)]
    offsets = np.append(0, np.cumsum(counts)[ends + np.arange(len(ends))]) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of characters other than ASCII white space, A-Z in lower case: the text and number of each, and the distinct ones."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = split.flatten().dictionary_encode()
    text, which = (a.to_numpy(zero_copy_only=False) for a in (pc.list_parent_indices(split), flat.indices))
    empty = pc.index(flat.dictionary, "").as_py()  # before and after outer white space
    real = which != empty
    return text[real], which[real], flat.dictionary


def count_words(texts: DataFrame) -> DataFrame:
    """One row (word, n, learnt) per word of ``text``: its count, and that in rows that ``learn`` marks.

    The empty word stands for the end of a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            use = rows.column("learn").to_numpy(zero_copy_only=False)
            text, which, words = _words(rows.column("text"))
            every, learnt = (np.bincount(w, minlength=len(words)) for w in (which, which[use[text]]))
            real = pa.array(every > 0)
            yield pa.RecordBatch.from_arrays([words, pa.array(every), pa.array(learnt)], ["word", "n", "learnt"]).filter(real)
            yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([len(rows)]), pa.array([int(use.sum())])], ["word", "n", "learnt"])

    counted = texts.select("text", "learn").mapInArrow(run, "word string, n long, learnt long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))


def _common(words: DataFrame) -> dict[str, int]:
    """The counts of the most common words, at most ``COMMON_WORDS`` of them."""
    size = F.floor(8 * F.log2("n"))
    steps = words.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect()
    least, held = None, 0
    for step in steps:  # a few hundred at most
        held += step["words"]
        if held > COMMON_WORDS:
            break
        least = step["size"]
    if least is None:
        return {}
    found = words.where(size >= least).select("word", "learnt").toPandas()
    return dict(zip(found["word"], found["learnt"].tolist()))


def score_texts(docs: DataFrame, learn_from: Column, tokenizer: str) -> DataFrame:
    """One row (doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score) per document.

    ``learn_from`` marks the documents to learn from (NULL: not). Scores are decimal
    logarithms of a text's chance: ``score`` by attention over the subwords of ``tokenizer``
    and ``base_score`` by the frequency of each word, with 0.1 added to every count and to
    that of unknown words. ``n_tokens`` counts words and the text's end, ``n_known`` those
    that occur in the texts learnt from, which hold ``train_tokens``. A NULL text is empty;
    rows without or with equal ids are scored on their own. With nothing to learn from, all
    subwords are about equally likely.
    """
    bpe = load(tokenizer)
    size = len(bpe.token_length)
    kind, end_id = (np.uint16 if size <= 1 << 16 else np.uint32), size - 1

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            ids = encode(load(tokenizer), rows.column("text"), end_id, kind)
            yield pa.RecordBatch.from_arrays([*rows.columns, ids], ["doc_id", "text", "learn", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    tokens = rows.mapInArrow(encoded, "doc_id long, text string, learn boolean, ids binary")
    tokens, tokens_at = store(tokens.withColumn("row", F.monotonically_increasing_id()), "subwords", "zstd")
    subwords, share = count_subwords(tokens.where("learn"), size, end_id, kind)
    weights = learn(tokens.where("learn"), subwords, share, kind)
    words, words_at = store(count_words(tokens), "words")
    learnt = F.coalesce(F.sum("learnt"), F.lit(0))
    ends = F.coalesce(F.max(F.when(F.octet_length("word") == 0, F.col("learnt"))), F.lit(0))
    seen, distinct, n_texts = words.agg(learnt, F.count_if(F.col("learnt") > 0), ends).first()
    common, floor = _common(words), 0.1 * (distinct + 1) + seen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _groups(batches, kind):
            text, which, found = _words(batch.column("text"))
            count = np.array([common.get(w, -1) for w in found.to_pylist()], np.int64)
            chance = np.where(count < 0, 0, np.log10((np.maximum(count, 0) + 0.1) / floor))
            # Words that no task holds, once for each text.
            pair, times = np.unique((text * len(found) + which)[count[which] < 0], return_counts=True)
            rare = pa.StructArray.from_arrays([found.take(pa.array(pair % max(len(found), 1))), pa.array(times)], ["word", "times"])
            ends = np.searchsorted(pair, np.arange(len(batch) + 1) * len(found))
            columns = {
                "row": batch.column("row"),
                "doc_id": batch.column("doc_id"),
                "learnt": batch.column("learn"),
                "n_tokens": pa.array(np.bincount(text, minlength=len(batch)) + 1),
                "known": pa.array(np.bincount(text[count[which] > 0], minlength=len(batch)) + int(n_texts > 0)),
                "base": pa.array(np.bincount(text, chance[which], len(batch)) + math.log10((n_texts + 0.1) / floor)),
                "score": pa.array(subwords.score(weights, ids)),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = (
        "row long, doc_id long, learnt boolean, n_tokens long, known long, base double, score double,"
        "rare array<struct<word: string, times: long>>"
    )
    scored, _ = store(tokens.select("row", "doc_id", "learn", "text", "ids").mapInArrow(run, schema), "scores")
    rare = scored.select("row", F.inline("rare")).join(words.select("word", F.col("learnt").alias("count")), "word")
    chance = F.col("times") * F.log10((F.col("count") + 0.1) / F.lit(floor))
    sums = rare.groupBy("row").agg(
        F.sum(chance).alias("more"), F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("more_known")
    )
    sums, _ = store(sums, "rare-words")
    discard(tokens, tokens_at)
    discard(words, words_at)
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "learnt",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(seen).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
