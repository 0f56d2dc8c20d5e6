"""Word scores against plain counts; attention by its gradient and on texts it has not seen."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm import attention, language_model
from starmart.llm.bpe import load
from starmart.llm.queries import byte_bpe_file, language_model_scores
from tests.llm.texts import documents


def plain_scores(texts: list[tuple[str | None, bool]]) -> list[tuple[int, int, int, float]]:
    """n_tokens, n_known, train_tokens and base_score of each text, from counts in plain Python."""
    words = [[*(t or "").encode().lower().split(), None] for t, _ in texts]
    counts = Counter(w for found, (_, learn) in zip(words, texts) if learn for w in found)
    total = counts.total()
    floor = total + 0.1 * (len(counts) + 1)
    return [(len(f), sum(counts[w] > 0 for w in f), total, sum(math.log10((counts[w] + 0.1) / floor) for w in f)) for f in words]


def check(rows, texts):
    for row, (n_tokens, n_known, total, base) in zip(rows, plain_scores(texts), strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n_tokens, n_known, total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_word_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 8)
    docs = documents(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = sorted(language_model.score_texts(docs, F.col("doc_id") % 3 != 0, byte_bpe_file()).collect())
    check(rows, [(texts[n], n % 3 != 0) for n in sorted(texts)])


def test_gradient_matches_differences():
    rng, classes = np.random.default_rng(2), 12
    weights = {k: v.astype(np.float64) for k, v in attention.initial(np.full(classes, 1 / classes)).items()}
    weights["output"] = rng.normal(size=weights["output"].shape)
    texts = [rng.integers(0, classes, n).astype(np.int16) for n in (1, 5, 40, 33)]
    for step in (attention.STEP, attention.CONTEXT):
        row, begins = attention.windows(texts, classes, 3, step)
        known, wanted = next(attention.batches(row, begins, step))
        real = wanted.ravel() < classes
        assert wanted.ravel()[real].tolist() == np.concatenate(texts).tolist()

        def surprise() -> float:
            chance, _ = attention.predict(weights, known, step)
            return -np.log(chance[real, wanted.ravel()[real]]).mean()

        for name, slope in attention.gradient(weights, known, wanted).items():
            at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
            old = weights[name][at]
            sides = []
            for change in (1e-4, -1e-4):
                weights[name][at] = old + change
                sides.append(surprise())
            weights[name][at] = old
            assert math.isclose((sides[0] - sides[1]) / 2e-4, slope[at], rel_tol=1e-3)


def test_fast_chances_match_those_of_all_classes():
    rng, classes = np.random.default_rng(3), 12
    weights = attention.initial(np.full(classes, 1 / classes))
    weights["output"] = rng.normal(size=weights["output"].shape).astype(np.float32)
    texts = [rng.integers(0, classes, n).astype(np.int16) for n in (1, 5, 40)]
    row, begins = attention.windows(texts, classes, 3, attention.STEP)
    known, wanted = next(attention.batches(row, begins, attention.STEP))
    chance, _ = attention.predict(weights, known, attention.STEP)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-5)
    right = np.concatenate(texts)
    real = wanted.ravel() < classes
    assert np.allclose(attention.surprise(weights, known, wanted), np.log(chance[real, right]), atol=1e-4)
    for far in (-300, 300):  # the same chances, whatever is added to all
        weights["group"][-1] += np.float32(far)
        assert np.allclose(attention.predict(weights, known, attention.STEP)[0], chance, atol=1e-4)
        weights["group"][-1] -= np.float32(far)


def test_attention_tells_each_common_subword_apart(spark):
    common, size = 400, 50_000
    rng = np.random.default_rng(5)
    texts = [np.append(rng.permutation(common), [common + n]).astype(np.uint16) for n in range(300)]
    tokens = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "ids binary")
    subwords, share = language_model.count_subwords(tokens, size, size - 1, np.uint16)
    assert len(set(subwords.of[:common].tolist())) == common
    assert np.allclose(share[subwords.of[:common]], 300 / (300 * (common + 1) + 0.1 * size), rtol=1e-3)
    assert np.allclose(subwords.within[:, :common], 0, atol=1e-6)


def test_encoded_texts_are_whole():
    texts = ["", None, "One  two\n three\t", " \n  é <b>x</b>  ", "One"]
    bpe = load(byte_bpe_file())
    found = language_model.encode(bpe, pa.array(texts), 7, np.uint16).to_pylist()
    ids = [np.frombuffer(f, np.uint16).astype(np.int64) for f in found]
    assert [bpe.decode(i[:-1]) for i in ids] == [" " + (t or "") for t in texts] and {i[-1] for i in ids} == {7}


def test_unseen_texts_in_order_are_likelier_than_mixed_ones(spark):
    rng = random.Random(4)
    # Made-up sentences, each word of which tells the next.
    sentence = "the old river runs under a stone bridge and past the blue house to see".split()
    texts = [" ".join(sentence[(k + n) % len(sentence)] for k in range(200)) for n in range(1500)]
    mixed = [" ".join(rng.sample(t.split(), 200)) for t in texts[:40]]
    docs = documents(spark, texts + mixed + ["", None])
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 1460, byte_bpe_file()).collect()}
    unseen = np.mean([scores[n] for n in range(1460, 1500)])
    assert unseen > np.mean([scores[n] for n in range(1500, 1540)]) + 20 and scores[1540] == scores[1541]


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = documents(spark, ["a b", None])
    check(sorted(language_model.score_texts(docs, F.lit(None).cast("boolean"), byte_bpe_file()).collect()), [("a b", False), (None, False)])
    assert language_model.score_texts(docs.where("doc_id > 5"), F.lit(True), byte_bpe_file()).collect() == []


def test_query_holds_back_a_tenth(spark, data_root):
    import zlib

    folder = os.path.join(data_root, "odd")
    rows = language_model_scores(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    by_id = {r["doc_id"]: r for r in rows}
    learn = [zlib.crc32(str(d).encode()) % 10 != 0 for d, _ in texts]
    check([by_id[d] for d, _ in texts], [(t, x) for (_, t), x in zip(texts, learn)])
    assert [by_id[d]["held_out"] for d, _ in texts] == [not x for x in learn] and len(rows) == len(texts)
