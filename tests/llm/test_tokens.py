"""Token ids against the tokenizers library, and packing against its bounds."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import bpe, packing
from starmart.llm.queries import token_round_trip
from tests.llm.texts import documents, odd_texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_and_text_match_the_library(library):
    rng = random.Random(1)
    letters = "ab c'sdtlrevm  \n\t12!?é日　\xa0<|"
    texts = [t or "" for t in odd_texts()] + ["", "'s's", "<|endoftext|>a<|endoftext|>", "a" * 999, " \n'll  'x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    own = bpe.load(FILE)
    for text, ids, other in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == other.ids, text
        assert own.decode(ids) == library.decode(other.ids, skip_special_tokens=False)


def test_digests_match_the_library(spark, library, data_root):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    folder = os.path.join(data_root, "odd")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded)] += 1
    assert Counter(map(tuple, token_round_trip(spark, folder).collect())) == expected
    assert bpe.round_trips(documents(spark).where("doc_id < 0"), FILE).collect() == []


def test_packed_sequences_hold_every_token_once(spark, library):
    docs = documents(spark)
    packed = packing.pack_pieces(packing.token_pieces(docs, FILE, length=64), capacity=64)
    total = 0
    parts: dict[int, dict[int, bytes]] = {}
    for row in packed.collect():
        parts.setdefault(row["doc_id"], {})[row["start"]] = row["ids"]
        total += row["length"]
        assert row["piece"] == 0 or row["length"] == 64
    for n, text in enumerate(odd_texts()):
        ids = np.frombuffer(b"".join(v for _, v in sorted(parts[n].items())), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    rows = packing.sequences(packed).collect()
    assert sum(r["length"] for r in rows) == total and all(len(r["ids"]) == 4 * r["length"] <= 256 for r in rows)
    assert len(rows) <= -(-total // 64) + 2


def test_pipeline_returns_the_tokens_of_every_document(spark, library, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(FILE))
    texts = [t or "" for t in odd_texts()]
    docs = documents(spark)
    odd = docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long"))
    _, stage = corpus_pipeline.STAGES[-1]
    rows = stage(spark, docs.union(docs.where("doc_id = 1")).union(odd), "").collect()
    found = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] == sum(p["length"] for p in row["pieces"]) <= 2048
        for p in row["pieces"]:
            found[p["doc_id"]].append(ids[p["offset"] : p["offset"] + p["length"]])
    expected = {n: [[*library.encode(t, add_special_tokens=False).ids, 0]] for n, t in enumerate(texts)}
    assert found == expected | {1: expected[1] * 2, None: expected[0]}


def test_bound_never_exceeds_a_packing():
    rng = random.Random(2)
    for _ in range(200):
        sizes = np.array(sorted((rng.randint(1, 50) for _ in range(rng.randint(1, 60))), reverse=True))
        place, offset, left = packing.best_fit_decreasing(sizes, 50)
        assert packing.lower_bound(np.bincount(sizes, minlength=51)) <= len(left)
        assert (np.bincount(place, sizes) + left == 50).all() and (offset + sizes <= 50).all()
    assert packing.lower_bound(np.bincount([26, 26, 26], minlength=51)) == 3
