"""Vectors against all pairs; toxicity scores by held-out accuracy."""

import math
import random

import numpy as np

from starmart.llm import toxicity, vectors


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 60)
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(n, (centres[n % 12] + rng.normal(size=6) * 0.12).tolist(), n % 2) for n in range(300)]
    rows += [(300 + n, rows[7][1], 1) for n in range(30)]
    odd = [None, [], [0.0] * 6, [math.nan] * 6, [math.inf] + [1.0] * 5, [None] * 6, [1.0, 0.0]]
    rows += [(400 + n, v, 1) for n, v in enumerate(odd)] + [(500, rows[7][1], None)]
    found = vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    units = np.stack([vectors.unit(v) for _, v, _ in rows[:330]])
    label = np.array([x for *_, x in rows[:330]])
    links = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    group = np.arange(330)
    for _ in range(330):
        new = np.minimum(group, np.where(links, group, 999).min(axis=1))
        if (new == group).all():
            break
        group = new
    ids = [r[0] for r in rows]
    expected = {i: (int(links[n].sum()), ids[group[n]]) if n < 330 else (0, i) for n, i in enumerate(ids)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_toxic_texts_score_higher(spark):
    rng = random.Random(6)
    # Made-up words stand for an insult that only the labels tell.
    plain = [f"word{chr(97 + a)}{chr(97 + b)}" for a in range(20) for b in range(10)]
    rows = []
    for n in range(900):
        words = [rng.choice(plain) for _ in range(40)]
        if toxic := int(n % 5 == 0):
            words[rng.randrange(40)] = rng.choice(["grumbolt", "grumbolting", "GRUMBOLTER"])
        rows.append((n, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in model.score(docs).collect()}
    held_out = [(scores[n] >= 0.3) == bool(t) for n, _, t in rows if n >= 600]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert len(scores) == 901 and all(0 <= s <= 1 for s in scores.values())


def test_one_class_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert [r["score"] for r in model.score(docs).collect()] == [0.0, 0.0]
