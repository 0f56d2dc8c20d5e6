"""Operators on whole documents against plain Python over the same rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from starmart.llm import components, lines, near_duplicates, passages, private_data, quality, shards, storage
from tests.llm.texts import documents, odd_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_match_plain_counts(spark):
    for row in quality.measure(documents(spark)).collect():
        text = row["text"] or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k for i, w in enumerate(windows) if w in often for k in (i, i + 1, i + 2)}
        full = [x for x in text.split("\n") if WORDS.search(x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(full) - len(set(full))


def test_only_distrusted_hosts_lose_documents_by_soft_rules(spark):
    clean = " ".join(f"word{n}" for n in range(60))
    marked = " ".join(f"word{n}#" for n in range(60))
    rows = [(n, marked if n < 30 or n == 99 else clean, "bad" if n < 40 else "good") for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == set(range(30, 400))


def test_hosts_that_fail_as_often_as_all_are_trusted(spark):
    clean = " ".join(f"word{n}" for n in range(60))
    marked = " ".join(f"word{n}#" for n in range(60))
    rows = [(n, marked if n % 5 == 0 else clean, f"host{n % 7}") for n in range(700)]
    assert quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 700


def test_other_columns_may_have_any_name(spark):
    names = ["n_words", "kept", "host_failure_rate", "distrusted", "_host", "host", "doc", "n_lines", "n_dropped", "_id", "_dropped", "line"]
    docs = documents(spark).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    docs = docs.union(docs.where("doc_id < 3"))
    for stage in (quality.keep_good, lines.without_repeated_lines, near_duplicates.keep_one_of_each, private_data.mask_private_data):
        left = stage(docs)
        assert left.schema.names == docs.schema.names
        rows = left.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_tables_of_finished_stages_are_removed(spark):
    before = storage.stored(documents(spark), "before")
    storage.begin_chain()
    first, second = storage.stored(documents(spark), "first"), storage.stored(documents(spark), "second")
    storage.discard_unread(second.where("doc_id > 1"))
    assert before.count() == documents(spark).count() and second.count()
    with pytest.raises(Exception, match="(?i)not exist"):
        first.collect()


def test_lines_stay_in_the_first_document(spark):
    texts = odd_texts()
    key = lambda x: re.sub("[A-Z]+", lambda m: m[0].lower(), x.strip(" \t\n\x0b\f\r"))
    first: dict[str, int] = {}
    for n, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), n)
    cut = lines.drop_repeated_lines(documents(spark), n_batches=5)
    assert cut.columns == ["doc_id", "text", "source", "bucket", "n_lines", "n_dropped"]
    for row in cut.collect():
        every = (texts[row["doc_id"]] or "").split("\n")
        left = [x for x in every if len(key(x)) < 10 or first[key(x)] == row["doc_id"]]
        assert (row["text"] or "") == "\n".join(left)
        assert row["n_dropped"] == len(every) - len(left)


def test_passages_match_a_search_of_all_strings(spark):
    texts = [(t or "").encode() for t in odd_texts()]
    first: dict[bytes, int] = {}
    for n, raw in enumerate(texts):
        for s in range(len(raw) - 49):
            first.setdefault(raw[s : s + 50], n)
    for row in passages.cut_repeated_passages(documents(spark)).collect():
        raw = texts[row["doc_id"]]
        gone = set()
        for s in range(len(raw) - 49):
            if first[raw[s : s + 50]] < row["doc_id"]:
                gone.update(range(s, s + 50))
        assert row["kept"] == bytes(b for n, b in enumerate(raw) if n not in gone)
        assert gone == {n for a, b in row["removed"] for n in range(a, b)}


def test_passages_of_rows_without_an_id_stay(spark):
    text = "A passage that stands in every row, whether it has an id or not."
    docs = spark.createDataFrame([(None, text), (None, text), (None, None), (1, text), (2, text)], "doc_id long, text string")
    found = Counter((r["doc_id"], bytes(r["kept"]), len(r["removed"])) for r in passages.cut_repeated_passages(docs).collect())
    assert found == {(None, text.encode(), 0): 2, (None, b"", 0): 1, (1, text.encode(), 0): 1, (2, b"", 1): 1}


def test_strings_around_a_frequent_passage_are_dealt_evenly(monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 300)
    rng = random.Random(5)
    passage = b"This line stands in every one of the documents, word by word."
    raw = [rng.randbytes(60) + passage + rng.randbytes(60) for _ in range(400)]
    texts, block = pa.table({"doc_id": range(400), "raw": raw}), (pa.scalar(0),)
    counted = passages._list_anchors(8)(block, texts)
    told = pa.concat_tables([passages._count_anchors(counted.slice(n, 1)) for n in range(8)])
    sent = passages._list_pieces(8)(block, texts, told)
    sizes = [len(k.as_py()) // 4 for k in sent.column("keys")]
    assert len(sizes) == 8 and sum(sizes) > 400 and max(sizes) < 1.5 * sum(sizes) / 8


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_longest_previous_factors_match_a_search(frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    rng = random.Random(frequent)
    pool = [rng.randbytes(rng.randint(20, 150)) for _ in range(6)] + [b"ab" * 60, b"a" * 200]
    for parts in (1, 3, 7):
        pieces = [b"".join(rng.choice(pool)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5))) for _ in range(30)]
        ids = [rng.randint(0, 25) for _ in pieces]  # some ids repeat
        first: dict[bytes, int] = {}
        for n, raw in zip(ids, pieces):
            for s in range(len(raw) - 49):
                first[raw[s : s + 50]] = min(first.get(raw[s : s + 50], n), n)
        expected = []
        for n, raw in zip(ids, pieces):
            gone = {k for s in range(len(raw) - 49) if first[raw[s : s + 50]] < n for k in range(s, s + 50)}
            expected.append((n, bytes(b for k, b in enumerate(raw) if k not in gone)))
        assert Counter(_cut_in_blocks(ids, pieces, parts)) == Counter(expected)


def _cut_in_blocks(ids: list[int], texts: list[bytes], parts: int) -> list[tuple[int, bytes]]:
    """The steps of the job over blocks by id, without Spark."""

    def by(column: str, tables: list[pa.Table]) -> dict[int, pa.Table]:
        every = pa.concat_tables(tables)
        return {k: every.filter(pc.equal(every[column], k)) for k in range(parts)}

    table = pa.table({"doc_id": ids, "raw": texts, "block": [n % parts for n in ids]})
    blocks = {n: t.drop_columns("block") for n, t in by("block", [table]).items() if t.num_rows}
    counts = by("part", [passages._list_anchors(parts)((pa.scalar(n),), t) for n, t in blocks.items()])
    counted = by("block", [passages._count_anchors(t) for t in counts.values() if t.num_rows])
    pieces = by("part", [passages._list_pieces(parts)((pa.scalar(n),), t, counted[n]) for n, t in blocks.items()])
    compared = by("block", [passages._rows(passages.ANSWERS, []), *(passages._compare_pieces(t) for t in pieces.values() if t.num_rows)])
    cut = [passages._cut(parts)((pa.scalar(n),), t, pa.concat_tables([counted[n], compared[n]])) for n, t in blocks.items()]
    return [(r["doc_id"], r["kept"]) for t in cut for r in t.to_pylist()]


def test_near_duplicates_match_all_pairs(spark):
    sets = [set(near_duplicates.shingles(t or "").tolist()) for t in odd_texts()]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(documents(spark)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        n: (len(sets[n]), group[n]) for n in range(len(sets))
    }


@pytest.mark.parametrize("held, most_tables", [(500_000, 1), (50, 20)])
def test_few_links_are_joined_in_one_step(spark, monkeypatch, held, most_tables):
    stored_tables = []
    monkeypatch.setattr(components, "HELD", held)
    monkeypatch.setattr(components, "store", lambda df, name: stored_tables.append(name) or storage.store(df, name))
    # Three chains whose links lie mixed in many tasks, a hub, a link to itself and one without an end.
    links = [(n, n + 3) for n in range(300)] + [(1000, 1000 + n) for n in range(100)] + [(2000, 2000), (2001, None)]
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r["id"]: r["component"] for r in components.components(table).collect()}
    assert found == {n: n % 3 for n in range(3, 303)} | {1000 + n: 1000 for n in range(1, 100)}
    assert len(stored_tables) <= most_tables


def test_signature_agreement_estimates_similarity():
    import numpy as np

    a = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = near_duplicates.signatures([a[:800], a[200:]])
    assert abs((left == right).mean() - 0.6) < 0.15


@pytest.mark.parametrize("n_shards", [1, 8])
def test_shards_are_even_and_gapless(spark, n_shards):
    texts = [f"text {n % 700} " * (1 + n % 5) for n in range(3000)] + ["copy " * 20] * 1500
    rows = shards.assign_shards(shards.add_keys(documents(spark, texts)), n_shards).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and set(sizes) == set(range(n_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / n_shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_private_data_is_found_and_masked(spark):
    # Made-up addresses, numbers and secrets.
    secret = hashlib.sha256
    known = [f'note{n} token = "{secret(str(n).encode()).hexdigest()[:40]}" end' for n in range(30)]
    texts = [
        "mail a.b@c.example.org_x@y.org now",
        "at 10.0.0.1 not 10.0.0.999",
        "card 4111 1111 1111 1111, no 4111 1111 1111 1112",
        "é call +1 (202) 555-0199 today",
        'his token = "AB12cd34EF56" end',
        "see page 12345678",
        None,
        *known,
    ]
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(documents(spark, texts)).collect()}
    assert masked[0] == "mail <email><email> now"
    assert masked[1] == "at <ip> not 10.0.0.999"
    assert masked[2] == "card <card>, no 4111 1111 1111 1112"
    assert masked[3] == "é call <phone> today"
    assert masked[4] == 'his token = "<identifier>" end'
    assert masked[5] == texts[5] and masked[6] is None


def test_words_before_known_data_reveal_other_forms(spark):
    # Made-up numbers, addresses and codes.
    texts = [f"on 2020 please call +1 (415) 555-{1000 + n} soon" for n in range(20)]
    texts += [f"now write to user{n}@mail.example.com or wait" for n in range(20)]
    hidden = ["4155550199", "415 555 0199", "415-555-0199", "123-45-6789", "AB-1234", "X9Y8"]
    texts += [f"{words} {x} today" for words in ("please call", "write to") for x in hidden]
    texts += [f"we read {x} today" for x in ("2019", "12 34", "7-12-2020", "B52-7", "1,000,000", "98765432")]
    texts += ["please call (415) 555-0199 today", "please call nobody today"]
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(documents(spark, texts)).collect()}
    assert masked[0] == "on 2020 please call <phone> soon"
    assert [masked[n] for n in range(40, 52)] == ["please call <identifier> today"] * 6 + ["write to <identifier> today"] * 6
    assert [masked[n] for n in range(52, 58)] == texts[52:58]
    assert masked[58] == "please call (<identifier> today" and masked[59] == texts[59]


def test_rows_without_or_with_equal_ids_are_masked_once(spark):
    # Made-up addresses.
    rows = [(None, "mail a@b.example.org"), (None, "b"), (7, "at 10.0.0.1"), (7, "at 10.0.0.1"), (7, "é c@d.example.org")]
    masked = private_data.mask_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, masked.collect())) == {(None, "mail <email>"): 1, (None, "b"): 1, (7, "at <ip>"): 2, (7, "é <email>"): 1}


def _plain_spans(text: str) -> list[tuple[int, str, int]]:
    """Base spans by a plain search with the patterns as they are defined."""
    def digits(x: str) -> str:
        return re.sub("[^0-9]", "", x)

    def luhn(x: str) -> bool:
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(x))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) <= 255 for n in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    found = [(m.start(), n, m.end()) for n, (_, p, stands) in enumerate(kinds) for m in re.finditer(p, text) if stands(m[0])]
    return sorted(found)


def test_base_spans_match_a_plain_search(spark):
    # Made-up addresses and numbers, strung together at random.
    rng = random.Random(11)
    bits = ["a.b@c.org", "x@y", "@", ".", "10.0.0.1", "300.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0199", "+", "-", " ", "é", "日本 ", "7", "0", "word ", "\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    found = private_data.find_private_data(documents(spark, texts)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == {n: _plain_spans(t) for n, t in enumerate(texts)}


def test_texts_with_very_many_matches_are_masked(spark):
    # Made-up addresses between numbers.
    text = " ".join(f"n{k} at 10.0.{k % 250}.1 é" for k in range(20_000))
    masked = private_data.mask_private_data(documents(spark, [text])).first()["text"]
    assert masked == re.sub(r"10\.0\.[0-9]+\.1", "<ip>", text)


def test_empty_tables(spark):
    docs = documents(spark).where("doc_id < 0")
    assert quality.keep_good(docs).isEmpty()
    assert lines.drop_repeated_lines(docs).isEmpty()
    assert near_duplicates.keep_one_of_each(docs).isEmpty()
    assert private_data.mask_private_data(docs).isEmpty()
    assert passages.cut_repeated_passages(docs).isEmpty()
    assert shards.assign_shards(shards.add_keys(docs)).isEmpty()
