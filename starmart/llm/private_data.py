"""Personal data: fixed patterns, and identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. They and long
hexadecimal secrets are the seeds of a bootstrap: the two words before a seed are a lexical
pattern, and tokens with digits that follow the same words, such as AB-1234 or a phone number
without its country, are instances of it. In each round a pattern scores the share of its distinct instances that are known, an instance the
best of its patterns; patterns that score high enough reveal identifiers of unseen form.

Everything is built-in functions. Texts are read once; the graph holds patterns and values,
each pair once, so frequent words are summed up before they move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Each matches what its plain form would, but scans a run of characters once: a match begins
#: where a run begins or where the last match ended, and no run is tried again from inside.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "identifier"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Tokens with a digit: short groups of digits, as in (415) 555-0199, or letters and digits with
#: single separators inside. None begins inside another, so a long run is tried once.
GROUP = "[0-9]{2,4}+(?![A-Za-z0-9])"
TOKEN = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/-])(?:"
    rf"{GROUP}(?:(?:\)\x20?|[\x20-]){GROUP}){{1,5}}+(?![._/-][A-Za-z0-9])"
    r"|(?=(?:[A-Za-z]++[._/-]?)*+[0-9])[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++)*+)"
)
MIN_LENGTH = 4
SECRET = "(?<![A-Za-z0-9])[0-9a-fA-F]{32,}+(?![A-Za-z0-9])"
BEFORE = r"([^\s\"']+)\s+([^\s\"']+)\s*[\"'(<]*$"

ROUNDS = 3
MIN_SCORE = 0.7
MIN_INSTANCES = 5

SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slices(items: Column) -> Column:
    """An array in slices of about the square root of its size.

    Spark copies an array to append to it. Built slice by slice, a list of 100,000 matches
    copies a few hundred entries at each step, not all before it.
    """

    def cut(x: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(x))).cast("int")
        places = F.when(F.size(x) > 0, F.sequence(F.lit(1), F.size(x), F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.slice(x, at, size))

    return _once(items, cut)


def spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, value, before), in code points, end exclusive.

    ``before`` holds up to 60 characters before the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))

    def add(before: Column, done: Column, x: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1)), F.try_element_at(F.try_element_at(before, F.lit(-1)), F.lit(-1)))
        start = F.coalesce(last["end"], F.lit(0)) + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.right(F.concat_ws("", last["before"], last["value"], x["gap"]), F.lit(60))
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.array_append(done, span)

    none = F.array().cast(SPAN)

    def add_slice(done: Column, some: Column) -> Column:
        return F.array_append(done, F.aggregate(some, none, lambda own, x: add(done, own, x)))

    every = F.aggregate(_slices(parts), F.array().cast(f"array<{SPAN}>"), add_slice, F.flatten)
    return F.when(text.rlike(pattern), every).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _standing(found: Column, kind: str) -> Column:
    """The matches of a kind that stand; one that does not is dropped."""
    if kind == "ip":
        return F.filter(found, lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.filter(found, lambda s: F.length(_digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"])))
    if kind == "phone":
        return F.filter(found, lambda s: F.length(_digits(s["value"])).between(9, 15))
    return found


def _marked(found: Column, kind: str) -> Column:
    """Spans that sort by start, then by kind."""
    order = F.lit(KINDS.index(kind))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), order.alias("kind"), s["end"].alias("end")))


def scan(docs: DataFrame, carried: list[str]) -> DataFrame:
    """One row (doc, base, tokens) per document: spans by pattern, and these and tokens with their context.

    ``doc`` holds the carried columns.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.struct(*carried).alias("doc"), *(_standing(spans(text, p), kind).alias(kind) for kind, p in PATTERNS.items()), spans(text, TOKEN).alias("tokens"))
    base = F.array_sort(F.concat(*(_marked(F.col(kind), kind) for kind in PATTERNS)))
    found = found.withColumn("base", base)

    def instance(s: Column, seed: bool) -> Column:
        words = [F.regexp_extract(s["before"], BEFORE, n) for n in (1, 2)]
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
            F.lower(F.concat_ws(" ", *words)).alias("pattern"),
            F.lit(seed).alias("seed"),
        )

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def extent(some: Column) -> Column:
        end = F.array_max(F.transform(some, lambda b: b["end"]))
        return F.struct(F.get(some, F.lit(0))["start"].alias("start"), end.alias("end"), some.alias("spans"))

    def stand_alone(known: Column) -> Column:
        """Tokens outside all known spans; only slices of these that reach a token are searched."""
        inside = lambda s: F.exists(known, lambda k: overlap(k, s) & F.exists(k["spans"], lambda b: overlap(b, s)))
        return F.filter("tokens", lambda s: (F.length(s["value"]) >= MIN_LENGTH) & ~inside(s))

    seeds = F.transform(F.concat(*PATTERNS), lambda s: instance(s, True))
    others = F.transform(_once(F.transform(_slices(F.col("base")), extent), stand_alone), lambda s: instance(s, False))
    return found.select("doc", "base", F.concat(seeds, others).alias("tokens"))


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Patterns (pattern, score) that reveal identifiers, from rows (pattern, value, seed)."""
    seed = F.col("seed") | F.col("value").rlike(SECRET)
    graph = stored(
        tokens.where("pattern <> ' '").groupBy("pattern", "value").agg(F.max(seed.cast("double")).alias("known")), "patterns"
    )
    for turn in range(ROUNDS):
        patterns = graph.groupBy("pattern").agg(
            (F.sum("known") / (F.count(F.lit(1)) + 1)).alias("score"), F.count(F.lit(1)).alias("instances")
        )
        patterns = patterns.where((F.col("score") >= MIN_SCORE) & (F.col("instances") >= MIN_INSTANCES))
        if turn == ROUNDS - 1:
            return patterns.select("pattern", "score")
        learnt = graph.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("score"))
        graph = stored(
            graph.join(learnt, "value", "left").select("pattern", "value", F.greatest("known", F.coalesce("score", F.lit(0.0))).alias("known")),
            "patterns",
        )


def _find(docs: DataFrame, carried: list[str]) -> DataFrame:
    """One row (doc, base, found) per document.

    Rows are told apart by a number they get when they are stored, not by their ids: these
    may be NULL or repeated.
    """
    scanned = stored(scan(docs, carried).withColumn("row", F.monotonically_increasing_id()), "private-data")
    tokens = scanned.select("row", F.inline("tokens"))
    more = (
        tokens.where("not seed")
        .join(trusted_patterns(tokens), "pattern", "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("identifier")).alias("kind"), "end")).alias("more"))
    )
    every = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start: int, kind: int, end: int>>"))))
    return scanned.drop("tokens").join(more, "row", "left").select("doc", "base", every.alias("found"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row (doc_id, base, found) per document, spans as (start, kind, end) in order.

    ``kind`` is a place in ``KINDS``. ``base`` has the spans by pattern and ``found`` these
    and the identifiers found by context. A NULL text has none.
    """
    return _find(docs, ["doc_id"]).select("doc.doc_id", "base", "found")


def as_text(found: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(found: str, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in their texts replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced as one, named by the first. A NULL text stays NULL.
    """
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    text = F.col("doc")["text"]

    def state(at: Column, parts: Column) -> Column:
        return F.struct(at.alias("at"), parts.alias("parts"))

    def add_slice(done: Column, some: Column) -> Column:
        """Mask the text from where the last slice ended to the last end in this one."""
        end = F.array_max(F.transform(some, lambda s: s["end"]))

        def mask(near: Column) -> Column:
            def add(own: Column, s: Column) -> Column:
                gap = F.substring(near, own["at"] - done["at"] + 1, s["start"] - own["at"])
                parts = F.concat(own["parts"], F.array(gap, F.get(names, s["kind"])))
                return state(F.greatest(own["at"], s["end"]), F.when(s["start"] >= own["at"], parts).otherwise(own["parts"]))

            return F.aggregate(some, state(done["at"], none), add)

        masked = _once(F.substring(text, done["at"] + 1, end - done["at"]), mask)
        return _once(masked, lambda x: state(x["at"], F.array_append(done["parts"], F.array_join(x["parts"], ""))))

    none = F.array().cast("array<string>")
    masked = F.aggregate(
        _slices(F.col("found")),
        state(F.lit(0), none),
        add_slice,
        lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))),
    )
    new = F.when(F.size("found") > 0, masked).otherwise(text)
    return _find(docs, docs.columns).select(*(new.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
