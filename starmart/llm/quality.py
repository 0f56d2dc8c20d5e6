"""Quality rules with host-level verdicts.

Each document gets counts that simple rules judge. Rule failures are then summed by
host, each host's failure rate is shrunk towards the rate of all hosts with an
empirical beta prior, and the verdict on the host goes back to its documents: where a
host fails clearly more often than others, every document of it that breaks any rule is dropped; on other
hosts only the base rules drop. Documents that break no rule stay on every host.

All of it is built-in column functions; the text is measured within its row, so one
huge document or one host with a third of all rows moves no more data than others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.operators.joins import broadcast_if_small

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules."""

    min_words: int = 50
    #: Largest percentage of words inside three-word sequences found twice or more.
    repeat_percent: int = 50
    #: Rules that count only on distrusted hosts.
    symbols_per_word: float = 0.1
    dup_line_share: float = 0.5
    word_length: tuple[float, float] = (2.0, 12.0)
    #: A host is distrusted from this multiple of the share of failing documents on all hosts.
    host_failures: float = 1.25


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts
    lines that hold a word and equal an earlier line. ``n_repeat_words`` counts words in
    three-word sequences that occur twice or more in the text. A NULL text counts as
    empty. Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    df = docs.withColumns({"_words": words, "_lines": lines})
    df = df.withColumns(
        {
            "_solid": F.array_join("_words", ""),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    df = df.withColumns(
        {
            "word_chars": F.length("_solid").cast("long"),
            "n_symbols": (F.length("_solid") - F.length(F.regexp_replace("_solid", SYMBOLS, ""))).cast("long"),
            "_windows": F.transform(
                F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
                lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
            ),
        }
    )
    # Sorted by hash, repeated windows are neighbours; only texts that repeat any are sorted.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def equals(x: Column, k: Column) -> Column:
        return F.coalesce(x["h"] == F.get("_sorted", k)["h"], F.lit(False))

    repeated = F.filter("_sorted", lambda x, k: equals(x, k - 1) | equals(x, k + 1))
    df = df.withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("_starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - p, F.lit(3))))
    df = df.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    )
    return df.drop("_words", "_lines", "_solid", "_hashes", "_windows", "_sorted", "_starts")


def host_verdicts(judged: DataFrame, host: str, limit: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``distrusted``.

    The prior is the beta distribution whose mean and variance match the hosts' rates
    (weighted by documents, less the variance that chance alone gives). A host is distrusted
    when its shrunk rate is at least ``limit`` times the rate of all hosts together.
    """
    hosts = judged.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("breaks_rule").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        F.sum("documents").alias("n"),
        F.count(F.lit(1)).alias("hosts"),
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        (F.sum(rate * F.col("failures")) / F.sum("documents")).alias("square"),
    ).select(
        "mean",
        F.greatest(
            F.col("square") - F.col("mean") ** 2 - F.col("mean") * (1 - F.col("mean")) * F.col("hosts") / F.col("n"),
            F.lit(1e-6),
        ).alias("variance"),
    )
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(1.0))
    shrunk = (F.col("failures") + weight * F.col("mean")) / (F.col("documents") + weight)
    # The prior is one row.
    return (
        hosts.join(F.broadcast(prior))
        .withColumn("host_failure_rate", shrunk)
        .select("_host", "host_failure_rate", (F.col("host_failure_rate") >= limit * F.col("mean")).alias("distrusted"))
    )


def judge(measured: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Add ``base_failed``, ``breaks_rule``, ``host_failure_rate`` and ``kept`` to measured documents.

    The measured rows are stored once, as both the hosts' sums and the result read them.
    Documents without a host are judged as one host of their own.
    """
    n = F.col("n_words")
    base = (n < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * n)
    soft = (
        (F.col("n_symbols") > limits.symbols_per_word * n)
        | (F.col("n_dup_lines") > limits.dup_line_share * F.col("n_lines"))
        | ~(F.col("word_chars") / F.greatest(n, F.lit(1))).between(*limits.word_length)
    )
    rows = stored(measured.withColumns({"base_failed": base, "breaks_rule": base | soft}), "quality")
    hosts = broadcast_if_small(host_verdicts(rows, host, limits.host_failures))
    return (
        rows.join(hosts, rows[host].eqNullSafe(hosts["_host"]), "left")
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("distrusted") & F.col("breaks_rule")))
        .drop("_host", "distrusted")
    )


def keep_good(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The documents that the rules keep, with the columns they came with, whatever their names."""
    others = [c for c in docs.columns if c != "text"]
    carried = docs.select("text", F.col(host).alias("host"), F.struct(*others).alias("doc"))
    kept = judge(measure(carried), "host", limits).where("kept")
    return kept.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
