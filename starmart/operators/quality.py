"""Data-quality checks and audits, returned as DataFrames.

Each check is a Spark aggregate; a report is a small DataFrame with one row
per table or step, so it can be stored, joined or asserted on like any data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.clean import q


class EmptyTableError(RuntimeError):
    """A stored table that must have rows has none."""


def check_non_empty(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count, passed) where passed means at least one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count"),
        (F.col("row_count") > 0).alias("passed"),
    )


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``check_non_empty`` over named tables, stacked."""
    out = None
    for name, df in tables.items():
        part = check_non_empty(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def require_passed(report: DataFrame) -> DataFrame:
    """Materialise a check report and raise if any table failed.

    The report has one row per table, so collecting it is bounded.
    """
    rows = report.collect()
    failed = [r["table_name"] for r in rows if not r["passed"]]
    if failed:
        raise EmptyTableError(f"stored tables without rows: {', '.join(failed)}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def step_audit(
    table_name: str,
    df: DataFrame,
    filters: Sequence[tuple[str, Column]],
    dedupe: tuple[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Rows entering and leaving each cleaning step: (table_name, step_no, step, rows_before, rows_after).

    ``filters`` name the conditions that a row must meet, in turn; ``dedupe`` names a last step
    that keeps one row per key. All steps are counted in one scan: each row is tagged with the
    number of filters it passes, and rows are counted by that tag, and by the key for those that
    pass all. Repeated keys collapse before the shuffle.
    """
    passed = F.lit(len(filters))
    for i, (_, condition) in reversed(list(enumerate(filters))):
        passed = F.when(condition, passed).otherwise(i)
    last, keys = F.col("_passed") == len(filters), dedupe[1] if dedupe else []
    rows = df.select(passed.alias("_passed"), *(q(k).alias(f"_k{i}") for i, k in enumerate(keys)))
    groups = rows.groupBy("_passed", *(F.when(last, F.col(f"_k{i}")) for i in range(len(keys)))).agg(
        F.count(F.lit(1)).alias("_n")
    )
    left = [F.sum(F.when(F.col("_passed") >= i, F.col("_n"))) for i in range(len(filters) + 1)]
    names = [name for name, _ in filters]
    if dedupe:
        left.append(F.count_if(last))
        names.append(dedupe[0])
    counts = groups.agg(F.array(*(F.coalesce(n, F.lit(0)).cast("long") for n in left)).alias("_left"))
    n = F.col("_left")
    steps = [
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"), n[i].alias("rows_before"), n[i + 1].alias("rows_after"))
        for i, name in enumerate(names)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*steps)))


def _any_null(keys: Sequence[str]) -> Column:
    out = q(keys[0]).isNull()
    for k in keys[1:]:
        out = out | q(k).isNull()
    return out


def key_audit(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whether a natural key is present and unique.

    Groups by the key once (partial aggregation collapses repeats map-side),
    then totals groups and rows; NULL-key rows are counted separately.
    """
    keyed = df.select(*[q(k).alias(f"_k{i}") for i, k in enumerate(keys)]).withColumn(
        "_null", _any_null([f"_k{i}" for i in range(len(keys))])
    )
    groups = keyed.groupBy(*[f"_k{i}" for i in range(len(keys))], "_null").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        "rows",
        "null_key_rows",
        "distinct_keys",
        (F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys")).alias("surplus_rows"),
        ((F.col("null_key_rows") == 0) & (F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys") == 0)).alias(
            "unique"
        ),
    )
