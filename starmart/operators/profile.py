"""Distributed profiling: row counts, missing values, schema listings, previews.

Everything is computed with Spark aggregates; only results bounded by the
number of columns reach the driver (the schema listing).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.columns import is_missing, percent
from starmart.operators.clean import q


def row_count(df: DataFrame) -> int:
    return df.count()


def null_key_count(df: DataFrame, col: str) -> int:
    return df.agg(F.count_if(q(col).isNull())).first()[0]


def missing_counts(df: DataFrame) -> DataFrame:
    """One wide row: per column, the rows where it is NULL (or NaN if floating)."""
    return df.agg(
        *[F.count_if(is_missing(q(f.name), f.dataType)).alias(f.name) for f in df.schema.fields]
    )


def missing_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: missing_count, row_count and missing_pct, in one pass.

    The row total is computed in the same aggregate as the column counts, then
    the single wide row is unpivoted, so the table is scanned once.
    """
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(q(f.name), f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
            for i, f in enumerate(fields)
        ]
    )
    long = wide.select(F.col("__rows").alias("row_count"), F.inline(pairs))
    cols = [
        F.col("column_name"),
        F.col("missing_count"),
        F.col("row_count"),
        percent(F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
    ]
    if table_name is not None:
        cols.insert(0, F.lit(table_name).alias("table_name"))
    return long.select(*cols)


def missing_by_group(df: DataFrame, groups: Sequence[Column]) -> DataFrame:
    """``missing_profile`` for each group of rows; the rows of all groups add up to it."""
    fields = df.schema.fields
    counts = [F.count_if(is_missing(q(f.name), f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)]
    wide = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__rows"), *counts)
    names = wide.columns[: len(groups)]
    pairs = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
            for i, f in enumerate(fields)
        ]
    )
    long = wide.select(*names, F.col("__rows").alias("row_count"), F.inline(pairs))
    share = percent(F.col("missing_count"), F.col("row_count")).alias("missing_pct")
    return long.select(*names, "column_name", "missing_count", "row_count", share)


def missing_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``missing_profile`` of several named tables, stacked."""
    out = None
    for name, df in tables.items():
        part = missing_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def missing_report(profile: DataFrame) -> DataFrame:
    """Only the columns with something missing."""
    return profile.where(F.col("missing_count") > 0)


def sparse_columns(profile: DataFrame, max_missing_pct: float = 80.0) -> DataFrame:
    """Columns whose missing share is strictly above the threshold."""
    return profile.where(F.col("missing_pct") > F.lit(float(max_missing_pct)))


def drop_sparse_columns(df: DataFrame, max_missing_pct: float = 80.0) -> DataFrame:
    """Drop the columns that ``sparse_columns`` lists (one aggregate, then a projection)."""
    rows = sparse_columns(missing_profile(df), max_missing_pct).select("column_name").collect()
    return df.drop(*[r[0] for r in rows])


_SCHEMA_LISTING = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def describe_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column position, name, type and nullability of each table, as read."""
    rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), bool(f.nullable)))
    return spark.createDataFrame(rows, _SCHEMA_LISTING)


def table_row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, each computed by Spark."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(df: DataFrame, n: int = 3, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows; with ``order`` the same ones every time."""
    return (df.orderBy(*order) if order else df).limit(n)


def latest_rows(df: DataFrame, col: str, k: int = 3, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the newest ``col``; NULLs last, ties broken by ``tiebreak``."""
    return df.orderBy(F.desc_nulls_last(col), *[F.asc_nulls_last(t) for t in tiebreak]).limit(k)


def value_coverage(df: DataFrame, col: str, n: int = 12) -> DataFrame:
    """Up to ``n`` distinct values of a column in ascending order."""
    return df.select(q(col)).distinct().orderBy(F.asc_nulls_last(col)).limit(n)


__all__ = [
    "row_count",
    "null_key_count",
    "missing_counts",
    "missing_profile",
    "missing_profiles",
    "missing_report",
    "sparse_columns",
    "drop_sparse_columns",
    "describe_schema",
    "table_row_counts",
    "preview_rows",
    "latest_rows",
    "value_coverage",
]
