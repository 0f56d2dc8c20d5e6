"""Generic cleaning operators: projections, filters, casts and de-duplication.

All are ``DataFrame -> DataFrame`` functions that take column names as
arguments, so they work on any table and compose into one logical plan that
Catalyst collapses into a single projection over the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starmart.functions.columns import to_int


def q(name: str) -> Column:
    """A column by its exact name, even with spaces, dots or hyphens."""
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one ``select`` so swaps and chains apply simultaneously.

    Names absent from ``df`` are ignored; unmapped columns keep their names.
    """
    return df.select(*[q(c).alias(mapping.get(c, c)) for c in df.columns])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, or replace existing ones in place."""
    return df.withColumns(dict(exprs))


def cast_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast float columns to 32-bit integers, truncating toward zero; NaN gives NULL."""
    wanted = set(cols)
    return df.select(*[to_int(q(c)).alias(c) if c in wanted else q(c) for c in df.columns])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly; NULL never matches."""
    return df.where(q(col) == F.lit(value))


def filter_is_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(q(col).isNull())


def missing_any(df: DataFrame, subset: Sequence[str]) -> Column:
    """Whether any listed column is NULL, or NaN in a float column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in subset:
        cond = q(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond | F.isnan(q(c))
        conds.append(cond)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _missing_all(df: DataFrame, subset: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in subset:
        cond = q(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond | F.isnan(q(c))
        conds.append(cond)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_null_any(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop a row if any listed column is NULL, or NaN in a float column."""
    return df.where(~missing_any(df, subset))


def drop_null_all(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop a row if every listed column is NULL, or NaN in a float column."""
    return df.where(~_missing_all(df, subset))


def filter_date_range(df: DataFrame, date_col: Column | str, start: str, end: str) -> DataFrame:
    """Keep rows with ``start <= date < end`` (ISO dates); a range pushes down, ``year()`` does not."""
    c = q(date_col) if isinstance(date_col, str) else date_col
    return df.where((c >= F.lit(start).cast("date")) & (c < F.lit(end).cast("date")))


def filter_year(df: DataFrame, date_col: Column | str, year: int) -> DataFrame:
    """Keep one calendar year as a half-open date range."""
    return filter_date_range(df, date_col, f"{year:04d}-01-01", f"{year + 1:04d}-01-01")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of a projection; NULL counts as one value."""
    return select_columns(df, cols).distinct()


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key; NULL keys group together.

    The survivor is the row with the greatest ``order`` tuple, then the greatest
    remaining columns (NULL lowest, NaN highest), so the choice does not depend
    on partitioning. It is written as ``row_number() = 1`` over the key: Spark
    plans this as a partial top-1 per key inside each map task, before the
    shuffle, and a final top-1 after it, so a key holding a third of all rows
    reaches the shuffle as at most one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    ranking = [o.desc_nulls_last() for o in (order or [])] + [q(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*ranking)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows collapse to one; NULL equals NULL and NaN equals NaN."""
    return df.distinct()
