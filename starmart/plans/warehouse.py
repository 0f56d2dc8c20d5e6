"""Storing the star schema: write, read back, check; full loads and refreshes.

A stored table is a Parquet folder partitioned on its spec's columns. The fact
has few, large partitions (file months): its writes use a ``rebalance`` hint on
the partition columns, so adaptive execution splits a hot month into
right-sized files instead of one task writing it whole. The dimensions have
many tiny partitions (cities, states, weeks): their writes hash-distribute the
partition values over all shuffle partitions, so each folder gets one file and
many folders are written in parallel rather than by one coalesced task. Reads
use the declared schema, so partition columns come back typed and an empty
table still has columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.quality import EmptyTableError, check_non_empty, require_passed
from starmart.functions import columns as C
from starmart.operators.profile import missing_by_group
from starmart.plans import tables as T
from starmart.sources.feeds import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    TEMPERATURES,
    join_path,
    table_schema,
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its folder under the output root, layout and schema."""

    name: str
    folder: str
    partitions: tuple[str, ...]
    schema: StructType
    many_small_partitions: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())


IMMIGRATION = TableSpec("immigration", "immigration", T.FACT_PARTITIONS, T.FACT_SCHEMA, False)
DEMOGRAPHICS_TABLE = TableSpec("demographics", "demographics", T.DEMOGRAPHICS_PARTITIONS, T.DEMOGRAPHICS_TABLE_SCHEMA)
AIRPORT_TABLE = TableSpec("airport", "airport", T.AIRPORT_PARTITIONS, T.AIRPORT_SCHEMA)
WEATHER_TABLE = TableSpec("weather", "weather", T.WEATHER_PARTITIONS, T.WEATHER_SCHEMA)
TIME_TABLE = TableSpec("time", "time", T.CALENDAR_PARTITIONS, T.CALENDAR_SCHEMA)


def table_path(root: str, spec: TableSpec) -> str:
    return join_path(root, spec.folder)


def write_partitioned(
    df: DataFrame,
    path: str,
    partitions: tuple[str, ...] | list[str],
    replace: str = "all",
    many_small_partitions: bool = False,
) -> None:
    """Write Parquet partitioned on ``partitions``.

    ``replace="all"`` replaces the whole table (static overwrite);
    ``replace="partitions"`` replaces only the partitions present in ``df`` and
    keeps every other one (dynamic overwrite, set per write, not per session).
    """
    mode = {"all": "static", "partitions": "dynamic"}[replace]
    if many_small_partitions:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartition(n, *partitions)
    else:
        laid_out = df.hint("rebalance", *partitions)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored table with its declared types and column order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


@dataclass
class LoadResult:
    """The stored table as read back, and its row-count check."""

    table: DataFrame
    check: DataFrame


def require_rows(source: DataFrame, name: str) -> None:
    """Raise if a table would come out empty, before anything stored is touched."""
    if source.isEmpty():
        raise EmptyTableError(f"no rows to store in {name}; the stored table is left as it is")


def store_and_check(
    spark: SparkSession, df: DataFrame, root: str, spec: TableSpec, source: DataFrame | None = None
) -> LoadResult:
    """Replace a table, read it back, and raise if the stored table is empty.

    An empty result raises before the write and leaves the stored table as it is. ``source``
    has rows exactly if ``df`` has, and is cheaper to test (no shuffle).
    """
    require_rows(df if source is None else source, spec.name)
    path = table_path(root, spec)
    write_partitioned(df.select(*spec.columns), path, spec.partitions, "all", spec.many_small_partitions)
    stored = read_table(spark, path, spec)
    check = require_passed(check_non_empty(stored, spec.name))
    return LoadResult(stored, check)


def with_record_id(raw: DataFrame) -> DataFrame:
    """Raw arrivals that the cleaning keeps: those with a readable record id."""
    return raw.where(C.to_int("cicid").isNotNull())


# ----------------------------------------------------------------------------
# One job per table
# ----------------------------------------------------------------------------


def load_arrivals(spark: SparkSession, raw: DataFrame, root: str, dedupe: bool = True) -> LoadResult:
    """Raw arrivals to the stored fact, partitioned by arrival year and month."""
    source = with_record_id(raw) if dedupe else raw
    return store_and_check(spark, T.build_arrivals(raw, dedupe=dedupe), root, IMMIGRATION, source)


def load_demographics(spark: SparkSession, raw: DataFrame, root: str) -> LoadResult:
    """City demographics to the stored dimension, partitioned by state code and city."""
    return store_and_check(spark, T.build_demographics(raw), root, DEMOGRAPHICS_TABLE)


def load_airports(spark: SparkSession, raw: DataFrame, root: str) -> LoadResult:
    """Airport codes to the stored US airport dimension, partitioned by state and city."""
    return store_and_check(spark, T.build_airports(raw), root, AIRPORT_TABLE)


def load_weather(spark: SparkSession, raw: DataFrame, root: str, year: int = T.DEFAULT_WEATHER_YEAR) -> LoadResult:
    """One year of US temperatures to the stored dimension, partitioned by month and state."""
    return store_and_check(spark, T.build_weather(raw, year), root, WEATHER_TABLE)


def load_calendar(spark: SparkSession, dates: DataFrame, root: str, from_raw: bool = True) -> LoadResult:
    """Calendar from raw arrivals (``from_raw``) or from a stored fact's dates."""
    cal = T.calendar_from_raw(dates) if from_raw else T.build_calendar(dates)
    return store_and_check(spark, cal, root, TIME_TABLE)


def load_warehouse(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> DataFrame:
    """All five tables under one root; the calendar comes from the stored fact.

    The fact and the three dimension loads are independent, so they are
    submitted together from driver threads and share the cluster instead of
    queueing behind each other; the calendar follows once the fact is stored.
    Each load replaces its whole table, so a rerun after a stop gives the same
    tables. Returns one (table_name, row_count, passed) row per stored table.
    """
    loads = {
        "fact": lambda: load_arrivals(spark, feeds[ARRIVALS], root),
        "demographics": lambda: load_demographics(spark, feeds[DEMOGRAPHICS], root),
        "airport": lambda: load_airports(spark, feeds[AIRPORTS], root),
        "weather": lambda: load_weather(spark, feeds[TEMPERATURES], root),
    }
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(job) for name, job in loads.items()}
        done = {name: f.result() for name, f in futures.items()}
    time = load_calendar(spark, done["fact"].table.select("arrival_date"), root, from_raw=False)
    report = done["fact"].check
    for part in (done["demographics"].check, done["airport"].check, done["weather"].check, time.check):
        report = report.unionByName(part)
    return report


# ----------------------------------------------------------------------------
# Monthly refresh, read-back of one month, staging
# ----------------------------------------------------------------------------


def file_months(raw: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) file months present, ascending; one row per month reaches the driver."""
    rows = (
        raw.select(F.col("i94yr").try_cast("int").alias("y"), F.col("i94mon").try_cast("int").alias("m"))
        .where(F.col("y").isNotNull() & F.col("m").isNotNull())
        .distinct()
        .orderBy("y", "m")
        .collect()
    )
    return [(r["y"], r["m"]) for r in rows]


def stage_by_file_month(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The raw arrivals written once, partitioned by file month, and read back.

    Jobs that process one file month at a time then read only that month's
    folder (partition pruning) instead of scanning the whole feed per month.
    The copy lives in a new folder under the session's checkpoint folder.
    """
    from starmart.session import scratch_dir

    path = scratch_dir(spark, "arrivals-by-file-month")
    raw.hint("rebalance", "i94yr", "i94mon").write.partitionBy("i94yr", "i94mon").parquet(path)
    return spark.read.schema(raw.schema).parquet(path).select(*raw.columns)


def month_rows(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Raw rows of one file month (pushed down to the scan as two equalities)."""
    return raw.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))


def refresh_month(spark: SparkSession, raw: DataFrame, root: str, year: int, month: int) -> DataFrame:
    """Load or reload one file month, replacing only its partition.

    The month is cleaned alone (NULL ids dropped, one row per id within the
    month). Other months' partitions are untouched. A month without records
    raises before the write, so its stored rows stay. The check counts the
    refreshed partition only (the filter prunes every other one).
    """
    rows = month_rows(raw, year, month)
    require_rows(with_record_id(rows), f"{IMMIGRATION.name} for {year}-{month:02d}")
    fact = T.build_arrivals(rows)
    path = table_path(root, IMMIGRATION)
    write_partitioned(fact.select(*IMMIGRATION.columns), path, IMMIGRATION.partitions, replace="partitions")
    return require_passed(check_non_empty(read_fact_month(spark, root, year, month), IMMIGRATION.name))


def refresh_all_months(spark: SparkSession, raw: DataFrame, root: str) -> LoadResult:
    """Refresh every file month in ascending order, then the latest once more.

    Afterwards the calendar is rebuilt from the whole stored fact.
    """
    months = file_months(raw)
    if not months:
        raise EmptyTableError("no file month in the arrivals feed")
    by_month = stage_by_file_month(spark, raw)
    for y, m in [*months, months[-1]]:
        refresh_month(spark, by_month, root, y, m)
    stored = read_table(spark, table_path(root, IMMIGRATION), IMMIGRATION)
    rebuild_calendar(spark, root)
    check = require_passed(check_non_empty(stored, IMMIGRATION.name))
    return LoadResult(stored, check)


def rebuild_calendar(spark: SparkSession, root: str) -> LoadResult:
    """The calendar of all arrival dates in the stored fact."""
    stored = read_table(spark, table_path(root, IMMIGRATION), IMMIGRATION)
    return load_calendar(spark, stored.select("arrival_date"), root, from_raw=False)


def read_fact_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """One month of the stored fact; the filter prunes every other partition."""
    stored = read_table(spark, table_path(root, IMMIGRATION), IMMIGRATION)
    return stored.where((F.col("arrival_year") == year) & (F.col("arrival_month") == month))


def stage_parquet(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write a feed unchanged as unpartitioned Parquet and read it back.

    The write uses error-if-exists mode, so an existing target fails the job
    before anything is written.
    """
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


# ----------------------------------------------------------------------------
# Missing values by file month
# ----------------------------------------------------------------------------

MISSING_SCHEMA = table_schema(
    "arrival_year int, arrival_month int, column_name string, missing_count bigint, row_count bigint, missing_pct double"
)


def store_missing_counts(spark: SparkSession, raw: DataFrame, path: str, month: tuple[int, int] | None = None) -> DataFrame:
    """Count missing values of raw arrivals by file month and column; the stored counts.

    With ``month``, only that month's rows are read and only its counts replaced. The counts
    of all months add up to those of the whole feed.
    """
    rows = raw if month is None else month_rows(raw, *month)
    groups = [C.to_int("i94yr").alias("arrival_year"), C.to_int("i94mon").alias("arrival_month")]
    write_partitioned(missing_by_group(rows, groups), path, T.FACT_PARTITIONS, "all" if month is None else "partitions")
    return spark.read.schema(MISSING_SCHEMA).parquet(path).select(*MISSING_SCHEMA.fieldNames())
