"""The five star-schema tables: how each is built from its raw feed.

Each builder is one logical plan: filters first (so they reach the Parquet
scan), then a single projection with every rename, cast and decode, and
de-duplication as an aggregation so a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import StructType

from starmart.functions import columns as C
from starmart.operators.clean import dedup_by_key, drop_null_any, filter_equals, q
from starmart.sources.feeds import table_schema

# ----------------------------------------------------------------------------
# Arrivals fact
# ----------------------------------------------------------------------------

# Raw arrivals columns that the fact does not keep.
ARRIVALS_DROPPED = ("occup", "entdepu", "insnum")

FACT_SCHEMA: StructType = table_schema(
    "record_id int, arrival_year int, arrival_month int, country_birth_code int,"
    "country_residence_code int, admission_port string, arrival_date date,"
    "transportation_mode double, state_code string, departure_date date, age double,"
    "visa_code double, count double, date_file_added string, visa_post string,"
    "arrival_flag string, departure_flag string, match_flag string, birth_year int,"
    "allowed_stay_until string, gender string, airline string, admission_number double,"
    "flight_number string, visa_type string"
)

FACT_COLUMNS = (
    "record_id",
    "arrival_year",
    "arrival_month",
    "country_birth_code",
    "country_residence_code",
    "admission_port",
    "arrival_date",
    "transportation_mode",
    "state_code",
    "departure_date",
    "age",
    "visa_code",
    "count",
    "date_file_added",
    "visa_post",
    "arrival_flag",
    "departure_flag",
    "match_flag",
    "birth_year",
    "allowed_stay_until",
    "gender",
    "airline",
    "admission_number",
    "flight_number",
    "visa_type",
)
FACT_PARTITIONS = ("arrival_year", "arrival_month")
# A record's version: later file month first, then the later date-added text.
VERSION_ORDER = ("arrival_year", "arrival_month", "date_file_added")


def arrival_columns(zero_is_missing: bool = True) -> list[Column]:
    """The fact's 25 columns as expressions over the raw arrivals feed."""
    return [
        C.to_int("cicid").alias("record_id"),
        C.to_int("i94yr").alias("arrival_year"),
        C.to_int("i94mon").alias("arrival_month"),
        C.to_int("i94cit").alias("country_birth_code"),
        C.to_int("i94res").alias("country_residence_code"),
        F.col("i94port").alias("admission_port"),
        C.sas_days_to_date("arrdate", zero_is_missing).alias("arrival_date"),
        F.col("i94mode").alias("transportation_mode"),
        F.col("i94addr").alias("state_code"),
        C.sas_days_to_date("depdate", zero_is_missing).alias("departure_date"),
        F.col("i94bir").alias("age"),
        F.col("i94visa").alias("visa_code"),
        F.col("count").alias("count"),
        F.col("dtadfile").alias("date_file_added"),
        F.col("visapost").alias("visa_post"),
        F.col("entdepa").alias("arrival_flag"),
        F.col("entdepd").alias("departure_flag"),
        F.col("matflag").alias("match_flag"),
        C.to_int("biryear").alias("birth_year"),
        F.col("dtaddto").alias("allowed_stay_until"),
        F.col("gender").alias("gender"),
        F.col("airline").alias("airline"),
        F.col("admnum").alias("admission_number"),
        F.col("fltno").alias("flight_number"),
        F.col("visatype").alias("visa_type"),
    ]


def arrival_rows(raw: DataFrame, keep_source_key: bool = False) -> DataFrame:
    """Every raw row as a fact row: drops, renames, integer casts, date decoding."""
    cols = arrival_columns()
    if keep_source_key:
        cols = [F.col("cicid").alias("_cicid"), *cols]
    return raw.select(*cols)


def newest_versions(fact_rows: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per key: the latest file month, then the greatest date-added text.

    NULL date-added counts as oldest; remaining ties go to the greatest row, so
    the survivor is the same on every run and under any partitioning.
    """
    return dedup_by_key(fact_rows, [key], order=[F.col(c) for c in VERSION_ORDER])


def build_arrivals(raw: DataFrame, dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw arrivals to the fact.

    With ``dedupe`` (the default) rows without an id are dropped and each id
    keeps its newest version. ``dedupe=False`` keeps one output row per raw row.

    ``columns`` limits the result to the fact columns a consumer needs. The
    version resolution then carries only those columns (plus the version
    keys) through its shuffle, and the scan reads only the raw columns behind
    them. Among versions that tie on file month and date-added text, the
    survivor is the greatest row over the kept columns.
    """
    cols = list(FACT_COLUMNS) if columns is None else list(columns)
    if not dedupe:
        return arrival_rows(raw).select(*cols)
    wanted = set(cols) | set(VERSION_ORDER)
    keep = [c for c in FACT_COLUMNS if c in wanted]
    exprs = dict(zip(FACT_COLUMNS, arrival_columns()))
    rows = raw.where(F.col("cicid").isNotNull()).select(
        F.col("cicid").alias("_cicid"), *[exprs[c] for c in keep]
    )
    return newest_versions(rows, key="_cicid").select(*cols)


# ----------------------------------------------------------------------------
# Calendar
# ----------------------------------------------------------------------------

CALENDAR_COLUMNS = (
    "arrival_date",
    "arrival_day",
    "arrival_week",
    "arrival_month",
    "arrival_year",
    "arrival_weekday",
    "id",
)
CALENDAR_PARTITIONS = ("arrival_year", "arrival_month", "arrival_week")
CALENDAR_SCHEMA = table_schema(
    "arrival_date date, arrival_day int, arrival_week int, arrival_month int,"
    "arrival_year int, arrival_weekday int, id bigint"
)


def build_calendar(dates: DataFrame, date_col: str = "arrival_date") -> DataFrame:
    """Distinct dates expanded to day, ISO week, month, year and weekday.

    A NULL date keeps one row with NULL parts. The id hashes the date, so it is
    stable across runs and needs no shuffle beyond the distinct.
    """
    d = F.col("arrival_date")
    return (
        dates.select(F.col(date_col).alias("arrival_date"))
        .distinct()
        .select(
            d,
            C.date_day(d).alias("arrival_day"),
            C.date_iso_week(d).alias("arrival_week"),
            C.date_month(d).alias("arrival_month"),
            C.date_year(d).alias("arrival_year"),
            C.date_weekday(d).alias("arrival_weekday"),
            C.stable_id(d).alias("id"),
        )
    )


def calendar_from_raw(raw: DataFrame) -> DataFrame:
    """Calendar from every raw arrival's date, NULL and repeated ids included."""
    return build_calendar(raw.select(C.sas_days_to_date("arrdate").alias("arrival_date")))


# ----------------------------------------------------------------------------
# Demographics
# ----------------------------------------------------------------------------

DEMOGRAPHICS_REQUIRED = (
    "male_population",
    "female_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
)
DEMOGRAPHICS_KEY = ("city", "state_name", "state_code", "race")
DEMOGRAPHICS_COLUMNS = (
    "city",
    "state",
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
    "avg_household_size",
    "state_code",
    "race",
    "count",
    "id",
)
DEMOGRAPHICS_PARTITIONS = ("state_code", "city")
DEMOGRAPHICS_TABLE_SCHEMA = table_schema(
    "city string, state string, median_age double, male_population int,"
    "female_population int, total_population int, number_of_veterans int,"
    "foreign_born int, avg_household_size double, state_code string, race string,"
    "count int, id bigint"
)


def demographics_complete(raw: DataFrame) -> DataFrame:
    """Rows with every required city figure present (NULL or NaN drops the row)."""
    return drop_null_any(raw, DEMOGRAPHICS_REQUIRED)


def dedupe_demographics(df: DataFrame) -> DataFrame:
    """One row per (city, state_name, state_code, race), compared exactly."""
    return dedup_by_key(df, DEMOGRAPHICS_KEY)


def build_demographics(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Complete rows, one per key, renamed, with a stable id of the key."""
    df = demographics_complete(raw)
    if dedupe:
        df = dedupe_demographics(df)
    return df.select(
        q("city"),
        q("state_name").alias("state"),
        q("median_age"),
        q("male_population"),
        q("female_population"),
        q("total_population"),
        q("number_of_veterans"),
        q("foreign_born"),
        q("average_household_size").alias("avg_household_size"),
        q("state_code"),
        q("race"),
        q("count"),
        (C.stable_id(*DEMOGRAPHICS_KEY) if dedupe else F.monotonically_increasing_id()).alias("id"),
    )


# ----------------------------------------------------------------------------
# Airports
# ----------------------------------------------------------------------------

AIRPORT_COLUMNS = (
    "id",
    "type",
    "name",
    "elevation_ft",
    "city",
    "airport_latitude",
    "airport_longitude",
    "state",
)
AIRPORT_PARTITIONS = ("state", "city")
AIRPORT_SCHEMA = table_schema(
    "id string, type string, name string, elevation_ft int, city string,"
    "airport_latitude float, airport_longitude float, state string"
)


def us_airports(raw: DataFrame) -> DataFrame:
    return filter_equals(raw, "iso_country", "US")


def build_airports(raw: DataFrame) -> DataFrame:
    """US rows with typed elevation, parsed coordinates and the region's state code."""
    return us_airports(raw).select(
        q("ident").alias("id"),
        q("type"),
        q("name"),
        C.integer_or_null("elevation_ft").alias("elevation_ft"),
        q("municipality").alias("city"),
        C.parse_latitude("coordinates").alias("airport_latitude"),
        C.parse_longitude("coordinates").alias("airport_longitude"),
        C.region_suffix("iso_region").alias("state"),
    )


# ----------------------------------------------------------------------------
# Weather
# ----------------------------------------------------------------------------

WEATHER_COLUMNS = ("datetime", "avg_temp", "avg_temp_uncertainty", "state", "id", "month")
WEATHER_PARTITIONS = ("month", "state")
WEATHER_SCHEMA = table_schema(
    "datetime date, avg_temp double, avg_temp_uncertainty double, state string,"
    "id bigint, month int"
)
DEFAULT_WEATHER_YEAR = 2013
WEATHER_COUNTRY = "United States"


def us_temperatures(raw: DataFrame) -> DataFrame:
    return filter_equals(raw, "Country", WEATHER_COUNTRY)


def typed_temperatures(df: DataFrame) -> DataFrame:
    """Readings as numbers and dates; rows lacking either measure are dropped."""
    return (
        df.select(
            C.iso_date("dt").alias("datetime"),
            C.decimal_or_null("AverageTemperature").alias("avg_temp"),
            C.decimal_or_null("AverageTemperatureUncertainty").alias("avg_temp_uncertainty"),
            q("State").alias("state"),
        )
        .where(F.col("avg_temp").isNotNull() & F.col("avg_temp_uncertainty").isNotNull())
    )


def keep_weather_year(df: DataFrame, year: int) -> DataFrame:
    """A half-open date range, which (unlike ``year(d) = y``) can prune row groups."""
    lo, hi = f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    return df.where((F.col("datetime") >= F.lit(lo).cast("date")) & (F.col("datetime") < F.lit(hi).cast("date")))


def clean_temperatures(raw: DataFrame) -> DataFrame:
    """US readings with both measures, any year."""
    return typed_temperatures(us_temperatures(raw))


def build_weather(raw: DataFrame, year: int = DEFAULT_WEATHER_YEAR) -> DataFrame:
    """US readings of one year with both measures; each row gets its own id.

    Repeated readings stay repeated, so the id comes from the row's values and
    its number among equal rows: loading the same feed again gives the same ids.
    The text pre-filter on ``dt`` lets Parquet statistics skip other years; the
    exact date range is applied after parsing.
    """
    values = ["datetime", "state", "avg_temp", "avg_temp_uncertainty"]
    prefiltered = raw.where((q("dt") >= F.lit(f"{year:04d}")) & (q("dt") < F.lit(f"{year + 1:04d}")))
    kept = keep_weather_year(clean_temperatures(prefiltered), year)
    copy = F.row_number().over(Window.partitionBy(*values).orderBy(*values))
    return kept.withColumn("copy", copy).select(
        "datetime",
        "avg_temp",
        "avg_temp_uncertainty",
        "state",
        C.stable_id(*values, "copy").alias("id"),
        C.date_month("datetime").alias("month"),
    )
