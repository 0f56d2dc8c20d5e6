"""One code for each state, however the feeds spell it.

Arrivals and airports hold state codes, temperatures hold state names, and all of them come
with stray blanks, mixed case and unknown values, so joins on the raw text miss rows. The
demographics feed has both codes and names; each spelling found in the other feeds is
matched to its codes once, and the stored tables carry the code beside the original value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.plans import tables as T
from starmart.plans import warehouse as W
from starmart.sources.feeds import AIRPORTS, ARRIVALS, DEMOGRAPHICS, TEMPERATURES, join_path, table_schema

MATCHED_CODE = "matched_state_code"
MATCHES = "state_matches"
MATCHES_SCHEMA = table_schema("table_name string, state_value string, row_count bigint, state_code string")
# The column of each stored table that holds a state, and the feed that it comes from.
STATE_COLUMNS = {
    W.IMMIGRATION: (ARRIVALS, "state_code"),
    W.AIRPORT_TABLE: (AIRPORTS, "state"),
    W.WEATHER_TABLE: (TEMPERATURES, "state"),
}


def cleaned(column: Column | str) -> Column:
    """Text in upper case without outer white space."""
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def match_states(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row (table_name, state_value, row_count, state_code) per feed and spelling of a state.

    Codes are matched by their cleaned text. Names are looked up beside the codes, at first whole
    and, if no such name is known, without a final part in parentheses, as in "Georgia (State)".
    ``state_code`` is NULL if no code fits or several do.
    """
    known = feeds[DEMOGRAPHICS].select(cleaned("state_code").alias("code"), cleaned("state_name").alias("name"))
    codes = known.where("code is not null").select(F.col("code").alias("key"), "code").distinct()
    names = known.where("name is not null").groupBy(F.col("name").alias("key")).agg(
        F.when(F.min("code") == F.max("code"), F.min("code")).alias("code")
    )

    arrivals = _spellings(feeds[ARRIVALS].select(F.col("i94addr").alias("state_value")), ARRIVALS)
    airports = _spellings(T.build_airports(feeds[AIRPORTS]).select(F.col("state").alias("state_value")), AIRPORTS)
    by_code = arrivals.unionByName(airports).join(codes, cleaned("state_value") == F.col("key"), "left")

    american = feeds[TEMPERATURES].where(cleaned("Country") == T.WEATHER_COUNTRY.upper())
    weather = _spellings(american.select(F.col("State").alias("state_value")), TEMPERATURES)
    short = names.select(F.col("key").alias("short_key"), F.col("code").alias("short_code"))
    name = cleaned("state_value")
    by_name = weather.join(names, name == F.col("key"), "left").join(
        short, F.regexp_replace(name, r"\s*\([^()]*\)$", "") == F.col("short_key"), "left"
    )
    by_name = by_name.withColumn("code", F.when(F.col("key").isNotNull(), F.col("code")).otherwise(F.col("short_code")))
    columns = ["table_name", "state_value", "row_count", F.col("code").alias("state_code")]
    return by_code.select(*columns).unionByName(by_name.select(*columns))


def _spellings(values: DataFrame, feed: str) -> DataFrame:
    """How many rows of a feed have each state value; repeats collapse before the shuffle."""
    counts = values.where("state_value is not null").groupBy("state_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn("table_name", F.lit(feed))


def conform_states(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store the matches, and the tables with a state with its matched code; the stored matches.

    ``root`` is a new folder for these tables: nothing there is replaced, so a run that stopped
    halfway is repeated with another one.
    """
    path = join_path(root, MATCHES)
    match_states(feeds).write.parquet(path)
    matches = spark.read.schema(MATCHES_SCHEMA).parquet(path)
    build = {
        W.IMMIGRATION: T.build_arrivals(feeds[ARRIVALS]),
        W.AIRPORT_TABLE: T.build_airports(feeds[AIRPORTS]),
        W.WEATHER_TABLE: T.build_weather(feeds[TEMPERATURES]),
    }
    for spec, (feed, column) in STATE_COLUMNS.items():
        rows = with_matched_code(build[spec].select(*spec.columns), column, matches.where(F.col("table_name") == feed))
        W.write_partitioned(rows, W.table_path(root, spec), spec.partitions, "all", spec.many_small_partitions)
    return matches


def with_matched_code(rows: DataFrame, column: str, matches: DataFrame) -> DataFrame:
    """Rows with the code matched to their state, NULL where there is none; no row is lost."""
    codes = matches.where("state_code is not null").select(
        F.col("state_value").alias("_value"), F.col("state_code").alias(MATCHED_CODE)
    )
    return rows.join(broadcast_if_small(codes), rows[column] == F.col("_value"), "left").drop("_value")


def read_conformed(spark: SparkSession, root: str, spec: W.TableSpec) -> DataFrame:
    """A table that ``conform_states`` stored under ``root``."""
    schema = table_schema(f"{MATCHED_CODE} string")
    stored = spark.read.schema(type(schema)([*spec.schema.fields, *schema.fields]))
    return stored.parquet(W.table_path(root, spec)).select(*spec.columns, MATCHED_CODE)
