"""Audits of the raw feeds: keys, versions, rule violations and mismatches.

These explain what the cleaning removes or cannot repair. Each is a grouped
aggregate or an anti/semi join against a small distinct side, so it runs at
the scale of the feed without collecting anything to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.clean import missing_any, q
from starmart.operators.joins import broadcast_if_small
from starmart.operators.quality import key_audit, step_audit
from starmart.plans import tables as T
from starmart.sources.feeds import AIRPORTS, ARRIVALS, DEMOGRAPHICS, TEMPERATURES

# Natural key of each raw feed, in the order reported.
FEED_KEYS = {
    ARRIVALS: ("cicid",),
    DEMOGRAPHICS: ("city", "state_name", "state_code", "race"),
    AIRPORTS: ("ident",),
    TEMPERATURES: ("dt", "State", "Country"),
}


def feed_key_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Presence and uniqueness of each feed's natural key."""
    out = None
    for name, keys in FEED_KEYS.items():
        part = key_audit(name, feeds[name], keys)
        out = part if out is None else out.unionByName(part)
    return out


def cleaning_step_audit(feeds: Mapping[str, DataFrame], weather_year: int = T.DEFAULT_WEATHER_YEAR) -> DataFrame:
    """Rows before and after each cleaning step of the four feed loads."""
    measures = [C.decimal_or_null(c).isNotNull() for c in ("AverageTemperature", "AverageTemperatureUncertainty")]
    audits = [
        step_audit(
            "immigration",
            feeds[ARRIVALS],
            [("drop null id", F.col("cicid").isNotNull())],
            ("dedupe id", ["cicid"]),
        ),
        step_audit(
            "demographics",
            feeds[DEMOGRAPHICS],
            [("drop missing measures", ~missing_any(feeds[DEMOGRAPHICS], T.DEMOGRAPHICS_REQUIRED))],
            ("dedupe key", T.DEMOGRAPHICS_KEY),
        ),
        step_audit("airport", feeds[AIRPORTS], [("keep US", F.col("iso_country") == "US")]),
        step_audit(
            "weather",
            feeds[TEMPERATURES],
            [
                ("keep United States", F.col("Country") == T.WEATHER_COUNTRY),
                ("drop missing measures", measures[0] & measures[1]),
                ("keep year", F.year(C.iso_date("dt")) == weather_year),
            ],
        ),
    ]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


# ----------------------------------------------------------------------------
# Arrivals
# ----------------------------------------------------------------------------

VALIDATION_RULES = ("null_id", "bad_arrival_date", "departure_before_arrival")


def quarantine_reason(zero_is_missing: bool = True):
    """The first rule a raw arrival breaks, or NULL if it breaks none."""
    arr = C.sas_days_to_date("arrdate", zero_is_missing)
    dep = C.sas_days_to_date("depdate", zero_is_missing)
    return (
        F.when(F.col("cicid").isNull(), "null_id")
        .when(arr.isNull(), "bad_arrival_date")
        .when(dep.isNotNull() & (dep < arr), "departure_before_arrival")
    )


def tag_arrivals(raw: DataFrame) -> DataFrame:
    """Every raw row with its quarantine reason (NULL when fit for the fact)."""
    return raw.withColumn("reason", quarantine_reason())


def quarantined_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows that break a rule, all columns plus the first rule broken."""
    return tag_arrivals(raw).where(F.col("reason").isNotNull())


def fit_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows that break no rule."""
    return raw.where(quarantine_reason().isNull())


def _value_hash(column: str, seed: int = 0) -> Column:
    """A hash of a value that tells NULL from every value."""
    return F.xxhash64(F.lit(seed), q(column), q(column).isNull())


def _distinct_versions(raw: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per record id and distinct raw row, with its copies in ``_n``.

    Rows are told apart by a 128-bit hash of all columns, so the feed is read once, exact
    repeats collapse in each task, and no full row is shuffled.
    """
    whole = [F.xxhash64(F.lit(seed), *(x for c in raw.columns for x in (q(c), q(c).isNull()))) for seed in (1, 2)]
    named = raw.where(q("cicid").isNotNull())
    return named.groupBy("cicid", whole[0].alias("_row1"), whole[1].alias("_row2")).agg(F.count(F.lit(1)).alias("_n"), *aggregates)


def duplicate_arrival_records(raw: DataFrame) -> DataFrame:
    """Ids occurring more than once, with copies and distinct versions."""
    per_id = _distinct_versions(raw).groupBy("cicid").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        C.to_int("cicid").alias("record_id"), "copies", "distinct_versions"
    )


def conflicting_arrival_versions(raw: DataFrame) -> DataFrame:
    """For ids with differing versions, the raw columns whose values disagree.

    Over the distinct versions of an id, a column disagrees when the least and the
    greatest hash of its values differ. NULL is a value of its own; NaN equals NaN.
    """
    cols = [c for c in raw.columns if c != "cicid"]
    versions = _distinct_versions(raw, *(F.min(_value_hash(c)).alias(f"_{i}") for i, c in enumerate(cols)))
    ends = [end(f"_{i}").alias(f"{name}{i}") for i in range(len(cols)) for end, name in ((F.min, "_lo"), (F.max, "_hi"))]
    per_id = versions.groupBy("cicid").agg(F.count(F.lit(1)).alias("versions"), *ends).where(F.col("versions") > 1)
    flags = [F.when(F.col(f"_lo{i}") != F.col(f"_hi{i}"), F.lit(c)) for i, c in enumerate(cols)]
    names = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return per_id.select(C.to_int("cicid").alias("record_id"), "versions", names.alias("differing_columns"))


def unknown_state_codes(raw_arrivals: DataFrame, raw_demographics: DataFrame) -> DataFrame:
    """Destination codes no demographics row knows, and whether trim+upper fixes them."""
    known = raw_demographics.where(F.col("state_code").isNotNull()).select("state_code").distinct()
    known_b = broadcast_if_small(known)
    counts = raw_arrivals.where(F.col("i94addr").isNotNull()).groupBy("i94addr").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(known_b, counts["i94addr"] == known_b["state_code"], "left_anti")
    fixed = unknown.select("i94addr", "rows", F.upper(C.strip("i94addr")).alias("_fixed"))
    known_f = broadcast_if_small(known.select(F.col("state_code").alias("_code")))
    fixable = fixed.join(known_f, fixed["_fixed"] == known_f["_code"], "left")
    return fixable.select("i94addr", "rows", F.col("_code").isNotNull().alias("fixable"))


# ----------------------------------------------------------------------------
# Dimensions
# ----------------------------------------------------------------------------


def demographics_conflicts(raw: DataFrame) -> DataFrame:
    """Keys (city, state, code, group) with more than one distinct row."""
    distinct_rows = raw.groupBy(*[q(c) for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*T.DEMOGRAPHICS_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("versions") > 1).select(
        "city",
        F.col("state_name").alias("state"),
        "state_code",
        "race",
        F.col("rows").cast("long").alias("rows"),
        "versions",
    )


def airport_coordinate_failures(raw: DataFrame) -> DataFrame:
    """US airports whose coordinates give no latitude or longitude, with the reason."""
    s = C.strip("coordinates")
    has_second = F.size(F.split(s, ",")) >= 2
    lat = C.parse_latitude("coordinates")
    lon = C.parse_longitude("coordinates")
    reason = (
        F.when(F.col("coordinates").isNull(), "missing")
        .when(~has_second, "no_longitude")
        .otherwise("not_a_number")
    )
    return (
        T.us_airports(raw)
        .where(lat.isNull() | lon.isNull())
        .select(F.col("ident").alias("id"), "coordinates", reason.alias("reason"))
    )


def weather_name_mismatches(raw_temperatures: DataFrame, raw_demographics: DataFrame) -> DataFrame:
    """State names present in only one of the weather and demographics feeds."""
    w = T.us_temperatures(raw_temperatures).groupBy(F.col("State").alias("state")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    d = raw_demographics.groupBy(F.col("state_name").alias("state")).agg(F.count(F.lit(1)).alias("rows"))
    w_only = w.join(d.select("state"), "state", "left_anti").select("state", F.lit("weather_only").alias("side"), "rows")
    d_only = d.join(w.select("state"), "state", "left_anti").select(
        "state", F.lit("demographics_only").alias("side"), "rows"
    )
    return w_only.unionByName(d_only)


def airports_by_state_type(airports: DataFrame) -> DataFrame:
    """US airports per state and type, with the elevation range."""
    e = F.col("elevation_ft")
    return airports.groupBy("state", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count(e).alias("with_elevation"),
        F.min(e).alias("min_elevation_ft"),
        F.avg(e).alias("avg_elevation_ft"),
        F.max(e).alias("max_elevation_ft"),
    )


def highest_airports_by_state(airports: DataFrame) -> DataFrame:
    """The highest airport(s) of each state; ties are all returned."""
    with_e = airports.where(F.col("elevation_ft").isNotNull())
    tops = with_e.groupBy(F.col("state").alias("_state")).agg(F.max("elevation_ft").alias("_top"))
    tops_b = broadcast_if_small(tops)
    joined = with_e.join(
        tops_b,
        F.col("state").eqNullSafe(F.col("_state")) & (F.col("elevation_ft") == F.col("_top")),
        "inner",
    )
    return joined.select("state", "id", "name", "elevation_ft")
