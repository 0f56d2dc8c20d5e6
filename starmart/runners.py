"""Ready-to-run jobs: each takes a session and the folder holding the raw feeds.

Every function reads the feeds it needs from ``data_dir`` (``<name>.parquet``
per feed) and returns a DataFrame. Reports over "the current fact" use the
arrivals fact with each record at its newest version, which is what merging
every file month into the stored fact produces. Jobs that store tables write
under a fresh folder beneath the session's checkpoint folder and return the
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.operators import profile as P
from starmart.plans import audits, climate, commits, reports, star, state_keys
from starmart.plans import tables as T
from starmart.plans import warehouse as W
from starmart.plans.merge import merge_file_months
from starmart.plans.validation import validate_and_load
from starmart.session import scratch_dir
from starmart.sources.feeds import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    TEMPERATURES,
    feed_path,
    join_path,
    read_feed,
    read_feeds,
)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, ARRIVALS)


# Stored current facts of this process: (application, feed folder, feed files) -> path.
_STORED_FACTS: dict[tuple, str] = {}


def _feed_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Count, total size, newest modification time and a path hash of the arrivals files.

    One aggregate over the file listing (no file content is read), so a changed
    or replaced feed gets a new stored fact.
    """
    files = spark.read.format("binaryFile").load(feed_path(data_dir, ARRIVALS)).select(
        "path", "length", "modificationTime"
    )
    row = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.bit_xor(F.xxhash64("path"))
    ).first()
    return tuple(row)


def stored_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fact, built once per feed and read back from storage afterwards.

    The first call resolves record versions over the whole feed and stores the
    fact (partitioned by file month) under the session's checkpoint folder;
    later calls for the same, unchanged feed read the stored table, so each
    report scans only its own columns and needs no version-resolving shuffle.
    """
    key = (spark.sparkContext.applicationId, data_dir, _feed_signature(spark, data_dir))
    path = _STORED_FACTS.get(key)
    if path is not None:
        try:
            return W.read_table(spark, path, W.IMMIGRATION)
        except AnalysisException:
            _STORED_FACTS.pop(key, None)
    path = scratch_dir(spark, "current-fact")
    W.write_partitioned(T.build_arrivals(_arrivals(spark, data_dir)), path, T.FACT_PARTITIONS, replace="all")
    _STORED_FACTS[key] = path
    return W.read_table(spark, path, W.IMMIGRATION)


def current_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The arrivals fact with every record at its newest version (stored once per feed).

    Naming the columns a report needs keeps the rest out of its scan.
    """
    fact = stored_current_fact(spark, data_dir)
    return fact.select(*columns) if columns else fact


def _demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.build_demographics(read_feed(spark, data_dir, DEMOGRAPHICS))


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.build_airports(read_feed(spark, data_dir, AIRPORTS))


def _weather(spark: SparkSession, data_dir: str, year: int = T.DEFAULT_WEATHER_YEAR) -> DataFrame:
    return T.build_weather(read_feed(spark, data_dir, TEMPERATURES), year)


# ----------------------------------------------------------------------------
# Arrival reports
# ----------------------------------------------------------------------------


def arrival_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_trends(current_fact(spark, data_dir, "arrival_year", "arrival_month", "state_code", "visa_type", "arrival_date", "departure_date"))


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrivals_by_port_month(current_fact(spark, data_dir, "admission_port", "arrival_year", "arrival_month"))


def top_ports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_ports(current_fact(spark, data_dir, "admission_port"), k)


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_arrivals(current_fact(spark, data_dir, "arrival_date"))


def weekday_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_arrivals(current_fact(spark, data_dir, "arrival_date"))


def iso_week_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.iso_week_arrivals(current_fact(spark, data_dir, "arrival_date"))


def monthly_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_growth_by_state(current_fact(spark, data_dir, "state_code", "arrival_year", "arrival_month"))


def state_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_rank_by_month(current_fact(spark, data_dir, "state_code", "arrival_year", "arrival_month"))


def running_arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_arrivals_by_port(current_fact(spark, data_dir, "admission_port", "arrival_date"))


def port_visa_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.port_visa_cube(current_fact(spark, data_dir, "admission_port", "visa_type"))


def filing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filing_lag_profile(current_fact(spark, data_dir, "arrival_year", "arrival_month", "arrival_date", "date_file_added"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_gaps(current_fact(spark, data_dir, "arrival_date"))


def flight_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flight_loads(current_fact(spark, data_dir, "airline", "flight_number", "arrival_date", "admission_port"))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stay_length_by_visa(current_fact(spark, data_dir, "visa_type", "arrival_date", "departure_date"))


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stay_length_histogram(current_fact(spark, data_dir, "visa_code", "arrival_date", "departure_date"))


def overstays_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overstays_by_visa(current_fact(spark, data_dir, "visa_type", "departure_date", "allowed_stay_until"))


def overstays_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("country_residence_code", "arrival_year", "arrival_month", "departure_date", "allowed_stay_until")
    return reports.overstays_by_residence_country(current_fact(spark, data_dir, *columns))


def port_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.port_weekday_profile(current_fact(spark, data_dir, "admission_port", "arrival_date"))


def residence_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.residence_country_mix(current_fact(spark, data_dir, "country_residence_code", "arrival_year", "arrival_month"))


def age_profile_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_profile_by_visa(current_fact(spark, data_dir, "visa_type", "age"))


def birth_decade_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.birth_decade_arrivals(current_fact(spark, data_dir, "birth_year", "gender"))


def gender_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_mix_by_state(current_fact(spark, data_dir, "state_code", "gender"))


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_share_by_port(current_fact(spark, data_dir, "admission_port", "airline"))


def transport_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transport_mode_share(current_fact(spark, data_dir, "arrival_year", "arrival_month", "transportation_mode"))


def late_records_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_records_by_file_month(current_fact(spark, data_dir, "arrival_year", "arrival_month", "arrival_date"))


def country_birth_vs_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_birth_vs_residence(current_fact(spark, data_dir, "country_birth_code", "country_residence_code"))


def port_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.port_state_flows(current_fact(spark, data_dir, "admission_port", "state_code"))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_stay_quantiles(current_fact(spark, data_dir, "visa_type", "arrival_date", "departure_date"))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_admissions(current_fact(spark, data_dir, "admission_port", "arrival_year", "arrival_month", "admission_number"))


def approx_top_residence_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_residence_countries(current_fact(spark, data_dir, "country_residence_code"))


def temperature_at_arrival_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temperature_at_arrival_by_month(
        current_fact(spark, data_dir, "record_id", "state_code", "arrival_month"),
        _demographics(spark, data_dir),
        _weather(spark, data_dir),
    )


# ----------------------------------------------------------------------------
# Star joins
# ----------------------------------------------------------------------------


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = current_fact(spark, data_dir, "record_id", "arrival_date", "arrival_year", "arrival_month")
    return star.join_calendar(fact)


def join_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = current_fact(spark, data_dir, "record_id", "state_code")
    return star.join_demographics(fact, _demographics(spark, data_dir))


def join_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = current_fact(spark, data_dir, "record_id", "state_code")
    return star.join_airports(fact, _airports(spark, data_dir))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = current_fact(spark, data_dir, "record_id", "state_code", "arrival_month")
    return star.join_weather(fact, _demographics(spark, data_dir), _weather(spark, data_dir))


def enriched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = current_fact(
        spark, data_dir, "record_id", "arrival_date", "arrival_year", "arrival_month", "state_code", "visa_type"
    )
    return star.enriched_arrivals(
        fact,
        None,
        _demographics(spark, data_dir),
        _airports(spark, data_dir),
        _weather(spark, data_dir),
    )


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.state_profile(
        current_fact(spark, data_dir, "state_code"),
        _demographics(spark, data_dir),
        _airports(spark, data_dir),
        _weather(spark, data_dir),
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.join_coverage(
        current_fact(spark, data_dir, "state_code", "arrival_month"),
        _demographics(spark, data_dir),
        _airports(spark, data_dir),
        _weather(spark, data_dir),
    )


def state_demographics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.state_demographics(_demographics(spark, data_dir))


def city_race_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.city_race_shares(read_feed(spark, data_dir, DEMOGRAPHICS))


# ----------------------------------------------------------------------------
# Feed profiles and audits
# ----------------------------------------------------------------------------


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_row_counts(spark, read_feeds(spark, data_dir))


def describe_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_schema(spark, read_feeds(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_counts(_arrivals(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_profiles(read_feeds(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_report(missing_profile(spark, data_dir))


def sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    return P.sparse_columns(missing_profile(spark, data_dir), threshold)


def drop_sparse_arrival_columns(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    """The raw arrivals feed without the columns whose missing share exceeds the threshold."""
    return P.drop_sparse_columns(_arrivals(spark, data_dir), threshold)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return P.preview_rows(_arrivals(spark, data_dir), n)


def latest_weather_rows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    cleaned = T.clean_temperatures(read_feed(spark, data_dir, TEMPERATURES))
    return P.latest_rows(cleaned, "datetime", k, tiebreak=("state", "avg_temp", "avg_temp_uncertainty"))


def weather_month_coverage(spark: SparkSession, data_dir: str, year: int = T.DEFAULT_WEATHER_YEAR) -> DataFrame:
    return P.value_coverage(_weather(spark, data_dir, year), "month", 12)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.feed_key_audit(read_feeds(spark, data_dir))


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cleaning_step_audit(read_feeds(spark, data_dir))


def duplicate_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_arrival_records(_arrivals(spark, data_dir))


def conflicting_arrival_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conflicting_arrival_versions(_arrivals(spark, data_dir))


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unknown_state_codes(_arrivals(spark, data_dir), read_feed(spark, data_dir, DEMOGRAPHICS))


def demographics_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.demographics_conflicts(read_feed(spark, data_dir, DEMOGRAPHICS))


def airport_coordinate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.airport_coordinate_failures(read_feed(spark, data_dir, AIRPORTS))


def weather_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.weather_name_mismatches(
        read_feed(spark, data_dir, TEMPERATURES), read_feed(spark, data_dir, DEMOGRAPHICS)
    )


def airports_by_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.airports_by_state_type(_airports(spark, data_dir))


def highest_airports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.highest_airports_by_state(_airports(spark, data_dir))


# ----------------------------------------------------------------------------
# Climate
# ----------------------------------------------------------------------------


def weather_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_normals(read_feed(spark, data_dir, TEMPERATURES))


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.anomalies(read_feed(spark, data_dir, TEMPERATURES))


def weather_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.yearly_means(read_feed(spark, data_dir, TEMPERATURES))


def warming_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.warming_trends(read_feed(spark, data_dir, TEMPERATURES))


# ----------------------------------------------------------------------------
# Stored tables
# ----------------------------------------------------------------------------


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.load_arrivals(spark, _arrivals(spark, data_dir), scratch_dir(spark, "warehouse")).table


def load_arrivals_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "warehouse")
    return W.load_arrivals(spark, _arrivals(spark, data_dir), root, dedupe=False).table


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, DEMOGRAPHICS)
    return W.load_demographics(spark, raw, scratch_dir(spark, "warehouse")).table


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, AIRPORTS)
    return W.load_airports(spark, raw, scratch_dir(spark, "warehouse")).table


def load_weather(spark: SparkSession, data_dir: str, year: int = T.DEFAULT_WEATHER_YEAR) -> DataFrame:
    raw = read_feed(spark, data_dir, TEMPERATURES)
    return W.load_weather(spark, raw, scratch_dir(spark, "warehouse"), year).table


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.load_calendar(spark, _arrivals(spark, data_dir), scratch_dir(spark, "warehouse")).table


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.load_warehouse(spark, read_feeds(spark, data_dir), scratch_dir(spark, "warehouse"))


def refresh_arrival_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.refresh_all_months(spark, _arrivals(spark, data_dir), scratch_dir(spark, "warehouse")).table


def read_fact_month(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Store the fact, then read back one month (by default the first file month)."""
    raw = _arrivals(spark, data_dir)
    root = scratch_dir(spark, "warehouse")
    W.load_arrivals(spark, raw, root)
    if year is None or month is None:
        year, month = W.file_months(raw)[0]
    return W.read_fact_month(spark, root, year, month)


def stage_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    target = join_path(scratch_dir(spark, "staging"), ARRIVALS)
    return W.stage_parquet(spark, _arrivals(spark, data_dir), target)


def upsert_arrival_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every file month of the feed into a new stored fact, newest version per record."""
    root = scratch_dir(spark, "warehouse")
    return merge_file_months(spark, _arrivals(spark, data_dir), W.table_path(root, W.IMMIGRATION))


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rule-breaking raw rows and load the rest; returns the quarantined rows' reasons."""
    result = validate_and_load(spark, _arrivals(spark, data_dir), scratch_dir(spark, "warehouse"))
    return result.quarantine.select("cicid", "arrdate", "depdate", "reason")



def refreshed_warehouse(spark: SparkSession, data_dir: str) -> commits.Warehouse:
    """A new warehouse whose fact was loaded one file month after the other, the last one twice."""
    raw = _arrivals(spark, data_dir)
    warehouse = commits.Warehouse(spark, scratch_dir(spark, "warehouse"))
    by_month, months = W.stage_by_file_month(spark, raw), W.file_months(raw)
    for year, month in [*months, *months[-1:]]:
        commits.refresh_month(warehouse, by_month, year, month)
    return warehouse


def fact_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of each stored month after monthly refreshes."""
    return commits.partition_sizes(refreshed_warehouse(spark, data_dir))


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of each stored month before and after small ones are put together."""
    return commits.compact(refreshed_warehouse(spark, data_dir))


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visitors_present_by_day(current_fact(spark, data_dir, "state_code", "arrival_date", "departure_date"))


def weather_travel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then answer from its stored tables alone."""
    warehouse = commits.Warehouse(spark, scratch_dir(spark, "warehouse"))
    commits.reload(warehouse, read_feeds(spark, data_dir))
    return reports.weather_travel_correlation(*map(warehouse.read, (W.IMMIGRATION, W.DEMOGRAPHICS_TABLE, W.WEATHER_TABLE)))


def missing_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values by file month and column, with the last month counted again."""
    raw, path = _arrivals(spark, data_dir), scratch_dir(spark, "missing-counts")
    found = W.store_missing_counts(spark, raw, path)
    return W.store_missing_counts(spark, raw, path, months[-1]) if (months := W.file_months(raw)) else found


def conform_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each spelling of a state to its code, and store the tables with these codes."""
    return state_keys.conform_states(spark, read_feeds(spark, data_dir), scratch_dir(spark, "conformed"))
