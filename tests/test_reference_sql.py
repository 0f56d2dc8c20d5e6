"""Each report equals its reference SQL, run in DuckDB over the same feeds."""

import pytest

from starmart import runners as R
from starmart.plans import reference_sql as S
from tests.compare import differences, duckdb_rows

CASES = {
    "arrival_trends": (R.arrival_trends, S.ARRIVAL_TRENDS),
    "arrivals_by_port_month": (R.arrivals_by_port_month, S.ARRIVALS_BY_PORT_MONTH),
    "top_ports": (R.top_ports, S.TOP_PORTS),
    "daily_arrivals": (R.daily_arrivals, S.DAILY_ARRIVALS),
    "weekday_arrivals": (R.weekday_arrivals, S.WEEKDAY_ARRIVALS),
    "iso_week_arrivals": (R.iso_week_arrivals, S.ISO_WEEK_ARRIVALS),
    "monthly_growth_by_state": (R.monthly_growth_by_state, S.MONTHLY_GROWTH_BY_STATE),
    "state_rank_by_month": (R.state_rank_by_month, S.STATE_RANK_BY_MONTH),
    "running_arrivals_by_port": (R.running_arrivals_by_port, S.RUNNING_ARRIVALS_BY_PORT),
    "port_visa_cube": (R.port_visa_cube, S.PORT_VISA_CUBE),
    "upsert_arrival_versions": (R.upsert_arrival_versions, S.CURRENT_FACT),
    "load_arrivals_keep_duplicates": (R.load_arrivals_keep_duplicates, S.FACT_ALL_ROWS),
    "step_audit": (R.step_audit, S.STEP_AUDIT),
    "key_audit": (R.key_audit, S.KEY_AUDIT),
    "feed_row_counts": (R.feed_row_counts, S.FEED_ROW_COUNTS),
    "missing_counts": (R.missing_counts, S.MISSING_COUNTS),
    "missing_profile": (R.missing_profile, S.MISSING_PROFILE),
    "missing_report": (R.missing_report, S.MISSING_REPORT),
    "sparse_columns": (R.sparse_columns, S.SPARSE_COLUMNS),
    "weather_month_coverage": (R.weather_month_coverage, S.WEATHER_MONTH_COVERAGE),
    "read_fact_month": (R.read_fact_month, S.READ_FACT_MONTH),
    "join_calendar": (R.join_calendar, S.JOIN_CALENDAR),
    "join_demographics": (R.join_demographics, S.JOIN_DEMOGRAPHICS),
    "join_airports": (R.join_airports, S.JOIN_AIRPORTS),
    "join_weather": (R.join_weather, S.JOIN_WEATHER),
    "enriched_arrivals": (R.enriched_arrivals, S.ENRICHED_ARRIVALS),
    "validate_arrivals": (R.validate_arrivals, S.VALIDATE_ARRIVALS),
    "duplicate_arrival_records": (R.duplicate_arrival_records, S.DUPLICATE_ARRIVAL_RECORDS),
    "conflicting_arrival_versions": (R.conflicting_arrival_versions, S.CONFLICTING_ARRIVAL_VERSIONS),
    "unknown_state_codes": (R.unknown_state_codes, S.UNKNOWN_STATE_CODES),
    "filing_lag_profile": (R.filing_lag_profile, S.FILING_LAG_PROFILE),
    "calendar_gaps": (R.calendar_gaps, S.CALENDAR_GAPS),
    "demographics_conflicts": (R.demographics_conflicts, S.DEMOGRAPHICS_CONFLICTS),
    "airport_coordinate_failures": (R.airport_coordinate_failures, S.AIRPORT_COORDINATE_FAILURES),
    "weather_name_mismatches": (R.weather_name_mismatches, S.WEATHER_NAME_MISMATCHES),
    "airports_by_state_type": (R.airports_by_state_type, S.AIRPORTS_BY_STATE_TYPE),
    "join_coverage": (R.join_coverage, S.JOIN_COVERAGE),
    "state_demographics_rollup": (R.state_demographics_rollup, S.STATE_DEMOGRAPHICS_ROLLUP),
    "city_race_shares": (R.city_race_shares, S.CITY_RACE_SHARES),
    "state_profile": (R.state_profile, S.STATE_PROFILE),
    "port_state_flows": (R.port_state_flows, S.PORT_STATE_FLOWS),
    "highest_airports_by_state": (R.highest_airports_by_state, S.HIGHEST_AIRPORTS_BY_STATE),
    "weather_monthly_normals": (R.weather_monthly_normals, S.WEATHER_MONTHLY_NORMALS),
    "weather_anomalies": (R.weather_anomalies, S.WEATHER_ANOMALIES),
    "weather_yearly_means": (R.weather_yearly_means, S.WEATHER_YEARLY_MEANS),
    "warming_trend_by_state": (R.warming_trend_by_state, S.WARMING_TREND_BY_STATE),
    "temperature_at_arrival_by_month": (R.temperature_at_arrival_by_month, S.TEMPERATURE_AT_ARRIVAL_BY_MONTH),
    "country_birth_vs_residence": (R.country_birth_vs_residence, S.COUNTRY_BIRTH_VS_RESIDENCE),
    "flight_loads": (R.flight_loads, S.FLIGHT_LOADS),
    "stay_length_by_visa": (R.stay_length_by_visa, S.STAY_LENGTH_BY_VISA),
    "stay_length_histogram": (R.stay_length_histogram, S.STAY_LENGTH_HISTOGRAM),
    "overstays_by_visa": (R.overstays_by_visa, S.OVERSTAYS_BY_VISA),
    "residence_country_mix": (R.residence_country_mix, S.RESIDENCE_COUNTRY_MIX),
    "age_profile_by_visa": (R.age_profile_by_visa, S.AGE_PROFILE_BY_VISA),
    "birth_decade_arrivals": (R.birth_decade_arrivals, S.BIRTH_DECADE_ARRIVALS),
    "gender_mix_by_state": (R.gender_mix_by_state, S.GENDER_MIX_BY_STATE),
    "airline_share_by_port": (R.airline_share_by_port, S.AIRLINE_SHARE_BY_PORT),
    "transport_mode_share": (R.transport_mode_share, S.TRANSPORT_MODE_SHARE),
    "late_records_by_file_month": (R.late_records_by_file_month, S.LATE_RECORDS_BY_FILE_MONTH),
    "load_arrivals": (R.load_arrivals, S.CURRENT_FACT),
    "load_airports": (R.load_airports, S.LOAD_AIRPORTS),
    "load_warehouse": (R.load_warehouse, S.LOAD_WAREHOUSE),
    "refresh_arrival_month": (R.refresh_arrival_month, S.REFRESH_ARRIVAL_MONTH),
    "stage_raw_arrivals": (R.stage_raw_arrivals, S.RAW_ARRIVALS),
}

# The slow multi-job loads run on the smallest scale.
SLOW = {"upsert_arrival_versions", "refresh_arrival_month", "load_warehouse"}

@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    folders = ["sf0.001"] if name in SLOW else ["sf0.01", "odd"]
    for folder in folders:
        data_dir = f"{data_root}/{folder}"
        cols, rows = duckdb_rows(data_dir, sql)
        problems = differences(job(spark, data_dir), cols, rows)
        assert not problems, f"{folder}: " + "\n".join(problems)
