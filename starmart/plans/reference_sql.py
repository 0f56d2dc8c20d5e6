"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the raw feeds registered as views under
their table names (``i94_arrivals``, ``city_demographics``, ``airport_codes``,
``state_temperatures``). The tests run them in DuckDB and compare with the
Spark jobs. Shared building blocks come first: the raw arrivals transformed to
fact rows, the current fact (each record at its newest version), and the
cleaned dimensions.
"""

from __future__ import annotations

from starmart.sources.feeds import FEED_SCHEMAS
from pyspark.sql.types import DoubleType, FloatType


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


# A plain decimal number, as accepted by the Spark decoders.
_DECIMAL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _decimal(x: str, to: str = "DOUBLE") -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_matches({s}, {_DECIMAL}) THEN CAST({s} AS {to}) END"


def _int(x: str) -> str:
    return f"TRY_CAST(trunc({x}) AS INTEGER)"


def _sas_date(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} = 0 THEN NULL ELSE DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) END"


def _coord(k: int) -> str:
    return _decimal(f"split_part({_strip('coordinates')}, ',', {k})", "FLOAT")


FACT_ROWS = f"""
SELECT cicid AS _cicid,
  {_int('cicid')} AS record_id, {_int('i94yr')} AS arrival_year, {_int('i94mon')} AS arrival_month,
  {_int('i94cit')} AS country_birth_code, {_int('i94res')} AS country_residence_code,
  i94port AS admission_port, {_sas_date('arrdate')} AS arrival_date, i94mode AS transportation_mode,
  i94addr AS state_code, {_sas_date('depdate')} AS departure_date, i94bir AS age, i94visa AS visa_code,
  "count" AS "count", dtadfile AS date_file_added, visapost AS visa_post, entdepa AS arrival_flag,
  entdepd AS departure_flag, matflag AS match_flag, {_int('biryear')} AS birth_year,
  dtaddto AS allowed_stay_until, gender, airline, admnum AS admission_number, fltno AS flight_number,
  visatype AS visa_type
FROM i94_arrivals
"""

_FACT_COLUMNS = (
    "record_id arrival_year arrival_month country_birth_code country_residence_code admission_port arrival_date "
    "transportation_mode state_code departure_date age visa_code count date_file_added visa_post arrival_flag "
    "departure_flag match_flag birth_year allowed_stay_until gender airline admission_number flight_number visa_type"
).split()
# Ties on the version keep the greatest remaining row, column by column.
_ROW_TIEBREAK = ", ".join(f'"{c}" DESC NULLS LAST' for c in _FACT_COLUMNS)

FACT = f"""
SELECT * EXCLUDE (_cicid, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _cicid ORDER BY arrival_year DESC NULLS LAST,
    arrival_month DESC NULLS LAST, date_file_added DESC NULLS LAST, {_ROW_TIEBREAK}) AS _rn
  FROM fact_rows WHERE _cicid IS NOT NULL) WHERE _rn = 1
"""

_DEMOGRAPHICS_COMPLETE = """male_population IS NOT NULL AND female_population IS NOT NULL
  AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
  AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)"""

DEMOGRAPHICS = f"""
SELECT city, state_name AS state, median_age, male_population, female_population, total_population,
  number_of_veterans, foreign_born, average_household_size AS avg_household_size, state_code, race, "count"
FROM (SELECT *, row_number() OVER (PARTITION BY city, state_name, state_code, race ORDER BY
        median_age DESC NULLS LAST, male_population DESC NULLS LAST, female_population DESC NULLS LAST,
        total_population DESC NULLS LAST, number_of_veterans DESC NULLS LAST, foreign_born DESC NULLS LAST,
        average_household_size DESC NULLS LAST, "count" DESC NULLS LAST) AS _rn
      FROM city_demographics WHERE {_DEMOGRAPHICS_COMPLETE}) WHERE _rn = 1
"""

AIRPORTS = f"""
SELECT ident AS id, "type", name,
  CASE WHEN regexp_matches({_strip('elevation_ft')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_strip('elevation_ft')} AS INTEGER) END
    AS elevation_ft,
  municipality AS city, {_coord(1)} AS airport_latitude, {_coord(2)} AS airport_longitude,
  string_split({_strip('iso_region')}, '-')[-1] AS state
FROM airport_codes WHERE iso_country = 'US'
"""

_US_TEMPS = f"""
SELECT TRY_CAST(dt AS DATE) AS datetime, {_decimal('AverageTemperature')} AS avg_temp,
  {_decimal('AverageTemperatureUncertainty')} AS avg_temp_uncertainty, State AS state
FROM state_temperatures WHERE Country = 'United States'
"""

US_TEMPERATURES = f"SELECT * FROM ({_US_TEMPS}) WHERE avg_temp IS NOT NULL AND avg_temp_uncertainty IS NOT NULL"

WEATHER = f"""
SELECT datetime, avg_temp, avg_temp_uncertainty, state, CAST(month(datetime) AS INTEGER) AS month
FROM ({US_TEMPERATURES}) WHERE datetime >= DATE '2013-01-01' AND datetime < DATE '2014-01-01'
"""

READINGS = f"""
SELECT Country AS country, State AS state, TRY_CAST(dt AS DATE) AS dt,
  CAST(year(TRY_CAST(dt AS DATE)) AS INTEGER) AS year, CAST(month(TRY_CAST(dt AS DATE)) AS INTEGER) AS month,
  {_decimal('AverageTemperature')} AS avg_temp
FROM (SELECT DISTINCT * FROM state_temperatures)
WHERE {_decimal('AverageTemperature')} IS NOT NULL
"""

_BASE = f"""WITH fact_rows AS ({FACT_ROWS}),
fact AS ({FACT}),
demographics AS ({DEMOGRAPHICS}),
airports AS ({AIRPORTS}),
weather AS ({WEATHER}),
readings AS ({READINGS}),
names AS (SELECT DISTINCT state AS state_name, state_code FROM demographics),
state_demo AS (
  SELECT state_code, count(*) AS state_city_count, CAST(sum(tp) AS BIGINT) AS state_population,
    CAST(sum(fb) AS BIGINT) AS state_foreign_born, CAST(sum(vt) AS BIGINT) AS state_veterans
  FROM (SELECT state_code, city, max(total_population) AS tp, max(foreign_born) AS fb,
          max(number_of_veterans) AS vt FROM demographics GROUP BY state_code, city)
  GROUP BY state_code),
airport_counts AS (SELECT state AS state_code, count(*) AS airport_count FROM airports GROUP BY state),
state_month_temp AS (
  SELECT n.state_code, w.month, avg(w.avg_temp) AS state_avg_temp
  FROM weather w JOIN names n ON w.state = n.state_name GROUP BY n.state_code, w.month),
state_temp AS (
  SELECT n.state_code, avg(w.avg_temp) AS avg_temp
  FROM weather w JOIN names n ON w.state = n.state_name GROUP BY n.state_code)
"""


def _q(body: str) -> str:
    return f"{_BASE}SELECT * FROM ({body})"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) = 0 THEN NULL ELSE 100.0 * ({part}) / ({whole}) END"


STAY = "(departure_date - arrival_date)"

ARRIVAL_TRENDS = _q(f"""
SELECT arrival_year, arrival_month, state_code, visa_type, count(*) AS arrivals, avg({STAY}) AS avg_stay_days
FROM fact GROUP BY arrival_year, arrival_month, state_code, visa_type""")

ARRIVALS_BY_PORT_MONTH = _q("""
SELECT admission_port, arrival_year, arrival_month, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month) AS share_pct
FROM fact GROUP BY admission_port, arrival_year, arrival_month""")

TOP_PORTS = _q("""
SELECT admission_port, arrivals, CAST(rank() OVER (ORDER BY arrivals DESC) AS INTEGER) AS port_rank
FROM (SELECT admission_port, count(*) AS arrivals FROM fact GROUP BY admission_port)
QUALIFY rank() OVER (ORDER BY arrivals DESC) <= 10""")

DAILY_ARRIVALS = _q("SELECT arrival_date, count(*) AS arrivals FROM fact GROUP BY arrival_date")

WEEKDAY_ARRIVALS = _q("""
SELECT CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS arrival_weekday, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fact GROUP BY 1""")

ISO_WEEK_ARRIVALS = _q("""
SELECT CAST(isoyear(arrival_date) AS INTEGER) AS iso_year, CAST(weekofyear(arrival_date) AS INTEGER) AS iso_week,
  min(arrival_date - CAST(isodow(arrival_date) - 1 AS INTEGER)) AS week_start, count(*) AS arrivals
FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2""")

MONTHLY_GROWTH_BY_STATE = _q("""
SELECT a.state_code, a.arrival_year, a.arrival_month, a.arrivals, p.arrivals AS prev_arrivals,
  100.0 * (a.arrivals - p.arrivals) / p.arrivals AS growth_pct
FROM (SELECT state_code, arrival_year, arrival_month, count(*) AS arrivals FROM fact GROUP BY ALL) a
LEFT JOIN (SELECT state_code, arrival_year, arrival_month, count(*) AS arrivals FROM fact GROUP BY ALL) p
  ON a.state_code IS NOT DISTINCT FROM p.state_code
  AND p.arrival_year * 12 + p.arrival_month = a.arrival_year * 12 + a.arrival_month - 1""")

STATE_RANK_BY_MONTH = _q("""
SELECT *, CAST(rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY arrivals DESC) AS INTEGER) AS state_rank
FROM (SELECT arrival_year, arrival_month, state_code, count(*) AS arrivals FROM fact
      WHERE state_code IS NOT NULL GROUP BY ALL)""")

RUNNING_ARRIVALS_BY_PORT = _q("""
SELECT *, CAST(sum(arrivals) OVER (PARTITION BY admission_port ORDER BY arrival_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_arrivals
FROM (SELECT admission_port, arrival_date, count(*) AS arrivals FROM fact
      WHERE arrival_date IS NOT NULL GROUP BY ALL)""")

PORT_VISA_CUBE = _q("""
SELECT CASE grouping(admission_port, visa_type) WHEN 0 THEN 'port_visa' WHEN 1 THEN 'port'
  WHEN 2 THEN 'visa' ELSE 'all' END AS level, admission_port, visa_type, count(*) AS arrivals
FROM fact GROUP BY CUBE (admission_port, visa_type)""")

CURRENT_FACT = _q("SELECT * FROM fact")

FACT_ALL_ROWS = _q("SELECT * EXCLUDE (_cicid) FROM fact_rows")

STEP_AUDIT = _q(f"""
SELECT 'immigration' AS table_name, 1 AS step_no, 'drop null id' AS step,
  (SELECT count(*) FROM i94_arrivals) AS rows_before, (SELECT count(cicid) FROM i94_arrivals) AS rows_after
UNION ALL SELECT 'immigration', 2, 'dedupe id', (SELECT count(cicid) FROM i94_arrivals),
  (SELECT count(DISTINCT cicid) FROM i94_arrivals)
UNION ALL SELECT 'demographics', 1, 'drop missing measures', (SELECT count(*) FROM city_demographics),
  (SELECT count(*) FROM city_demographics WHERE {_DEMOGRAPHICS_COMPLETE})
UNION ALL SELECT 'demographics', 2, 'dedupe key',
  (SELECT count(*) FROM city_demographics WHERE {_DEMOGRAPHICS_COMPLETE}),
  (SELECT count(*) FROM (SELECT DISTINCT city, state_name, state_code, race FROM city_demographics
     WHERE {_DEMOGRAPHICS_COMPLETE}))
UNION ALL SELECT 'airport', 1, 'keep US', (SELECT count(*) FROM airport_codes),
  (SELECT count(*) FROM airport_codes WHERE iso_country = 'US')
UNION ALL SELECT 'weather', 1, 'keep United States', (SELECT count(*) FROM state_temperatures),
  (SELECT count(*) FROM state_temperatures WHERE Country = 'United States')
UNION ALL SELECT 'weather', 2, 'drop missing measures',
  (SELECT count(*) FROM state_temperatures WHERE Country = 'United States'),
  (SELECT count(*) FROM ({US_TEMPERATURES}))
UNION ALL SELECT 'weather', 3, 'keep year', (SELECT count(*) FROM ({US_TEMPERATURES})),
  (SELECT count(*) FROM weather)""")


def _key_audit(table: str, keys: tuple[str, ...]) -> str:
    null_any = " OR ".join(f'"{k}" IS NULL' for k in keys)
    cols = ", ".join(f'"{k}"' for k in keys)
    return f"""
SELECT '{table}' AS table_name, '{", ".join(keys)}' AS key_columns, t.rows, t.null_key_rows, d.distinct_keys,
  t.rows - t.null_key_rows - d.distinct_keys AS surplus_rows,
  t.null_key_rows = 0 AND t.rows - t.null_key_rows - d.distinct_keys = 0 AS "unique"
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE {null_any}) AS null_key_rows FROM {table}) t,
     (SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT {cols} FROM {table} WHERE NOT ({null_any}))) d"""


KEY_AUDIT = _q(
    " UNION ALL ".join(
        [
            _key_audit("i94_arrivals", ("cicid",)),
            _key_audit("city_demographics", ("city", "state_name", "state_code", "race")),
            _key_audit("airport_codes", ("ident",)),
            _key_audit("state_temperatures", ("dt", "State", "Country")),
        ]
    )
)

FEED_ROW_COUNTS = _q(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in FEED_SCHEMAS)
)


def _missing(name: str, data_type) -> str:
    if isinstance(data_type, (DoubleType, FloatType)):
        return f'"{name}" IS NULL OR isnan("{name}")'
    return f'"{name}" IS NULL'


MISSING_COUNTS = _q(
    "SELECT "
    + ", ".join(
        f'count(*) FILTER (WHERE {_missing(f.name, f.dataType)}) AS "{f.name}"'
        for f in FEED_SCHEMAS["i94_arrivals"].fields
    )
    + " FROM i94_arrivals"
)

_PROFILE = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
  count(*) FILTER (WHERE {_missing(f.name, f.dataType)}) AS missing_count, count(*) AS row_count,
  {_pct(f'count(*) FILTER (WHERE {_missing(f.name, f.dataType)})', 'count(*)')} AS missing_pct FROM {t}"""
    for t, schema in FEED_SCHEMAS.items()
    for f in schema.fields
)

MISSING_PROFILE = _q(_PROFILE)
MISSING_REPORT = _q(f"SELECT * FROM ({_PROFILE}) WHERE missing_count > 0")
SPARSE_COLUMNS = _q(f"SELECT * FROM ({_PROFILE}) WHERE missing_pct > 80")

WEATHER_MONTH_COVERAGE = _q("SELECT DISTINCT month FROM weather ORDER BY month LIMIT 12")

READ_FACT_MONTH = _q("""
SELECT * FROM fact WHERE arrival_year * 100 + arrival_month =
  (SELECT min(CAST(i94yr AS INTEGER) * 100 + CAST(i94mon AS INTEGER)) FROM i94_arrivals)""")

_CALENDAR_PARTS = """CAST(dayofmonth(arrival_date) AS INTEGER) AS arrival_day,
  CAST(weekofyear(arrival_date) AS INTEGER) AS arrival_week,
  CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS arrival_weekday"""

JOIN_CALENDAR = _q(f"SELECT record_id, arrival_date, arrival_year, arrival_month, {_CALENDAR_PARTS} FROM fact")

JOIN_DEMOGRAPHICS = _q("""
SELECT f.record_id, f.state_code, d.state_city_count, d.state_population, d.state_foreign_born
FROM fact f LEFT JOIN state_demo d ON f.state_code = d.state_code""")

JOIN_AIRPORTS = _q("""
SELECT f.record_id, f.state_code, a.airport_count FROM fact f LEFT JOIN airport_counts a ON f.state_code = a.state_code""")

JOIN_WEATHER = _q("""
SELECT f.record_id, f.state_code, f.arrival_month, t.state_avg_temp
FROM fact f LEFT JOIN state_month_temp t ON f.state_code = t.state_code AND f.arrival_month = t.month""")

ENRICHED_ARRIVALS = _q(f"""
SELECT f.record_id, f.arrival_date, f.arrival_year, f.arrival_month, f.state_code, f.visa_type,
  {_CALENDAR_PARTS.replace('arrival_date', 'f.arrival_date')},
  d.state_city_count, d.state_population, d.state_foreign_born, a.airport_count, t.state_avg_temp
FROM fact f
LEFT JOIN state_demo d ON f.state_code = d.state_code
LEFT JOIN airport_counts a ON f.state_code = a.state_code
LEFT JOIN state_month_temp t ON f.state_code = t.state_code AND f.arrival_month = t.month""")

_ARR = _sas_date("arrdate")
_DEP = _sas_date("depdate")

VALIDATE_ARRIVALS = _q(f"""
SELECT cicid, arrdate, depdate, reason FROM (
  SELECT cicid, arrdate, depdate,
    CASE WHEN cicid IS NULL THEN 'null_id' WHEN {_ARR} IS NULL THEN 'bad_arrival_date'
         WHEN {_DEP} IS NOT NULL AND {_DEP} < {_ARR} THEN 'departure_before_arrival' END AS reason
  FROM i94_arrivals) WHERE reason IS NOT NULL""")

DUPLICATE_ARRIVAL_RECORDS = _q("""
SELECT CAST(trunc(cicid) AS INTEGER) AS record_id, CAST(sum(_n) AS BIGINT) AS copies, count(*) AS distinct_versions
FROM (SELECT *, count(*) AS _n FROM i94_arrivals WHERE cicid IS NOT NULL GROUP BY ALL)
GROUP BY cicid HAVING sum(_n) > 1""")

_RAW_OTHER = [f.name for f in FEED_SCHEMAS["i94_arrivals"].fields if f.name != "cicid"]

CONFLICTING_ARRIVAL_VERSIONS = _q(
    "SELECT CAST(trunc(cicid) AS INTEGER) AS record_id, count(*) AS versions, list_sort(list_filter(["
    + ", ".join(
        f"""CASE WHEN count(DISTINCT "{c}") + (CASE WHEN count("{c}") < count(*) THEN 1 ELSE 0 END) > 1
             THEN '{c}' END"""
        for c in _RAW_OTHER
    )
    + "], lambda x: x IS NOT NULL)) AS differing_columns "
    + "FROM (SELECT DISTINCT * FROM i94_arrivals WHERE cicid IS NOT NULL) GROUP BY cicid HAVING count(*) > 1"
)

UNKNOWN_STATE_CODES = _q(f"""
SELECT i94addr, rows, upper({_strip('i94addr')}) IN
  (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL) AS fixable
FROM (SELECT i94addr, count(*) AS rows FROM i94_arrivals WHERE i94addr IS NOT NULL
      AND i94addr NOT IN (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL)
      GROUP BY i94addr)""")

FILING_LAG_PROFILE = _q("""
SELECT arrival_year, arrival_month, count(lag) AS with_lag, CAST(min(lag) AS INTEGER) AS min_lag_days,
  avg(lag) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 30) AS over_30
FROM (SELECT arrival_year, arrival_month,
        CASE WHEN regexp_matches(date_file_added, '^[0-9]{8}$')
             THEN CAST(try_strptime(date_file_added, '%Y%m%d') AS DATE) - arrival_date END AS lag FROM fact)
GROUP BY arrival_year, arrival_month""")

CALENDAR_GAPS = _q("""
SELECT missing_date FROM (
  SELECT CAST(unnest(generate_series(CAST(min(arrival_date) AS TIMESTAMP), CAST(max(arrival_date) AS TIMESTAMP),
    INTERVAL 1 DAY)) AS DATE) AS missing_date FROM fact WHERE arrival_date IS NOT NULL)
WHERE missing_date NOT IN (SELECT arrival_date FROM fact WHERE arrival_date IS NOT NULL)""")

DEMOGRAPHICS_CONFLICTS = _q("""
SELECT city, state_name AS state, state_code, race, CAST(sum(_n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS _n FROM city_demographics GROUP BY ALL)
GROUP BY city, state_name, state_code, race HAVING count(*) > 1""")

AIRPORT_COORDINATE_FAILURES = _q(f"""
SELECT ident AS id, coordinates,
  CASE WHEN coordinates IS NULL THEN 'missing'
       WHEN len(string_split({_strip('coordinates')}, ',')) < 2 THEN 'no_longitude'
       ELSE 'not_a_number' END AS reason
FROM airport_codes WHERE iso_country = 'US' AND ({_coord(1)} IS NULL OR {_coord(2)} IS NULL)""")

WEATHER_NAME_MISMATCHES = _q("""
SELECT state, 'weather_only' AS side, rows FROM
  (SELECT State AS state, count(*) AS rows FROM state_temperatures WHERE Country = 'United States' GROUP BY 1)
WHERE state NOT IN (SELECT state_name FROM city_demographics WHERE state_name IS NOT NULL)
UNION ALL
SELECT state, 'demographics_only', rows FROM
  (SELECT state_name AS state, count(*) AS rows FROM city_demographics GROUP BY 1)
WHERE state NOT IN (SELECT State FROM state_temperatures WHERE Country = 'United States' AND State IS NOT NULL)""")

AIRPORTS_BY_STATE_TYPE = _q("""
SELECT state, "type", count(*) AS airports, count(elevation_ft) AS with_elevation,
  min(elevation_ft) AS min_elevation_ft, avg(elevation_ft) AS avg_elevation_ft, max(elevation_ft) AS max_elevation_ft
FROM airports GROUP BY state, "type\"""")

STATE_DEMOGRAPHICS_ROLLUP = _q(f"""
SELECT state_code, state_city_count AS city_count, state_population AS population,
  state_foreign_born AS foreign_born, state_veterans AS veterans,
  {_pct('state_foreign_born', 'state_population')} AS foreign_born_pct
FROM state_demo""")

CITY_RACE_SHARES = _q(f"""
SELECT g.city, g.state_code, g.race, g.group_count, c.total_population,
  {_pct('g.group_count', 'c.total_population')} AS share_pct
FROM (SELECT city, state_code, race, max("count") AS group_count FROM city_demographics GROUP BY ALL) g
LEFT JOIN (SELECT city, state_code, max(total_population) AS total_population FROM city_demographics GROUP BY ALL) c
  ON g.city = c.city AND g.state_code = c.state_code""")

STATE_PROFILE = _q("""
SELECT f.state_code, f.arrivals, d.state_population, d.state_foreign_born, a.airport_count, t.avg_temp,
  CASE WHEN d.state_population = 0 THEN NULL ELSE 1000.0 * f.arrivals / d.state_population END AS arrivals_per_1000
FROM (SELECT state_code, count(*) AS arrivals FROM fact WHERE state_code IS NOT NULL GROUP BY 1) f
LEFT JOIN state_demo d ON f.state_code = d.state_code
LEFT JOIN airport_counts a ON f.state_code = a.state_code
LEFT JOIN state_temp t ON f.state_code = t.state_code""")

PORT_STATE_FLOWS = _q("""
SELECT admission_port, state_code, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY admission_port) AS share_of_port_pct
FROM fact GROUP BY admission_port, state_code""")

HIGHEST_AIRPORTS_BY_STATE = _q("""
SELECT state, id, name, elevation_ft FROM airports WHERE elevation_ft IS NOT NULL
QUALIFY elevation_ft = max(elevation_ft) OVER (PARTITION BY state)""")

WEATHER_MONTHLY_NORMALS = _q("""
SELECT country, state, month, count(*) AS readings, avg(avg_temp) AS normal_temp, min(avg_temp) AS min_temp,
  max(avg_temp) AS max_temp FROM readings GROUP BY country, state, month""")

WEATHER_ANOMALIES = _q("""
SELECT r.country, r.state, r.dt, r.avg_temp, s.normal_temp, (r.avg_temp - s.normal_temp) / s.sd AS z_score
FROM readings r JOIN (
  SELECT country, state, month, avg(avg_temp) AS normal_temp, stddev_samp(avg_temp) AS sd
  FROM readings GROUP BY country, state, month HAVING count(*) >= 3 AND stddev_samp(avg_temp) > 0) s
  ON r.country IS NOT DISTINCT FROM s.country AND r.state IS NOT DISTINCT FROM s.state AND r.month = s.month
WHERE abs(r.avg_temp - s.normal_temp) > 3 * s.sd""")

_YEARLY = """SELECT country, state, year, count(*) AS readings, avg(avg_temp) AS avg_temp,
  count(DISTINCT month) = 12 AS complete FROM readings GROUP BY country, state, year"""

WEATHER_YEARLY_MEANS = _q(_YEARLY)

WARMING_TREND_BY_STATE = _q(f"""
SELECT country, state, count(*) AS years_used, CAST(min(year) AS INTEGER) AS first_year,
  CAST(max(year) AS INTEGER) AS last_year,
  CASE WHEN count(*) >= 2 THEN 100.0 * regr_slope(avg_temp, year) END AS trend_per_century
FROM ({_YEARLY}) WHERE complete GROUP BY country, state""")

TEMPERATURE_AT_ARRIVAL_BY_MONTH = _q("""
SELECT f.arrival_month, count(*) AS arrivals, count(t.state_avg_temp) AS with_temp,
  avg(t.state_avg_temp) AS avg_state_temp
FROM fact f LEFT JOIN state_month_temp t ON f.state_code = t.state_code AND f.arrival_month = t.month
GROUP BY f.arrival_month""")

STREAM_PORT_COUNTS = _q("""
SELECT i94port AS admission_port, CAST(trunc(i94yr) AS INTEGER) AS arrival_year,
  CAST(trunc(i94mon) AS INTEGER) AS arrival_month, count(*) AS rows
FROM i94_arrivals GROUP BY 1, 2, 3""")

COUNTRY_BIRTH_VS_RESIDENCE = _q(f"""
SELECT country_birth_code, count(*) AS arrivals,
  count(*) FILTER (WHERE country_residence_code IS NOT NULL AND country_birth_code IS NOT NULL
                   AND country_residence_code <> country_birth_code) AS resident_elsewhere,
  {_pct('''count(*) FILTER (WHERE country_residence_code IS NOT NULL AND country_birth_code IS NOT NULL
                   AND country_residence_code <> country_birth_code)''', 'count(*)')} AS elsewhere_pct
FROM fact GROUP BY country_birth_code""")

FLIGHT_LOADS = _q("""
SELECT airline, flight_number, arrival_date, count(*) AS arrivals, count(DISTINCT admission_port) AS port_count
FROM fact WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY airline, flight_number, arrival_date""")

STAY_LENGTH_BY_VISA = _q(f"""
SELECT visa_type, count(*) AS records, count({STAY}) AS departed, avg({STAY}) AS avg_stay_days,
  CAST(min({STAY}) AS INTEGER) AS min_stay_days, CAST(max({STAY}) AS INTEGER) AS max_stay_days
FROM fact GROUP BY visa_type""")

STAY_LENGTH_HISTOGRAM = _q(f"""
SELECT visa_code, bucket, count(*) AS records,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY visa_code) AS share_pct
FROM (SELECT visa_code, CASE WHEN s < 0 THEN 'negative' WHEN s <= 7 THEN '0-7' WHEN s <= 30 THEN '8-30'
        WHEN s <= 90 THEN '31-90' WHEN s <= 180 THEN '91-180' WHEN s <= 365 THEN '181-365' ELSE 'over 365' END AS bucket
      FROM (SELECT visa_code, {STAY} AS s FROM fact) WHERE s IS NOT NULL)
GROUP BY visa_code, bucket""")

OVERSTAYS_BY_VISA = _q(f"""
SELECT visa_type, count(*) FILTER (WHERE checked) AS checked, count(*) FILTER (WHERE checked AND over) AS overstays,
  {_pct('count(*) FILTER (WHERE checked AND over)', 'count(*) FILTER (WHERE checked)')} AS overstay_pct
FROM (SELECT visa_type, departure_date IS NOT NULL AND u IS NOT NULL AS checked, departure_date > u AS over
      FROM (SELECT *, CASE WHEN regexp_matches(allowed_stay_until, '^[0-9]{{8}}$')
                   THEN CAST(try_strptime(allowed_stay_until, '%m%d%Y') AS DATE) END AS u FROM fact))
GROUP BY visa_type""")

RESIDENCE_COUNTRY_MIX = _q("""
SELECT country_residence_code, arrival_year, arrival_month, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month) AS share_pct,
  CAST(rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY count(*) DESC) AS INTEGER) AS country_rank
FROM fact GROUP BY country_residence_code, arrival_year, arrival_month""")

AGE_PROFILE_BY_VISA = _q("""
SELECT visa_type, count(*) AS records, count(a) AS with_age, avg(a) AS avg_age, min(a) AS min_age, max(a) AS max_age
FROM (SELECT visa_type, CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN age END AS a FROM fact)
GROUP BY visa_type""")

BIRTH_DECADE_ARRIVALS = _q("""
SELECT CAST(floor(birth_year / 10.0) * 10 AS INTEGER) AS birth_decade, gender, count(*) AS arrivals
FROM fact GROUP BY 1, 2""")

GENDER_MIX_BY_STATE = _q("""
SELECT state_code, count(*) AS arrivals, count(*) FILTER (WHERE gender = 'F') AS female,
  count(*) FILTER (WHERE gender = 'M') AS male,
  count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS other,
  count(*) FILTER (WHERE gender IS NULL) AS unknown
FROM fact GROUP BY state_code""")

AIRLINE_SHARE_BY_PORT = _q("""
SELECT admission_port, airline, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY admission_port) AS share_pct,
  CAST(rank() OVER (PARTITION BY admission_port ORDER BY count(*) DESC) AS INTEGER) AS airline_rank
FROM fact WHERE airline IS NOT NULL GROUP BY admission_port, airline""")

TRANSPORT_MODE_SHARE = _q("""
SELECT arrival_year, arrival_month, transportation_mode, count(*) AS arrivals,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month) AS share_pct
FROM fact GROUP BY arrival_year, arrival_month, transportation_mode""")

LATE_RECORDS_BY_FILE_MONTH = _q("""
SELECT arrival_year, arrival_month, count(*) AS records, count(*) FILTER (WHERE arrival_date IS NULL) AS no_date,
  count(*) FILTER (WHERE arrival_date < first) AS late,
  count(*) FILTER (WHERE arrival_date > last_day(first)) AS early,
  CAST(max(CASE WHEN arrival_date < first THEN first - arrival_date END) AS INTEGER) AS max_late_days
FROM (SELECT *, make_date(arrival_year, arrival_month, 1) AS first FROM fact)
GROUP BY arrival_year, arrival_month""")

LOAD_AIRPORTS = _q("SELECT * FROM airports")

LOAD_WAREHOUSE = _q("""
SELECT 'immigration' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM fact
UNION ALL SELECT 'demographics', count(*), count(*) > 0 FROM demographics
UNION ALL SELECT 'airport', count(*), count(*) > 0 FROM airports
UNION ALL SELECT 'weather', count(*), count(*) > 0 FROM weather
UNION ALL SELECT 'time', count(*), count(*) > 0 FROM (SELECT DISTINCT arrival_date FROM fact)""")

REFRESH_ARRIVAL_MONTH = _q(f"""
SELECT * EXCLUDE (_cicid, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY arrival_year, arrival_month, _cicid
    ORDER BY date_file_added DESC NULLS LAST, {_ROW_TIEBREAK}) AS _rn
  FROM fact_rows WHERE _cicid IS NOT NULL) WHERE _rn = 1""")

RAW_ARRIVALS = _q("SELECT * FROM i94_arrivals")

JOIN_COVERAGE = _q(f"""
SELECT dimension, fact_rows, with_state, matched, {_pct('matched', 'fact_rows')} AS matched_pct FROM (
  SELECT count(*) AS fact_rows, count(f.state_code) AS with_state, count(d.state_city_count) AS demographics,
    count(a.airport_count) AS airport, count(t.state_avg_temp) AS weather
  FROM fact f
  LEFT JOIN state_demo d ON f.state_code = d.state_code
  LEFT JOIN airport_counts a ON f.state_code = a.state_code
  LEFT JOIN state_month_temp t ON f.state_code = t.state_code AND f.arrival_month = t.month)
UNPIVOT (matched FOR dimension IN (demographics, airport, weather))""")

# Stored dimensions without their open-valued ids.
DEMOGRAPHICS_ROWS = _q("SELECT * FROM demographics")
WEATHER_ROWS = _q("SELECT datetime, avg_temp, avg_temp_uncertainty, state, month FROM weather")
CALENDAR_FROM_RAW = _q("""
SELECT arrival_date, CAST(dayofmonth(arrival_date) AS INTEGER) AS arrival_day,
  CAST(weekofyear(arrival_date) AS INTEGER) AS arrival_week, CAST(month(arrival_date) AS INTEGER) AS arrival_month,
  CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS arrival_weekday
FROM (SELECT DISTINCT arrival_date FROM fact_rows)""")
