"""Raw feeds: declared schemas and readers.

The four feeds arrive as Parquet (arrivals, as exported from the statistical
source format) or as CSV with a header (demographics, airports, temperatures).
Each has a declared ``StructType`` so a reader never pays for schema inference
and an empty input still has columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ARRIVALS = "i94_arrivals"
DEMOGRAPHICS = "city_demographics"
AIRPORTS = "airport_codes"
TEMPERATURES = "state_temperatures"
FEED_NAMES = (ARRIVALS, DEMOGRAPHICS, AIRPORTS, TEMPERATURES)


def table_schema(spec: str) -> StructType:
    """A nullable ``StructType`` from ``"name type, ..."`` text."""
    types = {
        "double": DoubleType(),
        "float": FloatType(),
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Raw arrivals columns in stored order, with the types the export gives them.
ARRIVALS_SCHEMA = table_schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double,"
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double,"
    "i94bir double, i94visa double, count double, dtadfile string, visapost string,"
    "occup string, entdepa string, entdepd string, entdepu string, matflag string,"
    "biryear double, dtaddto string, gender string, insnum string, airline string,"
    "admnum double, fltno string, visatype string"
)

DEMOGRAPHICS_SCHEMA = table_schema(
    "city string, state_name string, median_age double, male_population int,"
    "female_population int, total_population int, number_of_veterans int,"
    "foreign_born int, average_household_size double, state_code string,"
    "race string, count int"
)

AIRPORTS_SCHEMA = table_schema(
    "ident string, type string, name string, elevation_ft string, continent string,"
    "iso_country string, iso_region string, municipality string, gps_code string,"
    "iata_code string, local_code string, coordinates string"
)

TEMPERATURES_SCHEMA = table_schema(
    "dt string, AverageTemperature string, AverageTemperatureUncertainty string,"
    "State string, Country string"
)

FEED_SCHEMAS = {
    ARRIVALS: ARRIVALS_SCHEMA,
    DEMOGRAPHICS: DEMOGRAPHICS_SCHEMA,
    AIRPORTS: AIRPORTS_SCHEMA,
    TEMPERATURES: TEMPERATURES_SCHEMA,
}

# Header names of the original demographics CSV, mapped to the column names
# the rest of the library uses.
DEMOGRAPHICS_CSV_HEADER = {
    "City": "city",
    "State": "state_name",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}


def join_path(root: str, *parts: str) -> str:
    """Join a local path or URI with path parts, whatever the root's trailing slash."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def feed_path(data_dir: str, name: str) -> str:
    """Location of a feed stored as ``<data_dir>/<name>.parquet``."""
    return join_path(data_dir, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory with the schema stored in its footers."""
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``data_dir``."""
    return scan_parquet(spark, feed_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, data_dir, name) for name in FEED_NAMES}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select a feed's declared columns by name, cast to the declared types.

    CSV readers apply a declared schema by position; reading by header and
    casting by name is robust to a file whose column order differs.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class MissingColumnError(ValueError):
    """A file lacks a column that its load needs."""


def require_columns(df: DataFrame, names: Iterable[str], path: str) -> None:
    """Raise, naming them, if columns are missing."""
    if missing := [n for n in names if n not in df.columns]:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")


def read_csv(spark: SparkSession, path: str, sep: str = ",", infer: bool = False) -> DataFrame:
    """CSV with a header as published: quotes inside quoted fields are doubled, and fields may
    hold separators, line breaks and outer blanks. An empty field is NULL.

    A folder's files must agree on their columns' order. Fields may span lines, so a file is
    read by one task, and several files by several.
    """
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": True, "inferSchema": infer, "enforceSchema": False}
    return spark.read.options(**options).csv(path)


def scan_csv_strings(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated CSV with a header; every column is text, an empty field NULL.

    With ``schema`` the header columns are conformed to it by name.
    """
    df = read_csv(spark, path)
    return conform(df, schema) if schema is not None else df


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    schema: StructType | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Delimited CSV with a header and typed columns.

    With ``schema`` the columns are typed by name without the extra inference
    pass over the data; otherwise Spark infers the types. ``rename`` maps header
    names to column names first (for example the demographics header).
    """
    df = read_csv(spark, path, sep, infer=schema is None)
    if rename:
        df = df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    return df if schema is None else conform(df, schema)


#: Columns of the published CSV feeds that their loads need.
NEEDED = {
    DEMOGRAPHICS: tuple(DEMOGRAPHICS_CSV_HEADER),
    AIRPORTS: ("ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality", "coordinates"),
    TEMPERATURES: tuple(TEMPERATURES_SCHEMA.fieldNames()),
}


def read_published_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All feeds as they are published: arrivals as Parquet, the others as ``<name>.csv``.

    Demographics are separated by semicolons and have headers of their own. A file that
    lacks a column which its load needs raises ``MissingColumnError``; others may be missing.
    """
    feeds = {ARRIVALS: read_feed(spark, folder, ARRIVALS)}
    for name, needed in NEEDED.items():
        path = join_path(folder, f"{name}.csv")
        sep, rename = (";", DEMOGRAPHICS_CSV_HEADER) if name == DEMOGRAPHICS else (",", {})
        df = read_csv(spark, path, sep)
        require_columns(df, needed, path)
        df = df.select(*(F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns))
        feeds[name] = conform(df, FEED_SCHEMAS[name])
    return feeds
