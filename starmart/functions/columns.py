"""Column expressions for decoding the raw feeds.

Every function here maps ``Column -> Column`` and is built only from Spark's
native expressions, so it stays inside whole-stage code generation and never
ships rows to Python. Parsers return NULL on malformed input instead of
raising, which keeps a load job alive on dirty data under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Day offsets in the arrivals feed count from this date.
SAS_EPOCH = "1960-01-01"
# Offsets that keep the date inside years 1..9999 (Spark's DateType range).
_MIN_OFFSET = -715509
_MAX_OFFSET = 2936549

# A plain decimal number: optional sign, digits with an optional fraction or a
# bare fraction, optional exponent. Rejects text such as 'NaN', 'Infinity', 'n/a'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Outer white space, including tabs and newlines that ``trim`` would keep.
_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` only strips blanks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def sas_days_to_date(c: Column | str, zero_is_missing: bool = True) -> Column:
    """Day offset since 1960-01-01 as a date, rounding fractions down.

    NULL, NaN, offsets outside the date range and (by default) 0 give NULL.
    The guard runs before ``floor`` because Spark's ``floor(NaN)`` is 0.
    """
    x = _col(c)
    ok = x.isNotNull() & ~F.isnan(x) & (x >= _MIN_OFFSET) & (x < _MAX_OFFSET + 1)
    if zero_is_missing:
        ok = ok & (x != 0)
    days = F.floor(x).cast("int")
    return F.when(ok, F.date_add(F.lit(SAS_EPOCH).cast("date"), days))


def to_int(c: Column | str) -> Column:
    """Float to 32-bit integer, truncating toward zero; NaN and overflow give NULL."""
    return _col(c).try_cast("int")


def decimal_or_null(c: Column | str, to: str = "double") -> Column:
    """Text read as a decimal number with blanks around it ignored, else NULL."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(to))


def integer_or_null(c: Column | str) -> Column:
    """Text read as a 32-bit integer, NULL unless it is an integer."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def coordinate_part(c: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) comma-separated number of a coordinates text.

    Outer white space is removed first, later parts are ignored, and a missing
    or non-numeric part gives NULL. The value is a 32-bit float.
    """
    return decimal_or_null(F.split_part(strip(c), F.lit(","), F.lit(index)), "float")


def parse_latitude(c: Column | str) -> Column:
    """Latitude: the first number of ``'lat, long'``."""
    return coordinate_part(c, 1)


def parse_longitude(c: Column | str) -> Column:
    """Longitude: the second number of ``'lat, long'``."""
    return coordinate_part(c, 2)


def region_suffix(c: Column | str) -> Column:
    """Text after the last hyphen of a region code (``' US-U-A '`` gives ``'A'``)."""
    return F.substring_index(strip(c), "-", -1)


def yyyymmdd_to_date(c: Column | str) -> Column:
    """``YYYYMMDD`` text as a date, NULL when it is not a valid date in that form."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def mmddyyyy_to_date(c: Column | str) -> Column:
    """``MMDDYYYY`` text as a date, NULL otherwise (for example ``'D/S'``)."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "MMddyyyy"))


def iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date, NULL otherwise."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def date_year(c: Column | str) -> Column:
    return F.year(_col(c))


def date_month(c: Column | str) -> Column:
    return F.month(_col(c))


def date_day(c: Column | str) -> Column:
    return F.dayofmonth(_col(c))


def date_iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1-53, weeks starting on Monday."""
    return F.weekofyear(_col(c))


def date_iso_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year (2016-01-01 belongs to 2015)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def date_week_start(c: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(c)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def date_weekday(c: Column | str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(c))


def is_missing(c: Column | str, data_type: DataType) -> Column:
    """NULL, or NaN in a float or double column. Text is never NaN."""
    x = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def stable_id(*parts: Column | str) -> Column:
    """A 64-bit id from the first 15 hex digits of the MD5 of a natural key.

    Parts are delimited and NULLs are marked, so ``('a', NULL)`` and
    ``('a', '')`` differ. Equal keys share an id, so apply it to unique keys.
    """
    text = F.concat_ws(
        "\u0001",
        *[F.coalesce(_col(p).cast("string"), F.lit("\u0000")) for p in parts],
    )
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when ``whole`` is NULL or 0."""
    return F.try_divide(part.cast("double") * 100.0, F.when(whole != 0, whole.cast("double")))
