"""Long-run temperature statistics per region (country and state or province).

Readings are the distinct raw rows whose temperature is a decimal number, so
exact repeats in the feed count once. Statistics are grouped aggregates; the
per-region-and-month normals that anomalies compare against are bounded by
regions x 12 and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.joins import broadcast_if_small

# Readings at least this many sample deviations from the normal are anomalies.
ANOMALY_SD = 3.0
# Fewest readings of a region and calendar month for a usable normal.
MIN_NORMAL_READINGS = 3


def readings(raw: DataFrame) -> DataFrame:
    """(country, state, dt, year, month, avg_temp) of each distinct raw reading."""
    d = C.iso_date("dt")
    return (
        raw.distinct()
        .select(
            F.col("Country").alias("country"),
            F.col("State").alias("state"),
            d.alias("dt"),
            C.decimal_or_null("AverageTemperature").alias("avg_temp"),
        )
        .where(F.col("avg_temp").isNotNull())
        .select("country", "state", "dt", F.year("dt").alias("year"), F.month("dt").alias("month"), "avg_temp")
    )


def monthly_normals(raw: DataFrame) -> DataFrame:
    """Per region and calendar month: readings, mean, least and greatest temperature."""
    return readings(raw).groupBy("country", "state", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("avg_temp").alias("normal_temp"),
        F.min("avg_temp").alias("min_temp"),
        F.max("avg_temp").alias("max_temp"),
    )


def anomalies(raw: DataFrame, k: float = ANOMALY_SD, min_readings: int = MIN_NORMAL_READINGS) -> DataFrame:
    """Readings more than ``k`` sample deviations from their region-month normal."""
    r = readings(raw)
    stats = (
        r.groupBy("country", "state", "month")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("avg_temp").alias("normal_temp"),
            F.stddev_samp("avg_temp").alias("_sd"),
        )
        .where((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
        .select(
            F.col("country").alias("_country"),
            F.col("state").alias("_state"),
            F.col("month").alias("_month"),
            "normal_temp",
            "_sd",
        )
    )
    joined = r.join(
        broadcast_if_small(stats),
        F.col("country").eqNullSafe(F.col("_country"))
        & F.col("state").eqNullSafe(F.col("_state"))
        & F.col("month").eqNullSafe(F.col("_month")),
        "inner",
    )
    dev = F.col("avg_temp") - F.col("normal_temp")
    return joined.where(F.abs(dev) > k * F.col("_sd")).select(
        "country", "state", "dt", "avg_temp", "normal_temp", (dev / F.col("_sd")).alias("z_score")
    )


def yearly_means(raw: DataFrame) -> DataFrame:
    """Per region and year: readings, mean, and whether all 12 months have one."""
    return (
        readings(raw)
        .groupBy("country", "state", "year")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("avg_temp").alias("avg_temp"),
            F.countDistinct("month").alias("_months"),
        )
        .select("country", "state", "year", "readings", "avg_temp", (F.col("_months") == 12).alias("complete"))
    )


def warming_trends(raw: DataFrame) -> DataFrame:
    """Per region: the least-squares slope of yearly mean on year over complete years, per century."""
    full = yearly_means(raw).where(F.col("complete"))
    agg = full.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("years_used"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(F.col("avg_temp"), F.col("year").cast("double")).alias("_slope"),
    )
    return agg.select(
        "country",
        "state",
        "years_used",
        "first_year",
        "last_year",
        F.when(F.col("years_used") >= 2, F.col("_slope") * 100.0).alias("trend_per_century"),
    )
