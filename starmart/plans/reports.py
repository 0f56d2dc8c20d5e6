"""Travel-trend reports over the arrivals fact.

Every report is a grouped aggregate over the fact, so Spark combines partial
counts map-side before the shuffle and a hot port or state never concentrates
raw rows in one task. Shares, ranks and running totals are windows over the
*aggregated* rows, whose number is bounded by ports, states or days, not by
arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.functions.columns import percent
from starmart.plans.star import join_weather, state_month_temperature

def _count(alias: str = "arrivals") -> Column:
    return F.count(F.lit(1)).alias(alias)


def stay_days() -> Column:
    """Departure minus arrival in days; NULL unless both dates exist."""
    return F.datediff(F.col("departure_date"), F.col("arrival_date"))


def arrival_trends(fact: DataFrame) -> DataFrame:
    """Arrivals and mean stay by year, month, destination state and visa type."""
    return fact.groupBy("arrival_year", "arrival_month", "state_code", "visa_type").agg(
        _count(), F.avg(stay_days()).alias("avg_stay_days")
    )


def _share_of(group: list[str], value: str = "arrivals") -> Column:
    w = Window.partitionBy(*group)
    return percent(F.col(value), F.sum(value).over(w))


def _rank_within(group: list[str], value: str = "arrivals") -> Column:
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return F.rank().over(w)


def arrivals_by_port_month(fact: DataFrame) -> DataFrame:
    """Arrivals per port and file month, with the port's share of the month."""
    agg = fact.groupBy("admission_port", "arrival_year", "arrival_month").agg(_count())
    return agg.withColumn("share_pct", _share_of(["arrival_year", "arrival_month"]))


def top_ports(fact: DataFrame, k: int = 10) -> DataFrame:
    """Ports ranked by arrivals; every port ranked k or better (ties included)."""
    agg = fact.groupBy("admission_port").agg(_count())
    ranked = agg.withColumn("port_rank", F.rank().over(Window.orderBy(F.desc("arrivals"))))
    return ranked.where(F.col("port_rank") <= k)


def daily_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals per arrival date (NULL dates form one row)."""
    return fact.groupBy("arrival_date").agg(_count())


def weekday_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals per weekday (Sunday 1 .. Saturday 7) and their share of all arrivals."""
    agg = fact.groupBy(C.date_weekday("arrival_date").alias("arrival_weekday")).agg(_count())
    return agg.withColumn("share_pct", percent(F.col("arrivals"), F.sum("arrivals").over(Window.partitionBy())))


def port_weekday_profile(fact: DataFrame) -> DataFrame:
    """Arrivals per port of admission and weekday, and the weekday's share of the port's arrivals."""
    agg = fact.groupBy("admission_port", C.date_weekday("arrival_date").alias("arrival_weekday")).agg(_count())
    return agg.withColumn("share_pct", _share_of(["admission_port"]))


def iso_week_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals per ISO week-numbering year and week, with the week's Monday."""
    d = F.col("arrival_date")
    return (
        fact.where(d.isNotNull())
        .groupBy(C.date_iso_year(d).alias("iso_year"), C.date_iso_week(d).alias("iso_week"))
        .agg(F.min(C.date_week_start(d)).alias("week_start"), _count())
    )


def monthly_growth_by_state(fact: DataFrame) -> DataFrame:
    """Each state's arrivals against the calendar month just before."""
    agg = fact.groupBy("state_code", "arrival_year", "arrival_month").agg(_count())
    # Shift each month forward by one so it lines up with the month after it.
    nxt = F.make_date(F.col("arrival_year"), F.col("arrival_month"), F.lit(1))
    prev = agg.select(
        F.col("state_code").alias("p_state"),
        F.year(F.add_months(nxt, 1)).alias("p_year"),
        F.month(F.add_months(nxt, 1)).alias("p_month"),
        F.col("arrivals").alias("prev_arrivals"),
    )
    joined = agg.join(
        prev,
        (agg["state_code"].eqNullSafe(prev["p_state"]))
        & (agg["arrival_year"] == prev["p_year"])
        & (agg["arrival_month"] == prev["p_month"]),
        "left",
    )
    return joined.select(
        "state_code",
        "arrival_year",
        "arrival_month",
        "arrivals",
        "prev_arrivals",
        F.try_divide(
            (F.col("arrivals") - F.col("prev_arrivals")).cast("double") * 100.0,
            F.when(F.col("prev_arrivals") != 0, F.col("prev_arrivals").cast("double")),
        ).alias("growth_pct"),
    )


def state_rank_by_month(fact: DataFrame) -> DataFrame:
    """Destination states ranked by arrivals within each file month (ties share a rank)."""
    agg = (
        fact.where(F.col("state_code").isNotNull())
        .groupBy("arrival_year", "arrival_month", "state_code")
        .agg(_count())
    )
    return agg.withColumn("state_rank", _rank_within(["arrival_year", "arrival_month"]))


def running_arrivals_by_port(fact: DataFrame) -> DataFrame:
    """Each port's daily arrivals and running total over time."""
    agg = fact.where(F.col("arrival_date").isNotNull()).groupBy("admission_port", "arrival_date").agg(_count())
    w = Window.partitionBy("admission_port").orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return agg.withColumn("cumulative_arrivals", F.sum("arrivals").over(w))


def port_visa_cube(fact: DataFrame) -> DataFrame:
    """Arrivals by port and visa type with both subtotals and the grand total.

    Arrivals are counted first, so only a row per port and visa type is copied for the subtotals.
    """
    counts = fact.groupBy("admission_port", "visa_type").agg(_count())
    cube = counts.cube("admission_port", "visa_type").agg(
        F.grouping_id("admission_port", "visa_type").alias("_g"), F.sum("arrivals").alias("arrivals")
    )
    level = (
        F.when(F.col("_g") == 0, "port_visa")
        .when(F.col("_g") == 1, "port")
        .when(F.col("_g") == 2, "visa")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "admission_port", "visa_type", "arrivals")


def filing_lag_profile(fact: DataFrame) -> DataFrame:
    """Days from arrival to the record being added to the file, per file month."""
    lag = F.datediff(C.yyyymmdd_to_date("date_file_added"), F.col("arrival_date"))
    return (
        fact.select("arrival_year", "arrival_month", lag.alias("lag"))
        .groupBy("arrival_year", "arrival_month")
        .agg(
            F.count("lag").alias("with_lag"),
            F.min("lag").alias("min_lag_days"),
            F.avg("lag").alias("avg_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.count_if(F.col("lag") > 30).alias("over_30"),
        )
    )


def calendar_gaps(fact: DataFrame) -> DataFrame:
    """Days between the first and last arrival date on which no one arrived.

    The day range is generated from the two bounds (its size is the span in
    days, independent of the number of arrivals) and anti-joined with the
    distinct arrival dates.
    """
    dates = fact.where(F.col("arrival_date").isNotNull()).select("arrival_date").distinct()
    bounds = dates.agg(F.min("arrival_date").alias("lo"), F.max("arrival_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_date")
    )
    return days.join(dates, days["missing_date"] == dates["arrival_date"], "left_anti")


def flight_loads(fact: DataFrame) -> DataFrame:
    """Visitors per flight and day, with the number of ports they entered through."""
    return (
        fact.where(
            F.col("airline").isNotNull() & F.col("flight_number").isNotNull() & F.col("arrival_date").isNotNull()
        )
        .groupBy("airline", "flight_number", "arrival_date")
        .agg(_count(), F.countDistinct("admission_port").alias("port_count"))
    )


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Records, departures and stay length (mean, least, greatest) per visa type."""
    return fact.select("visa_type", stay_days().alias("stay")).groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("stay").alias("departed"),
        F.avg("stay").alias("avg_stay_days"),
        F.min("stay").alias("min_stay_days"),
        F.max("stay").alias("max_stay_days"),
    )


# Stay-length buckets: label and inclusive upper bound in days, in order.
STAY_BUCKETS = (
    ("0-7", 7),
    ("8-30", 30),
    ("31-90", 90),
    ("91-180", 180),
    ("181-365", 365),
)


def stay_bucket(stay: Column) -> Column:
    out = F.when(stay < 0, "negative")
    for label, upper in STAY_BUCKETS:
        out = out.when(stay <= upper, label)
    return out.otherwise("over 365")


def stay_length_histogram(fact: DataFrame) -> DataFrame:
    """Departed records per visa class and stay bucket, with the bucket's share."""
    stay = stay_days()
    agg = (
        fact.where(stay.isNotNull())
        .groupBy("visa_code", stay_bucket(stay).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return agg.withColumn("share_pct", _share_of(["visa_code"], "records"))


def overstays_by_visa(fact: DataFrame) -> DataFrame:
    """How often departures fall after the admitted-until date, per visa type."""
    return _overstays(fact, "visa_type")


def _overstays(fact: DataFrame, *keys: str) -> DataFrame:
    until = C.mmddyyyy_to_date("allowed_stay_until")
    checked = F.col("departure_date").isNotNull() & until.isNotNull()
    agg = fact.groupBy(*keys).agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (F.col("departure_date") > until)).alias("overstays"),
    )
    return agg.withColumn("overstay_pct", percent(F.col("overstays"), F.col("checked")))


def overstays_by_residence_country(fact: DataFrame) -> DataFrame:
    """How often departures fall after the admitted-until date, per country of residence and file month."""
    return _overstays(fact, "country_residence_code", "arrival_year", "arrival_month")


def residence_country_mix(fact: DataFrame) -> DataFrame:
    """Arrivals per country of residence and file month, with share and rank."""
    month = ["arrival_year", "arrival_month"]
    agg = fact.groupBy("country_residence_code", *month).agg(_count())
    return agg.withColumn("share_pct", _share_of(month)).withColumn("country_rank", _rank_within(month))


def age_profile_by_visa(fact: DataFrame) -> DataFrame:
    """Ages per visa type; NULL and NaN ages are left out, others used as they are."""
    valid = F.col("age").isNotNull() & ~F.isnan("age")
    age = F.when(valid, F.col("age"))
    return fact.groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("with_age"),
        F.avg(age).alias("avg_age"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
    )


def birth_decade_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals by birth decade (1987 gives 1980) and gender."""
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    return fact.groupBy(decade.alias("birth_decade"), "gender").agg(_count())


def gender_mix_by_state(fact: DataFrame) -> DataFrame:
    """Each destination state's arrivals split by recorded gender."""
    g = F.col("gender")
    return fact.groupBy("state_code").agg(
        _count(),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g.isNotNull() & (g != "F") & (g != "M")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"),
    )


def airline_share_by_port(fact: DataFrame) -> DataFrame:
    """Each carrier's share and rank among carriers at each port."""
    agg = fact.where(F.col("airline").isNotNull()).groupBy("admission_port", "airline").agg(_count())
    return agg.withColumn("share_pct", _share_of(["admission_port"])).withColumn(
        "airline_rank", _rank_within(["admission_port"])
    )


def transport_mode_share(fact: DataFrame) -> DataFrame:
    """Arrivals of each file month split by mode of transport."""
    month = ["arrival_year", "arrival_month"]
    agg = fact.groupBy(*month, "transportation_mode").agg(_count())
    return agg.withColumn("share_pct", _share_of(month))


def late_records_by_file_month(fact: DataFrame) -> DataFrame:
    """Per file month: records, undated, arrived before or after the month, and the worst delay."""
    first = F.make_date(F.col("arrival_year"), F.col("arrival_month"), F.lit(1))
    d = F.col("arrival_date")
    late = d < first
    return fact.groupBy("arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d.isNull()).alias("no_date"),
        F.count_if(late).alias("late"),
        F.count_if(d > F.last_day(first)).alias("early"),
        F.max(F.when(late, F.datediff(first, d))).alias("max_late_days"),
    )


def country_birth_vs_residence(fact: DataFrame) -> DataFrame:
    """Per country of birth: visitors, and those residing in another country."""
    b, r = F.col("country_birth_code"), F.col("country_residence_code")
    agg = fact.groupBy("country_birth_code").agg(
        _count(), F.count_if(b.isNotNull() & r.isNotNull() & (r != b)).alias("resident_elsewhere")
    )
    return agg.withColumn("elsewhere_pct", percent(F.col("resident_elsewhere"), F.col("arrivals")))


def port_state_flows(fact: DataFrame) -> DataFrame:
    """Arrivals from each port to each destination state, with the share of the port."""
    agg = fact.groupBy("admission_port", "state_code").agg(_count())
    return agg.withColumn("share_of_port_pct", _share_of(["admission_port"]))


def temperature_at_arrival_by_month(fact: DataFrame, demographics: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean destination temperature met by arrivals, per arrival month."""
    joined = join_weather(fact, demographics, weather)
    return joined.groupBy("arrival_month").agg(
        _count(),
        F.count("state_avg_temp").alias("with_temp"),
        F.avg("state_avg_temp").alias("avg_state_temp"),
    )


# ----------------------------------------------------------------------------
# Sketches: bounded-memory estimates that merge across partitions
# ----------------------------------------------------------------------------

# percentile_approx accuracy: rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch's bucket count (4096 buckets, about 1.6% error).
HLL_LG_CONFIG_K = 12


def approx_stay_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile stay per visa type from a mergeable quantile sketch."""
    stay = stay_days()
    q = F.percentile_approx(stay, [0.5, 0.9], accuracy)
    agg = fact.where(stay.isNotNull()).groupBy("visa_type").agg(F.count(F.lit(1)).alias("departed"), q.alias("_q"))
    return agg.select(
        "visa_type",
        "departed",
        F.col("_q")[0].cast("int").alias("p50_stay_days"),
        F.col("_q")[1].cast("int").alias("p90_stay_days"),
    )


def approx_distinct_admissions(fact: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Rows and estimated distinct admission numbers per port and file month.

    Uses the mergeable HyperLogLog sketch of Apache DataSketches: each task
    sends one sketch per group, never the admission numbers themselves. Small
    groups stay in the sketch's exact list mode, so their counts are exact;
    large ones have a relative standard error of about 1.6% (lgConfigK 12).
    Numbers are hashed as their exact text form, so distinct doubles stay distinct.
    """
    sketch = F.hll_sketch_agg(F.col("admission_number").cast("string"), lg_config_k)
    agg = fact.groupBy("admission_port", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("rows"), sketch.alias("_hll")
    )
    return agg.select(
        "admission_port",
        "arrival_year",
        "arrival_month",
        "rows",
        F.hll_sketch_estimate("_hll").alias("distinct_admissions"),
    )


def approx_top_residence_countries(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Countries of residence sending at least ``min_share`` of arrivals.

    One pass: a hash aggregate with map-side combine keeps one counter per
    country per task (the country domain is small and the aggregate spills if
    it is not), so counts are exact and well within the allowed error.
    """
    agg = (
        fact.where(F.col("country_residence_code").isNotNull())
        .groupBy("country_residence_code")
        .agg(F.count(F.lit(1)).alias("est_arrivals"))
    )
    total = F.sum("est_arrivals").over(Window.partitionBy())
    return (
        agg.withColumn("_total", total)
        .where(F.col("est_arrivals") >= F.col("_total") * min_share)
        .select("country_residence_code", "est_arrivals")
    )



def visitors_present_by_day(fact: DataFrame) -> DataFrame:
    """Arrivals, departures and visitors present for each destination state and day.

    A visitor is present from the day of arrival to that of departure, both included, or from
    arrival on where no departure is known. Each visit is one +1 and one -1 on the day after
    it ends, summed up by state and day before they move; a running sum over a full grid of
    states and days, from the first to the last arrival, then gives those present. Visits
    without an arrival date, or that end before they begin, are left out.
    """
    fits = F.col("arrival_date").isNotNull() & (F.col("departure_date").isNull() | (F.col("departure_date") >= F.col("arrival_date")))
    visits = fact.where(fits).select("state_code", "arrival_date", "departure_date")
    one, none = F.lit(1), F.lit(0)
    came = F.struct(F.col("arrival_date").alias("day"), one.alias("arrivals"), none.alias("departures"))
    left = F.struct(F.col("departure_date").alias("day"), none.alias("arrivals"), one.alias("departures"))
    events = visits.select("state_code", F.inline(F.array(came, left))).where("day is not null")
    sums = events.groupBy("state_code", "day").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    days = visits.agg(F.min("arrival_date").alias("low"), F.max("arrival_date").alias("high")).where("low is not null")
    # One row of bounds; the grid has a row per state and day.
    grid = visits.select("state_code").distinct().join(F.broadcast(days)).select("state_code", F.explode(F.sequence("low", "high")).alias("day"))
    both = grid.withColumns({"arrivals": F.lit(0).cast("long"), "departures": F.lit(0).cast("long"), "shown": F.lit(True)})
    both = both.unionByName(sums.withColumn("shown", F.lit(False)))
    daily = both.groupBy("state_code", "day").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"), F.max("shown").alias("shown")
    )
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.sum("arrivals").over(so_far) - F.sum("departures").over(so_far) + F.col("departures")
    return daily.withColumn("present", present).where("shown").drop("shown")


def weather_travel_correlation(fact: DataFrame, demographics: DataFrame, weather: DataFrame) -> DataFrame:
    """How each destination state's monthly arrivals go with its temperature.

    Every file month in the fact pairs a state's arrivals, 0 if it had none, with its mean
    temperature for that month of the year. ``arrivals_per_degree`` is the slope of the
    least-squares line. Only counts by state and month are joined, never single arrivals.
    """
    counts = fact.groupBy("state_code", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("n"))
    months = counts.select("arrival_year", "arrival_month").distinct()
    temperatures = state_month_temperature(weather, demographics).withColumnRenamed("month", "arrival_month")
    pairs = temperatures.join(months, "arrival_month").join(counts, ["state_code", "arrival_year", "arrival_month"], "left")
    pairs = pairs.select("state_code", F.col("state_avg_temp").alias("x"), F.coalesce("n", F.lit(0)).cast("double").alias("y"))
    varies, together = {c: F.min(c) < F.max(c) for c in ("x", "y")}, F.covar_pop("x", "y")
    found = pairs.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("y").cast("long").alias("arrivals"),
        F.when(varies["x"] & varies["y"], F.try_divide(together, F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
        F.when(varies["x"], F.try_divide(together, F.var_pop("x"))).alias("arrivals_per_degree"),
    )
    states = counts.where("state_code is not null").select("state_code").distinct()
    return states.join(found, "state_code", "left").fillna(0, ["months", "arrivals"])
