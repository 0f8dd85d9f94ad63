"""Silver dimensions: calendar, movies, venues, customers and pass catalogues.

Each builder is a pure function from DataFrames to a DataFrame. Attributes
are aggregated per natural key in a single ``groupBy``; "latest row" picks use
``max_by`` so the choice is made in the partial (map-side) aggregate and a
heavy customer or venue never funnels all its rows through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.customer_rules import age_group, age_number, loyalty_tier
from .running import Distinct, Stats

OPEN_END = dt.date(9999, 12, 31)

# ---------------------------------------------------------------- calendar


def calendar_days(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Calendar, fiscal (April start, named by starting year) and holiday
    attributes. A date listed under several holiday names takes the smallest
    name, so a day never yields two rows.
    """
    n = calendar_days(start, end)
    days = spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    cal = days.select(
        X.yyyymmdd(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        X.day_of_week0(d).alias("day_of_week"),
        X.weekday_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        X.month_name(d).alias("month_name"),
        X.month_name(d).alias("month_short"),
        F.date_format(d, "MMM-yyyy").alias("month_year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string")).alias("quarter_year"),
        F.year(d).alias("year"),
        X.fiscal_year(d).alias("fiscal_year"),
        X.fiscal_quarter(d).alias("fiscal_quarter"),
        X.fiscal_quarter_label(d).alias("fiscal_quarter_year"),
    )
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False)).withColumn("holiday_name", F.lit(None).cast("string"))
    names = (
        holidays.filter(F.col("holiday_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("holiday_date").alias("full_date"))
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
    return cal.join(names, "full_date", "left").select(
        *[c for c in cal.columns],
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


# ---------------------------------------------------------------- movies


MOVIE_STATS = Stats(
    "movie_id",
    {
        "genre": ("max", "genre"),
        "language": ("max", "language"),
        "duration_minutes": ("max", "duration_minutes"),
        "rating": ("max", "rating"),
        "primary_venue_id": ("max", "venue_id"),
        "primary_venue_name": ("max", "venue_name"),
        "primary_venue_city": ("max", "venue_city"),
        "ticket_type_sample": ("max", "ticket_type"),
        "first_booking_date": ("min", "booking_date"),
        "last_booking_date": ("max", "booking_date"),
        "total_revenue": ("sum", "total_amount"),
    },
    {"total_bookings": Distinct("booking_id")},
    apart=True,
)


def movie_rows(bronze: DataFrame) -> DataFrame:
    """Movie and movie-snack bookings with a title."""
    cat = X.trimmed("booking_category")
    return bronze.filter(cat.isin(X.MOVIE_CATEGORY, X.SNACK_CATEGORY) & X.present("event_name")).select(
        X.trimmed("event_name").alias("movie_id"),
        X.trimmed("genre").alias("genre"),
        X.trimmed("language").alias("language"),
        F.col("duration_minutes"),
        X.trimmed("certification").alias("rating"),
        X.trimmed("venue_id").alias("venue_id"),
        X.trimmed("venue_name").alias("venue_name"),
        X.trimmed("venue_city").alias("venue_city"),
        X.trimmed("ticket_type").alias("ticket_type"),
        X.trimmed("user_id").alias("customer_id"),
        "booking_id",
        "booking_date",
        "total_amount",
    )


def dim_movie(bronze: DataFrame) -> DataFrame:
    """One row per trimmed title of movie and movie-snack bookings."""
    return finish_movies(MOVIE_STATS.of(movie_rows(bronze)))


def finish_movies(agg: DataFrame) -> DataFrame:
    return agg.select(
        "movie_id",
        F.col("movie_id").alias("movie_title"),
        "genre",
        "language",
        "duration_minutes",
        "rating",
        "primary_venue_id",
        "primary_venue_name",
        "primary_venue_city",
        "ticket_type_sample",
        "total_bookings",
        "first_booking_date",
        "last_booking_date",
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.money(X.ratio("total_revenue", "total_bookings")).alias("avg_revenue_per_booking"),
        X.surrogate_key("movie_id").alias("movie_key"),
    )


# ---------------------------------------------------------------- venues

VENUE_COLUMNS = (
    "venue_id", "venue_name", "venue_type", "venue_city", "venue_state", "venue_country", "venue_capacity",
    "total_screens", "seating_sections", "latitude", "longitude", "venue_categories", "pricing_tier",
    "venue_rating", "total_reviews", "supports_pass_dining", "supports_pass_movies", "supports_pass_snacks",
    "total_bookings", "unique_customers", "first_booking_date", "last_booking_date", "total_revenue",
    "avg_booking_value", "venue_key",
)


VENUE_STATS = Stats(
    "venue_id",
    {
        **{c: ("max", c) for c in ("venue_name", "venue_type", "venue_city", "venue_state", "venue_country", "venue_capacity", "pricing_tier")},
        "seating_sections": ("set", "seating_section"),
        "venue_categories": ("set", "booking_category"),
        "lat_sum": ("sum", "latitude"),
        "lat_n": ("count", "latitude"),
        "lon_sum": ("sum", "longitude"),
        "lon_n": ("count", "longitude"),
        "rating_sum": ("sum", "rating"),
        "rating_n": ("count", "rating"),
        "supports_pass_dining": ("any", "coalesce(pass_dining_voucher > 0, false)"),
        "supports_pass_movies": ("any", "coalesce(pass_ticket_discount > 0, false)"),
        "supports_pass_snacks": ("any", "coalesce(pass_snack_discount > 0, false)"),
        "first_booking_date": ("min", "booking_date"),
        "last_booking_date": ("max", "booking_date"),
        "total_revenue": ("sum", "total_amount"),
        "amount_n": ("count", "total_amount"),
    },
    {
        "total_screens": Distinct("screen_number"),
        "total_reviews": Distinct("booking_id", "rating IS NOT NULL"),
        "total_bookings": Distinct("booking_id"),
        "unique_customers": Distinct("customer_id"),
    },
    apart=True,
)


def venue_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(X.present("venue_id")).select(
        X.trimmed("venue_id").alias("venue_id"),
        X.trimmed("venue_name").alias("venue_name"),
        X.trimmed("venue_type").alias("venue_type"),
        X.trimmed("venue_city").alias("venue_city"),
        X.trimmed("venue_state").alias("venue_state"),
        X.trimmed("user_country").alias("venue_country"),
        X.trimmed("venue_pricing_tier").alias("pricing_tier"),
        X.trimmed("seating_section").alias("seating_section"),
        X.trimmed("booking_category").alias("booking_category"),
        X.trimmed("user_id").alias("customer_id"),
        "venue_capacity", "screen_number", "latitude", "longitude", "rating", "booking_id", "booking_date",
        "total_amount", "pass_dining_voucher", "pass_ticket_discount", "pass_snack_discount",
    )


def dim_venue(bronze: DataFrame) -> DataFrame:
    """One row per trimmed venue id: greatest attributes, offerings, flags and totals."""
    return finish_venues(VENUE_STATS.of(venue_rows(bronze)))


def finish_venues(agg: DataFrame) -> DataFrame:
    agg = agg.withColumns({c: F.array_join(F.array_sort(c), ", ") for c in ("seating_sections", "venue_categories")})
    return agg.select(
        "venue_id", "venue_name", "venue_type", "venue_city", "venue_state", "venue_country",
        F.col("venue_capacity").cast("bigint").alias("venue_capacity"),
        "total_screens", "seating_sections",
        X.ratio("lat_sum", "lat_n", 6).cast("decimal(10,6)").alias("latitude"),
        X.ratio("lon_sum", "lon_n", 6).cast("decimal(10,6)").alias("longitude"),
        "venue_categories", "pricing_tier",
        X.ratio("rating_sum", "rating_n", 1).cast("decimal(3,1)").alias("venue_rating"),
        "total_reviews", "supports_pass_dining", "supports_pass_movies", "supports_pass_snacks",
        "total_bookings", "unique_customers", "first_booking_date", "last_booking_date",
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.money(X.ratio("total_revenue", "amount_n")).alias("avg_booking_value"),
        X.surrogate_key("venue_id").alias("venue_key"),
    )


# ---------------------------------------------------------------- customers

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "customer_email", "customer_phone", "customer_gender", "age", "age_group",
    "customer_city", "user_state", "user_country", "user_signup_date", "user_segment", "loyalty_tier",
    "user_lifetime_value", "preferred_category", "has_pass_subscription", "version_number", "effective_date",
    "expiry_date", "is_current", "change_reason", "source_file", "customer_key",
)

# Attribute columns taken from a customer's chosen row: output name and bronze column (trimmed or not).
_CUSTOMER_ATTRS = (
    ("customer_name", "customer_name", True),
    ("customer_email", "user_email", True),
    ("customer_phone", "user_phone", True),
    ("customer_gender", "customer_gender", True),
    ("age_text", "age", True),
    ("customer_city", "customer_city", True),
    ("user_state", "user_state", True),
    ("user_country", "user_country", True),
    ("user_signup_date", "user_signup_date", False),
    ("user_segment", "user_segment", True),
    ("user_lifetime_value", "user_lifetime_value", False),
    ("preferred_category", "preferred_category", True),
    ("source_file", "source_file", False),
)
_ATTR_NAMES = tuple(name for name, _, _ in _CUSTOMER_ATTRS)


def customer_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a customer id, projected to what the customer dimension needs."""
    return bronze.filter(X.present("user_id")).select(
        X.trimmed("user_id").alias("customer_id"),
        *[(X.trimmed(c) if trim else F.col(c)).alias(n) for n, c, trim in _CUSTOMER_ATTRS],
        "booking_id",
        X.trimmed("booking_id").alias("booking_order_id"),
        "booking_date",
        "loaded_at",
        "pass_subscription_id",
    )


#: Latest row: booking date, then load time, then booking id; remaining ties
#: (equal keys, different content) go to the greatest attribute values, so the
#: pick never depends on the order rows arrive in.
_LATEST_ORDER = ("booking_date", "loaded_at", "booking_order_id", *_ATTR_NAMES)


def finish_customers(df: DataFrame, change_reason: str) -> DataFrame:
    """Attach derived columns to one aggregated row per customer."""
    return df.select(
        "customer_id",
        *[F.col(f"latest.{n}").alias(n) for n in _ATTR_NAMES if n != "age_text"],
        age_number(F.col("latest.age_text")).alias("age"),
        "bookings",
        "has_pass_subscription",
        "effective_date",
    ).select(
        "customer_id", "customer_name", "customer_email", "customer_phone", "customer_gender", "age",
        age_group("age").alias("age_group"),
        "customer_city", "user_state", "user_country", "user_signup_date", "user_segment",
        loyalty_tier("user_lifetime_value", "bookings").alias("loyalty_tier"),
        "user_lifetime_value", "preferred_category", "has_pass_subscription",
        F.lit(1).alias("version_number"),
        "effective_date",
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.lit(change_reason).alias("change_reason"),
        "source_file",
        X.surrogate_key("customer_id").alias("customer_key"),
    )


CUSTOMER_STATS = Stats(
    "customer_id",
    {
        "latest": ("max", f"struct({', '.join(_LATEST_ORDER)})"),
        "has_pass_subscription": ("any", "pass_subscription_id IS NOT NULL"),
        "effective_date": ("min", "booking_date"),
    },
    {"bookings": Distinct("booking_id")},
    apart=True,
)


def dim_customer_initial(bronze: DataFrame) -> DataFrame:
    """Backfill: one current version per customer from all bronze rows.

    Attributes come from the customer's latest row (booking date, then load
    time, then booking id); the tier uses that row's lifetime value and the
    customer's distinct booking count.
    """
    return finish_customers(CUSTOMER_STATS.of(customer_rows(bronze)), "INITIAL_LOAD")


def new_customers_from_batch(batch: DataFrame) -> DataFrame:
    """Candidate dimension rows for every customer in a batch of bronze rows.

    The chosen row is the customer's latest in the batch. Its pass flag is
    true only when a batch row sharing its booking date, file and attributes
    carries a pass id; bookings count the customer's distinct batch bookings;
    the row is effective from its own booking date.
    """
    rows = customer_rows(batch)
    group_keys = ("customer_id", *_ATTR_NAMES, "booking_date")
    groups = rows.groupBy(*group_keys).agg(
        F.bool_or(F.col("pass_subscription_id").isNotNull()).alias("group_has_pass"),
        F.max(F.struct(*_LATEST_ORDER)).alias("group_latest"),
    )
    counts = rows.groupBy("customer_id").agg(F.count_distinct("booking_id").alias("bookings"))
    picked = groups.groupBy("customer_id").agg(
        F.max_by(F.struct(*_ATTR_NAMES, "booking_date", "group_has_pass"), F.col("group_latest")).alias("latest")
    )  # group_latest ends with the group's attributes, so equal keys still order deterministically
    staged = picked.join(counts, "customer_id").select(
        "customer_id",
        "latest",
        "bookings",
        F.col("latest.group_has_pass").alias("has_pass_subscription"),
        F.col("latest.booking_date").alias("effective_date"),
    )
    return finish_customers(staged, "NEW_CUSTOMER")


def dim_customer_incremental(dim: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert customers first seen in ``batch``; existing rows never change.

    Returns ``(new_dimension, inserted_rows)``. The insert is an anti-join on
    customer id, so applying the same batch again inserts nothing.
    """
    inserted = new_customers_from_batch(batch).join(dim.select("customer_id"), "customer_id", "left_anti")
    return dim.select(*CUSTOMER_COLUMNS).unionByName(inserted.select(*CUSTOMER_COLUMNS)), inserted


# ---------------------------------------------------------------- pass catalogues


def _apply_keyed_update(base: DataFrame, updates: DataFrame | None, keys: list[str], column: str) -> DataFrame:
    if updates is None:
        return base
    latest = updates.select(*keys, F.col(column).alias("_new")).dropDuplicates(keys)
    return (
        base.join(latest, keys, "left")
        .withColumn(column, F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(column)))
        .drop("_new")
    )


def dim_pass_plan(plans: DataFrame, price_updates: DataFrame | None = None) -> DataFrame:
    """Plan catalogue with a 1..n key ordered by plan id and version.

    ``price_updates`` holds (pass_plan_id, version_number, plan_price); an
    update replaces the price of the matching version and is otherwise ignored.
    The catalogue is a handful of rows, so the global ordering is cheap.
    """
    from pyspark.sql import Window

    updated = _apply_keyed_update(plans, price_updates, ["pass_plan_id", "version_number"], "plan_price")
    w = Window.orderBy("pass_plan_id", "version_number")
    return updated.withColumn("plan_price", F.col("plan_price").cast("decimal(10,2)")).withColumn(
        "pass_plan_key", F.row_number().over(w).cast("bigint")
    )


def dim_pass_benefit_type(types: DataFrame, limit_updates: DataFrame | None = None) -> DataFrame:
    """Benefit catalogue with a 1..n key ordered by benefit type id.

    ``limit_updates`` holds (benefit_type_id, usage_limit).
    """
    from pyspark.sql import Window

    updated = _apply_keyed_update(types, limit_updates, ["benefit_type_id"], "usage_limit")
    w = Window.orderBy("benefit_type_id")
    return updated.withColumn("usage_limit", F.col("usage_limit").cast("int")).withColumn(
        "benefit_type_key", F.row_number().over(w).cast("bigint")
    )
