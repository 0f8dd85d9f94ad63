"""Gold marts over the booking fact.

Every mart aggregates the fact on its own key first (partial aggregation
before the shuffle) and only then attaches dimension attributes, so joins
see one row per key. Windows run only after a reduction to one row per day
or per mart key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.customer_rules import recency_status
from .ranking import with_rank
from .running import Distinct, Stats


def _n() -> F.Column:
    """N: distinct bookings."""
    return F.count_distinct("booking_id")


_DINING = ", ".join(f"'{c}'" for c in X.DINING_CATEGORIES)
#: SQL conditions of the category buckets; any other category is an event, a missing one is in none.
IN_BUCKET = {
    "movie": f"booking_category = '{X.MOVIE_CATEGORY}'",
    "dining": f"booking_category IN ({_DINING})",
    "event": f"booking_category NOT IN ('{X.MOVIE_CATEGORY}', {_DINING})",
}
BUCKET_BOOKINGS = {f"{name}_bookings": Distinct("booking_id", where) for name, where in IN_BUCKET.items()}
BUCKET_REVENUE = {f"{name}_revenue": ("sum", f"CASE WHEN {where} THEN total_amount END") for name, where in IN_BUCKET.items()}


# ---------------------------------------------------------------- customers

CUSTOMER_METRIC_COLUMNS = (
    "customer_id", "customer_name", "customer_gender", "age_group", "customer_city", "user_state", "user_country",
    "loyalty_tier", "user_signup_date", "total_bookings", "movie_bookings", "dining_bookings", "event_bookings",
    "lifetime_revenue", "avg_booking_value", "max_booking_value", "min_booking_value", "total_discounts_received",
    "avg_discount_per_booking", "discount_rate_pct", "first_booking_date", "last_booking_date",
    "customer_tenure_days", "days_since_last_booking", "unique_booking_days", "bookings_per_day",
    "cancelled_bookings", "cancellation_rate_pct", "avg_rating_given", "bookings_with_reviews", "customer_status",
)


#: Per-customer booking figures, independent of ``as_of``.
CUSTOMER_STATS = Stats(
    "customer_id",
    {
        "lifetime_revenue": ("sum", "total_amount"),
        "amount_n": ("count", "total_amount"),
        "max_booking_value": ("max", "total_amount"),
        "min_booking_value": ("min", "total_amount"),
        "total_discounts_received": ("sum", "discount_applied"),
        "discount_n": ("count", "discount_applied"),
        "disc_both": ("sum", "CASE WHEN total_amount IS NOT NULL THEN discount_applied END"),
        "gross_both": ("sum", "total_amount + discount_applied"),
        "first_booking_date": ("min", "booking_date"),
        "last_booking_date": ("max", "booking_date"),
        "rating_sum": ("sum", "rating"),
        "rating_n": ("count", "rating"),
    },
    {
        "total_bookings": Distinct("booking_id"),
        **BUCKET_BOOKINGS,
        "unique_booking_days": Distinct("booking_date"),
        "cancelled_bookings": Distinct("booking_id", "is_cancelled"),
        "bookings_with_reviews": Distinct("booking_id", "rating IS NOT NULL"),
    },
    apart=True,
)


def customer_rows(facts: DataFrame) -> DataFrame:
    return facts.filter(X.present("customer_id"))


def customer_booking_stats(facts: DataFrame) -> DataFrame:
    return CUSTOMER_STATS.of(customer_rows(facts))


def finish_customer_metrics(customers: DataFrame, stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Attach stats to every current customer and derive the ``as_of`` columns."""
    tenure = F.datediff("last_booking_date", "first_booking_date")
    since = F.datediff(F.lit(as_of), F.col("last_booking_date"))
    j = customers.filter(F.col("is_current")).join(stats, "customer_id", "left")
    return j.select(
        "customer_id", "customer_name", "customer_gender", "age_group", "customer_city", "user_state",
        "user_country", "loyalty_tier", "user_signup_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_bookings", "movie_bookings", "dining_bookings", "event_bookings")],
        X.money(F.col("lifetime_revenue")).alias("lifetime_revenue"),
        X.mean_double("lifetime_revenue", "amount_n").alias("avg_booking_value"),
        "max_booking_value",
        "min_booking_value",
        X.money(F.col("total_discounts_received")).alias("total_discounts_received"),
        X.mean_double("total_discounts_received", "discount_n").alias("avg_discount_per_booking"),
        X.pct("disc_both", "gross_both").alias("discount_rate_pct"),
        "first_booking_date",
        "last_booking_date",
        tenure.alias("customer_tenure_days"),
        since.alias("days_since_last_booking"),
        F.coalesce(F.col("unique_booking_days"), F.lit(0)).cast("bigint").alias("unique_booking_days"),
        X.ratio_double("total_bookings", tenure).alias("bookings_per_day"),
        F.coalesce(F.col("cancelled_bookings"), F.lit(0)).cast("bigint").alias("cancelled_bookings"),
        X.pct("cancelled_bookings", "total_bookings").alias("cancellation_rate_pct"),
        X.mean_double("rating_sum", "rating_n").alias("avg_rating_given"),
        F.coalesce(F.col("bookings_with_reviews"), F.lit(0)).cast("bigint").alias("bookings_with_reviews"),
        recency_status(since).alias("customer_status"),
    )


def gold_customer_metrics(customers: DataFrame, facts: DataFrame, as_of: dt.date) -> DataFrame:
    return finish_customer_metrics(customers, customer_booking_stats(facts), as_of)


# ---------------------------------------------------------------- daily revenue

REVENUE_DAILY_COLUMNS = (
    "booking_date", "year", "quarter", "month", "month_name", "week_of_year", "day_of_month", "day_name",
    "is_weekend", "is_holiday", "total_revenue", "avg_booking_value", "total_discounts", "total_convenience_fees",
    "total_bookings", "unique_customers", "movie_bookings", "dining_bookings", "event_bookings", "movie_revenue",
    "dining_revenue", "event_revenue", "confirmed_bookings", "cancelled_bookings", "cancellation_rate_pct",
    "successful_payments", "failed_payments", "revenue_7day_ma", "revenue_30day_ma",
)
_DAILY_COUNTS = (
    "total_bookings", "unique_customers", "movie_bookings", "dining_bookings", "event_bookings",
    "confirmed_bookings", "cancelled_bookings", "successful_payments", "failed_payments",
)
_DAILY_SUMS = (
    "total_revenue", "total_discounts", "total_convenience_fees", "movie_revenue", "dining_revenue", "event_revenue",
)


#: Figures per booking date.
DAILY_STATS = Stats(
    "booking_date",
    {
        "total_revenue": ("sum", "total_amount"),
        "amount_n": ("count", "total_amount"),
        "total_discounts": ("sum", "discount_applied"),
        "total_convenience_fees": ("sum", "convenience_fee"),
        **BUCKET_REVENUE,
    },
    {
        "total_bookings": Distinct("booking_id"),
        "unique_customers": Distinct("customer_id"),
        **BUCKET_BOOKINGS,
        "confirmed_bookings": Distinct("booking_id", "booking_status = 'CONFIRMED'"),
        "cancelled_bookings": Distinct("booking_id", "is_cancelled"),
        "successful_payments": Distinct("booking_id", "payment_status = 'SUCCESS'"),
        "failed_payments": Distinct("booking_id", "payment_status = 'FAILED'"),
    },
)


def calendar_rows(facts: DataFrame) -> DataFrame:
    """Bookings on days that the calendar has."""
    return facts.filter(F.col("booking_date_key").isNotNull())


def daily_revenue_stats(facts: DataFrame) -> DataFrame:
    return DAILY_STATS.of(calendar_rows(facts))


def revenue_days(calendar: DataFrame, first_day, as_of: dt.date) -> DataFrame:
    return calendar.filter((F.col("full_date") >= first_day) & (F.col("full_date") <= F.lit(as_of)))


def _zero_if_empty(c):
    """0 on calendar days without bookings; the computed value otherwise."""
    return F.when(F.col("booking_date").isNull(), F.lit(0)).otherwise(c)


def finish_revenue_daily(days: DataFrame, stats: DataFrame) -> DataFrame:
    """Zero-fill calendar days, then add trailing moving averages.

    The moving-average window has no partition key, so it runs after the
    reduction to one row per day, where the whole series is a few thousand rows.
    """
    j = days.join(stats, days["full_date"] == stats["booking_date"], "left")
    filled = j.select(
        F.col("full_date").alias("booking_date"),
        "year", "quarter", "month", "month_name", "week_of_year", "day_of_month", "day_name", "is_weekend",
        "is_holiday",
        *[X.money(_zero_if_empty(F.col(c))).alias(c) for c in _DAILY_SUMS],
        X.money(_zero_if_empty(X.ratio("total_revenue", "amount_n"))).alias("avg_booking_value"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _DAILY_COUNTS],
        _zero_if_empty(X.pct("cancelled_bookings", "total_bookings")).alias("cancellation_rate_pct"),
    )
    w7 = Window.orderBy("booking_date").rowsBetween(-6, 0)
    w30 = Window.orderBy("booking_date").rowsBetween(-29, 0)
    rev = F.col("total_revenue")
    out = filled.withColumn(
        "revenue_7day_ma", X.mean_double(F.sum(rev).over(w7), F.count(rev).over(w7))
    ).withColumn("revenue_30day_ma", X.mean_double(F.sum(rev).over(w30), F.count(rev).over(w30)))
    return out.select(*REVENUE_DAILY_COLUMNS)


def gold_revenue_daily(calendar: DataFrame, facts: DataFrame, as_of: dt.date, cal_start, cal_end) -> DataFrame:
    """Every calendar day from the first booking to ``as_of``."""
    first_day = facts.select(F.min("booking_date")).scalar()
    days = revenue_days(calendar, first_day, as_of)
    return finish_revenue_daily(days, daily_revenue_stats(facts))


# ---------------------------------------------------------------- venues

VENUE_PERFORMANCE_COLUMNS = (
    "venue_id", "venue_name", "venue_type", "venue_city", "venue_capacity", "venue_rating", "venue_total_reviews",
    "total_bookings", "unique_customers", "days_with_bookings", "bookings_per_customer", "total_revenue",
    "avg_booking_value", "revenue_per_booking", "total_tickets_sold", "avg_tickets_per_booking",
    "avg_capacity_utilization_pct", "movie_bookings", "dining_bookings", "event_bookings", "movie_revenue",
    "dining_revenue", "event_revenue", "first_booking_date", "last_booking_date", "days_active",
    "days_since_last_booking", "avg_customer_rating", "bookings_with_ratings", "high_rating_pct",
    "cancelled_bookings", "cancellation_rate_pct", "pass_bookings", "pass_revenue", "pass_penetration_pct",
    "venue_status",
)


#: Booking figures per venue.
VENUE_STATS = Stats(
    "venue_id",
    {
        "total_revenue": ("sum", "total_amount"),
        "amount_n": ("count", "total_amount"),
        "total_tickets_sold": ("sum", "quantity"),
        **BUCKET_REVENUE,
        "first_booking_date": ("min", "booking_date"),
        "last_booking_date": ("max", "booking_date"),
        "rating_sum": ("sum", "rating"),
        "rating_n": ("count", "rating"),
        "pass_revenue": ("sum", "CASE WHEN has_pass_benefit THEN total_amount END"),
    },
    {
        "total_bookings": Distinct("booking_id"),
        "unique_customers": Distinct("customer_id"),
        "days_with_bookings": Distinct("booking_date"),
        **BUCKET_BOOKINGS,
        "bookings_with_ratings": Distinct("booking_id", "rating IS NOT NULL"),
        "high_rated": Distinct("booking_id", "rating >= 4"),
        "cancelled_bookings": Distinct("booking_id", "is_cancelled"),
        "pass_bookings": Distinct("booking_id", "has_pass_benefit"),
    },
    apart=True,
)


def venue_rows(facts: DataFrame) -> DataFrame:
    return facts.filter(X.present("venue_id"))


def venue_booking_stats(facts: DataFrame) -> DataFrame:
    return VENUE_STATS.of(venue_rows(facts))


VENUE_ATTRS = ("venue_id", "venue_name", "venue_type", "venue_city", "venue_capacity", "venue_rating", "total_reviews")


def finish_venue_performance(venues: DataFrame, stats: DataFrame, as_of: dt.date) -> DataFrame:
    j = venues.select(*VENUE_ATTRS).join(stats, "venue_id", "left")
    n = F.coalesce(F.col("total_bookings"), F.lit(0))
    cap = F.col("venue_capacity")
    util = F.when(
        (cap > 0) & (F.col("days_with_bookings") > 0),
        X.cap_100(X.pct("total_tickets_sold", cap * F.col("days_with_bookings"))),
    )
    since = F.datediff(F.lit(as_of), F.col("last_booking_date"))
    status = (
        F.when(n == 0, F.lit("No Bookings"))
        .when(since <= 30, F.lit("Active"))
        .when(since <= 90, F.lit("Low Activity"))
        .otherwise(F.lit("Inactive"))
    )
    return j.select(
        "venue_id", "venue_name", "venue_type", "venue_city", "venue_capacity", "venue_rating",
        F.col("total_reviews").alias("venue_total_reviews"),
        n.cast("bigint").alias("total_bookings"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.col("days_with_bookings"), F.lit(0)).cast("bigint").alias("days_with_bookings"),
        X.ratio_double("total_bookings", "unique_customers").alias("bookings_per_customer"),
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.money(X.ratio("total_revenue", "amount_n")).alias("avg_booking_value"),
        X.money(X.ratio("total_revenue", "total_bookings")).alias("revenue_per_booking"),
        F.col("total_tickets_sold").cast("bigint").alias("total_tickets_sold"),
        X.ratio_double("total_tickets_sold", "total_bookings").alias("avg_tickets_per_booking"),
        util.alias("avg_capacity_utilization_pct"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("movie_bookings", "dining_bookings", "event_bookings")],
        *[X.money(F.col(c)).alias(c) for c in ("movie_revenue", "dining_revenue", "event_revenue")],
        "first_booking_date",
        "last_booking_date",
        F.datediff("last_booking_date", "first_booking_date").alias("days_active"),
        since.alias("days_since_last_booking"),
        X.ratio_double("rating_sum", "rating_n").alias("avg_customer_rating"),
        F.coalesce(F.col("bookings_with_ratings"), F.lit(0)).cast("bigint").alias("bookings_with_ratings"),
        X.pct("high_rated", "bookings_with_ratings").alias("high_rating_pct"),
        F.coalesce(F.col("cancelled_bookings"), F.lit(0)).cast("bigint").alias("cancelled_bookings"),
        X.pct("cancelled_bookings", "total_bookings").alias("cancellation_rate_pct"),
        F.coalesce(F.col("pass_bookings"), F.lit(0)).cast("bigint").alias("pass_bookings"),
        X.money(F.col("pass_revenue")).alias("pass_revenue"),
        X.pct("pass_bookings", "total_bookings").alias("pass_penetration_pct"),
        status.alias("venue_status"),
    )


def gold_venue_performance(venues: DataFrame, facts: DataFrame, as_of: dt.date) -> DataFrame:
    return finish_venue_performance(venues, venue_booking_stats(facts), as_of)


# ---------------------------------------------------------------- movies

MOVIE_ANALYTICS_COLUMNS = (
    "movie_id", "movie_title", "language", "genre", "movie_certification", "duration_minutes", "total_bookings",
    "unique_customers", "total_tickets_sold", "total_revenue", "avg_booking_value", "max_booking_value",
    "male_bookings", "female_bookings", "age_18_25_bookings", "age_26_35_bookings", "age_36_45_bookings",
    "cities_with_bookings", "avg_customer_rating", "highly_rated_bookings", "high_rating_pct",
    "first_booking_date", "last_booking_date", "days_in_theaters",
)


def gold_movie_analytics(movies: DataFrame, facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Ticket bookings (category exactly Movies) per title of the movie dimension."""
    rows = facts.filter((F.col("booking_category") == X.MOVIE_CATEGORY) & F.col("movie_id").isNotNull())
    cust = customers.filter(F.col("is_current")).select(
        "customer_id",
        F.col("customer_gender").alias("c_gender"),
        F.col("age_group").alias("c_age_group"),
        F.col("customer_city").alias("c_city"),
    )
    rows = rows.join(cust, "customer_id", "left")
    g = F.col("c_gender")
    a = F.col("c_age_group")
    fl = X.Flags()
    aggs = [
        _n().alias("total_bookings"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_tickets_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("amount_n"),
        F.max("total_amount").alias("max_booking_value"),
        fl.count_distinct("booking_id", g == "Male", "male").alias("male_bookings"),
        fl.count_distinct("booking_id", g == "Female", "female").alias("female_bookings"),
        fl.count_distinct("booking_id", a == "18-25", "a18").alias("age_18_25_bookings"),
        fl.count_distinct("booking_id", a == "26-35", "a26").alias("age_26_35_bookings"),
        fl.count_distinct("booking_id", a == "36-45", "a36").alias("age_36_45_bookings"),
        F.count_distinct("c_city").alias("cities_with_bookings"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        fl.count_distinct("booking_id", F.col("rating") >= 4, "high").alias("highly_rated_bookings"),
        fl.count_distinct("booking_id", F.col("rating").isNotNull(), "rated").alias("rated_bookings"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    ]
    stats = fl.apply(rows).groupBy("movie_id").agg(*aggs)
    attrs = movies.select("movie_id", "movie_title", "language", "genre", "rating", "duration_minutes")
    j = stats.join(attrs, "movie_id")
    return j.select(
        "movie_id", "movie_title", "language", "genre",
        F.col("rating").alias("movie_certification"),
        "duration_minutes", "total_bookings", "unique_customers",
        F.col("total_tickets_sold").cast("bigint").alias("total_tickets_sold"),
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.money(X.ratio("total_revenue", "amount_n")).alias("avg_booking_value"),
        "max_booking_value", "male_bookings", "female_bookings", "age_18_25_bookings", "age_26_35_bookings",
        "age_36_45_bookings", "cities_with_bookings",
        X.ratio("rating_sum", "rating_n", 1).cast("decimal(3,1)").alias("avg_customer_rating"),
        "highly_rated_bookings",
        X.pct("highly_rated_bookings", "rated_bookings").alias("high_rating_pct"),
        "first_booking_date", "last_booking_date",
        F.datediff("last_booking_date", "first_booking_date").alias("days_in_theaters"),
    )


# ---------------------------------------------------------------- trends

TREND_KEYS = (
    "year", "month", "month_name", "week_of_year", "day_name", "is_weekend", "booking_category", "customer_gender",
    "age_group", "loyalty_tier", "customer_city",
)


def gold_booking_trends(facts: DataFrame, calendar: DataFrame, customers: DataFrame, cal_start, cal_end) -> DataFrame:
    """Bookings by calendar period, weekday, bucket and customer demographics."""
    cal = calendar.select(
        "full_date", "year", "month", "month_name", "week_of_year", "day_name", "is_weekend"
    )
    cust = customers.filter(F.col("is_current")).select(
        "customer_id", "customer_gender", "age_group", "loyalty_tier", "customer_city"
    )
    rows = (
        facts.select(
            "booking_id", "booking_date", "customer_id", "total_amount", "quantity",
            X.trend_bucket("booking_category").alias("booking_category"),
        )
        .join(cal, F.col("booking_date") == F.col("full_date"))
    )
    rows = rows.join(cust, "customer_id")
    stats = rows.groupBy(*TREND_KEYS).agg(
        _n().alias("total_bookings"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("amount_n"),
        F.sum("quantity").alias("total_tickets"),
    )
    return stats.select(
        *TREND_KEYS,
        "total_bookings",
        "unique_customers",
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.money(X.ratio("total_revenue", "amount_n")).alias("avg_booking_value"),
        F.col("total_tickets").cast("bigint").alias("total_tickets"),
        X.ratio_double("total_bookings", "unique_customers").alias("bookings_per_customer"),
    )


# ---------------------------------------------------------------- cohorts

COHORT_COLUMNS = (
    "cohort_month", "cohort_year", "cohort_month_name", "activity_month", "months_since_first", "cohort_size",
    "active_customers", "total_bookings", "total_revenue", "retention_rate_pct", "bookings_per_customer",
    "revenue_per_customer",
)


def gold_customer_cohorts(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers by month of first booking, tracked by month of activity.

    The first booking per customer is an aggregate (partial-aggregated, so a
    heavy customer is no hot spot), joined back to the rows; the cohort size
    is read from each cohort's offset-0 row with a window over the small
    cohort-by-month result.
    """
    rows = facts.filter(X.present("customer_id"))
    # Membership is checked on the one-row-per-customer aggregate, not on booking rows.
    firsts = (
        rows.groupBy("customer_id")
        .agg(F.trunc(F.min("booking_date"), "month").alias("cohort_month"))
        .join(customers.filter(F.col("is_current")).select("customer_id"), "customer_id", "left_semi")
    )
    act = rows.select(
        "customer_id", "booking_id", "total_amount", F.trunc("booking_date", "month").alias("activity_month")
    )
    act = act.join(firsts, "customer_id")
    stats = act.groupBy("cohort_month", "activity_month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        _n().alias("total_bookings"),
        F.sum("total_amount").alias("total_revenue"),
    )
    offset = X.whole_months_between("activity_month", "cohort_month")
    w = Window.partitionBy("cohort_month").orderBy("months_since_first")
    out = stats.withColumn("months_since_first", offset).withColumn(
        "cohort_size", F.first(F.when(F.col("months_since_first") == 0, F.col("active_customers")), True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    )
    return out.select(
        "cohort_month",
        F.year("cohort_month").alias("cohort_year"),
        X.month_name("cohort_month").alias("cohort_month_name"),
        "activity_month",
        "months_since_first",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        "active_customers",
        "total_bookings",
        X.money(F.col("total_revenue")).alias("total_revenue"),
        X.pct("active_customers", "cohort_size").alias("retention_rate_pct"),
        X.ratio_double("total_bookings", "active_customers").alias("bookings_per_customer"),
        X.money(X.ratio("total_revenue", "active_customers")).alias("revenue_per_customer"),
    )


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Customer-weighted retention by months since first booking."""
    return (
        cohorts.groupBy("months_since_first")
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.sum("active_customers").alias("customers_retained"),
            F.sum("cohort_size").alias("customers_in_cohorts"),
        )
        .select(
            "months_since_first", "cohorts",
            F.col("customers_retained").cast("bigint").alias("customers_retained"),
            F.col("customers_in_cohorts").cast("bigint").alias("customers_in_cohorts"),
            X.pct("customers_retained", "customers_in_cohorts").alias("weighted_retention_pct"),
        )
    )


# ---------------------------------------------------------------- venue daily and rankings


def gold_venue_daily_metrics(venues: DataFrame, facts: DataFrame) -> DataFrame:
    """Per venue and booking day: bookings, customers, revenue, tickets and utilisation."""
    stats = (
        facts.filter(X.present("venue_id"))
        .groupBy("venue_id", "booking_date")
        .agg(
            _n().alias("total_bookings"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("quantity").alias("tickets_sold"),
        )
    )
    cap = venues.select("venue_id", "venue_capacity")
    j = stats.join(cap, "venue_id", "left")
    c = F.col("venue_capacity")
    return j.select(
        "venue_id", "booking_date", "total_bookings", "unique_customers",
        X.money(F.col("total_revenue")).alias("total_revenue"),
        F.col("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.when(c > 0, X.cap_100(X.pct("tickets_sold", c))).alias("capacity_utilization_pct"),
    )


def venue_utilization_trend(venue_daily: DataFrame, venues: DataFrame, days: int = 7) -> DataFrame:
    """Per venue and booking day, tickets over the trailing ``days`` calendar days against capacity.

    The window is a range over calendar days on one row per venue and day,
    so even a venue holding a large share of all bookings has at most one
    row per day in it.
    """
    cap = venues.select("venue_id", "venue_capacity")
    day_no = F.datediff(F.col("booking_date"), F.lit("1970-01-01"))
    w = Window.partitionBy("venue_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    j = venue_daily.join(cap, "venue_id", "left")
    tickets = F.sum("tickets_sold").over(w)
    c = F.col("venue_capacity")
    return j.select(
        "venue_id",
        "booking_date",
        tickets.cast("bigint").alias("tickets_trailing"),
        F.count(F.lit(1)).over(w).alias("active_days_trailing"),
        F.when(c > 0, X.cap_100(X.pct(tickets, c * F.lit(days)))).alias("utilization_trailing_pct"),
    )


def venue_revenue_rank(venue_performance: DataFrame) -> DataFrame:
    """Rank venues by revenue, overall and within their city (ties share a rank)."""
    v = venue_performance.filter(F.col("total_revenue").isNotNull()).select("venue_id", "venue_city", "total_revenue")
    city = Window.partitionBy("venue_city").orderBy(F.col("total_revenue").desc())
    return with_rank(v, "total_revenue", "revenue_rank").select(
        "venue_id", "venue_city", "total_revenue", "revenue_rank",
        F.rank().over(city).cast("int").alias("city_rank"),
    )


def movie_booking_rank(movie_analytics: DataFrame) -> DataFrame:
    """Rank titles by bookings, overall and within genre (ties share a rank)."""
    genre = Window.partitionBy("genre").orderBy(F.col("total_bookings").desc())
    return with_rank(movie_analytics, "total_bookings", "booking_rank").select(
        "movie_id", "genre", "total_bookings", "total_revenue", "booking_rank",
        F.rank().over(genre).cast("int").alias("genre_rank"),
    )
