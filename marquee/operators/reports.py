"""Reports over the silver and gold tables: venue profiling and business views.

Each report is a small aggregate over a dimension, a fact or a mart. Ranks
and shares that need a global view run over the already-aggregated result
(a few rows per group key), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from .ranking import with_rank
from ..sources.schema import BRONZE_COLUMNS

# ---------------------------------------------------------------- venue profiling


def venues_by_category_set(venues: DataFrame) -> DataFrame:
    return venues.groupBy("venue_categories").agg(F.count(F.lit(1)).alias("venues"))


def _top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows by ``order`` with a 1..k rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_venues(venues: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_bookings").desc(), F.col("venue_id").asc()]
    return _top_k(venues, k, order).select(
        "rank", "venue_id", "venue_name", "venue_type", "venue_city", "venue_categories", "total_screens",
        "total_bookings", "supports_pass_dining", "supports_pass_movies",
    )


def venue_type_distribution(venues: DataFrame) -> DataFrame:
    return venues.groupBy("venue_type").agg(
        F.count(F.lit(1)).alias("venues"),
        F.sum("total_bookings").cast("bigint").alias("bookings"),
        X.ratio_double(F.sum("venue_rating"), F.count("venue_rating"), 1).alias("avg_rating"),
    )


def venue_city_distribution(venues: DataFrame) -> DataFrame:
    return venues.groupBy("venue_city", "venue_state").agg(
        F.count(F.lit(1)).alias("venues"), F.sum("total_bookings").cast("bigint").alias("bookings")
    )


def venue_pass_support(venues: DataFrame) -> DataFrame:
    return venues.groupBy("venue_type").agg(
        F.count_if("supports_pass_dining").alias("dining_enabled"),
        F.count_if("supports_pass_movies").alias("movies_enabled"),
        F.count_if("supports_pass_snacks").alias("snacks_enabled"),
        F.count(F.lit(1)).alias("total_venues"),
    )


def multi_category_venues(venues: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_bookings").desc(), F.col("venue_id").asc()]
    multi = venues.filter(F.col("venue_categories").contains(","))
    return _top_k(multi, k, order).select("rank", "venue_id", "venue_name", "venue_categories", "total_bookings")


def venue_completeness(venues: DataFrame) -> DataFrame:
    return venues.agg(
        F.count(F.lit(1)).alias("total_venues"),
        F.count_if(F.col("venue_name").isNull()).alias("missing_name"),
        F.count_if(F.col("venue_city").isNull()).alias("missing_city"),
        F.count_if(F.col("venue_type").isNull()).alias("missing_type"),
        F.count_if(F.col("latitude").isNull()).alias("missing_coordinates"),
    )


# ---------------------------------------------------------------- revenue views


def category_revenue_mix(facts: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    rows = facts.filter(F.col("booking_date").between(F.lit(from_date), F.lit(to_date)))
    per = rows.groupBy(X.bucket("booking_category").alias("bucket")).agg(
        F.count_distinct("booking_id").alias("bookings"), F.sum("total_amount").alias("revenue")
    )
    # At most four bucket rows, so the share's window has nothing to shuffle.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select(
        "bucket", "bookings", X.money(F.col("revenue")).alias("revenue"),
        X.pct(F.col("revenue"), total).alias("revenue_share_pct"),
    )


def day_of_week_patterns(facts: DataFrame) -> DataFrame:
    d = F.col("booking_date")
    per = facts.groupBy(X.day_of_week0(d).alias("day_of_week"), X.bucket("booking_category").alias("bucket")).agg(
        F.first(X.weekday_name(d)).alias("day_name"),
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("booking_date").alias("active_days"),
    )
    return per.filter(F.col("day_of_week").isNotNull()).select(
        "day_of_week", "bucket", "day_name", "bookings", X.money(F.col("revenue")).alias("revenue"), "active_days",
        X.ratio_double("bookings", "active_days").alias("bookings_per_active_day"),
    )


def fiscal_quarter_revenue(facts: DataFrame) -> DataFrame:
    d = F.col("booking_date")
    per = facts.groupBy(X.fiscal_year(d).alias("fiscal_year"), X.fiscal_quarter(d).alias("fiscal_quarter")).agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct(F.when(X.present("customer_id"), F.col("customer_id"))).alias("customers"),
        F.sum("total_amount").alias("revenue"),
        X.sum_if("total_amount", F.col("has_pass_benefit")).alias("pass_revenue"),
    )
    return per.filter(F.col("fiscal_year").isNotNull()).select(
        "fiscal_year", "fiscal_quarter",
        F.concat(F.lit("FQ"), F.col("fiscal_quarter").cast("string"), F.lit("-FY"), F.col("fiscal_year").cast("string"))
        .alias("fiscal_quarter_year"),
        "bookings", "customers",
        X.money(F.col("revenue")).alias("revenue"),
        X.money(F.col("pass_revenue")).alias("pass_revenue"),
        X.pct("pass_revenue", "revenue").alias("pass_share_pct"),
    )


def holiday_revenue_lift(revenue_daily: DataFrame) -> DataFrame:
    per = revenue_daily.groupBy("is_holiday", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_revenue").alias("rev_sum"),
        F.sum("total_bookings").alias("book_sum"),
    )
    base_mean = X.exact_quotient("rev_sum", "days")
    is_base = (~F.col("is_holiday")) & (~F.col("is_weekend"))
    # At most four groups; the baseline is read with an unpartitioned window over them.
    baseline = F.max(F.when(is_base, base_mean)).over(Window.partitionBy())
    lift = F.round(
        F.try_divide(base_mean * F.lit(100), F.when(baseline != 0, baseline)) - F.lit(100), 2
    ).cast("double")
    return per.select(
        "is_holiday", "is_weekend", "days",
        X.mean_double("rev_sum", "days").alias("avg_daily_revenue"),
        X.mean_double("book_sum", "days").alias("avg_daily_bookings"),
        lift.alias("lift_pct"),
    )


# ---------------------------------------------------------------- customers


def customer_rfm_scores(customer_metrics: DataFrame) -> DataFrame:
    """Customers with bookings, scored 1 to 5 (best) by recency, frequency and money.

    A score is five times the share of customers who are no better, rounded
    up, so equal values get equal scores.
    """
    c = customer_metrics.filter(F.col("total_bookings") > 0).select(
        "customer_id",
        F.col("days_since_last_booking").alias("recency_days"),
        F.col("total_bookings").alias("frequency"),
        X.money(F.coalesce("lifetime_revenue", F.lit(0))).alias("monetary"),
        # Fewer days are better, and no known day is worst.
        F.coalesce(-F.col("days_since_last_booking"), F.lit(-(2**31) + 1)).alias("recency"),
    )
    n = c.agg(F.count(F.lit(1))).scalar()
    out = c
    for measure, name in (("recency", "recency_score"), ("frequency", "frequency_score"), ("monetary", "monetary_score")):
        out = with_rank(out, measure, name)
        out = out.withColumn(name, F.ceil(5 * (n - F.col(name) + 1) / n).cast("int"))
    scores = ("recency_score", "frequency_score", "monetary_score")
    return out.select("customer_id", "recency_days", "frequency", "monetary", *scores, F.concat(*scores).alias("rfm_cell"))


def customer_status_distribution(customer_metrics: DataFrame) -> DataFrame:
    per = customer_metrics.groupBy("customer_status", "loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_revenue").alias("revenue")
    )
    return per.select(
        "customer_status", "loyalty_tier", "customers",
        X.money(F.col("revenue")).alias("revenue"),
        X.money(X.ratio("revenue", "customers")).alias("avg_revenue_per_customer"),
    )


def lifetime_value_histogram(customer_metrics: DataFrame, bin_width: float = 1000.0) -> DataFrame:
    width = F.lit(bin_width).cast("decimal(20,2)")
    v = F.col("lifetime_revenue")
    start = (F.floor(v / width) * width).cast("decimal(20,2)")
    return (
        customer_metrics.filter(v.isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("customers"), X.money(F.sum(v)).alias("revenue"))
    )


def genre_popularity(movie_analytics: DataFrame) -> DataFrame:
    return movie_analytics.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("total_bookings").cast("bigint").alias("bookings"),
        F.sum("total_tickets_sold").cast("bigint").alias("tickets"),
        X.money(F.sum("total_revenue")).alias("revenue"),
        X.ratio_double(F.sum("avg_customer_rating"), F.count("avg_customer_rating")).alias("avg_title_rating"),
    )


# ---------------------------------------------------------------- data quality reports


def duplicate_bookings_report(bronze: DataFrame) -> DataFrame:
    """Booking ids on two or more bronze rows, split into exact repeats and versions.

    Rows travel as a fingerprint of all their columns, beside the few that the
    report shows. Ids are counted first, and only rows of repeated ids reach
    the distinct counts.
    """
    keyed = bronze.filter(X.present("booking_id")).select(
        X.trimmed("booking_id").alias("bid"), X.fingerprint(*BRONZE_COLUMNS).alias("version"), "source_file", "loaded_at", "booking_status"
    )
    repeated = keyed.groupBy("bid").count().filter(F.col("count") >= 2).select("bid")
    rows = keyed.join(repeated, "bid", "left_semi")
    return rows.groupBy(F.col("bid").alias("booking_id")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("version").alias("distinct_versions"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.count_distinct(F.struct("booking_status")) > 1).alias("status_changed"),
    )


def late_arrival_report(bronze: DataFrame, lag_days: int = 3) -> DataFrame:
    load_day = F.to_date("loaded_at")
    late = F.col("booking_date") < F.date_sub(load_day, lag_days)
    per = bronze.groupBy(load_day.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.min("booking_date").alias("oldest_booking_date"),
        F.count_distinct("booking_date").alias("touched_booking_dates"),
    )
    return per.select(
        "load_date", "rows_loaded", "late_rows", X.pct("late_rows", "rows_loaded").alias("late_pct"),
        "oldest_booking_date", "touched_booking_dates",
    )


def shared_pass_ids(facts: DataFrame) -> DataFrame:
    """Pass ids used by two or more customers (a handful of customers per id)."""
    rows = facts.filter(X.present("pass_subscription_id"))
    per = rows.groupBy("pass_subscription_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.count(F.lit(1)).alias("rows"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    return per.filter(F.col("customers") >= 2)


# ---------------------------------------------------------------- pass views


def pass_revenue_summary(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    n_customers = customers.filter(F.col("is_current")).select(F.count(F.lit(1))).scalar()
    agg = subscriptions.agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("subscription_id").alias("distinct_pass_ids"),
        F.count_distinct("customer_id").alias("subscribers"),
        F.sum("pass_revenue").alias("pass_revenue"),
        F.sum("total_discounts_given").alias("total_discounts"),
    )
    return agg.select(
        "subscriptions", "distinct_pass_ids", "subscribers",
        X.money(F.coalesce(F.col("pass_revenue"), F.lit(0))).alias("pass_revenue"),
        X.money(F.coalesce(F.col("total_discounts"), F.lit(0))).alias("total_discounts"),
        X.money(F.coalesce(F.col("pass_revenue"), F.lit(0)) - F.coalesce(F.col("total_discounts"), F.lit(0))).alias(
            "net_revenue_impact"
        ),
        n_customers.cast("bigint").alias("customers"),
        X.pct(F.col("subscribers"), n_customers).alias("pct_customers_with_pass"),
    )


def pass_adoption_by_city(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    per_customer = subscriptions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subs"), F.sum("pass_revenue").alias("revenue")
    )
    j = customers.filter(F.col("is_current")).select("customer_id", "customer_city").join(
        per_customer, "customer_id", "left"
    )
    agg = j.rollup("customer_city").agg(
        F.grouping("customer_city").alias("g"),
        F.count(F.lit(1)).alias("customers"),
        F.count(F.col("subs")).alias("subscribers"),
        F.coalesce(F.sum("subs"), F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("pass_revenue"),
    )
    return agg.select(
        "customer_city",
        (F.col("g") == 1).alias("is_total"),
        "customers", "subscribers", "subscriptions",
        X.money(F.col("pass_revenue")).alias("pass_revenue"),
        X.pct("subscribers", "customers").alias("adoption_pct"),
    )


def benefit_popularity(redemptions: DataFrame) -> DataFrame:
    per = redemptions.groupBy("benefit_category").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_distinct("pass_subscription_id").alias("subscriptions"),
        F.sum("discount_amount").alias("total_discount"),
        F.count("discount_amount").alias("n"),
    )
    # Four categories at most: the rank's window is over four rows.
    return per.select(
        "benefit_category", "redemptions", "subscriptions",
        X.money(F.col("total_discount")).alias("total_discount"),
        X.money(X.ratio("total_discount", "n")).alias("avg_discount"),
        F.rank().over(Window.orderBy(F.col("redemptions").desc())).cast("int").alias("popularity_rank"),
    )


def pass_daily_activity(days: DataFrame, subscriptions: DataFrame, redemptions: DataFrame) -> DataFrame:
    """New subscriptions and redemptions per calendar day, with a running total."""
    new_subs = subscriptions.groupBy(F.col("purchase_date").alias("d")).agg(
        F.count(F.lit(1)).alias("new_subscriptions"), F.count_distinct("customer_id").alias("new_subscribers")
    )
    red = redemptions.groupBy(F.col("redemption_date").alias("d")).agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_distinct("pass_subscription_id").alias("redeeming_subscriptions"),
    )
    first_day = days.select(F.min("full_date")).scalar()
    before = subscriptions.filter(F.col("purchase_date") < first_day).select(F.count(F.lit(1))).scalar()
    j = (
        days.select(F.col("full_date").alias("booking_date"))
        .join(new_subs, F.col("booking_date") == new_subs["d"], "left")
        .drop("d")
        .join(red, F.col("booking_date") == red["d"], "left")
        .drop("d")
    )
    w = Window.orderBy("booking_date").rowsBetween(Window.unboundedPreceding, 0)
    out = j.select(
        "booking_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_subscriptions", "new_subscribers", "redemptions", "redeeming_subscriptions")],
    )
    return out.withColumn(
        "cumulative_subscriptions", (F.sum("new_subscriptions").over(w) + before).cast("bigint")
    )


def pass_before_after(subscriptions: DataFrame, facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Each subscriber's bookings and spend under the pass, and in as many days before it.

    The window under the pass ends with the pass or on ``as_of``. All of the
    customer's bookings count, made under the pass or not; where the windows of
    several passes overlap, a booking counts in each.
    """
    last = F.least("end_date", F.lit(as_of))
    windows = subscriptions.where(F.col("start_date") <= F.lit(as_of)).select(
        "subscription_id", "customer_id", "start_date", last.alias("last_date"),
        (F.datediff(last, "start_date") + 1).alias("window_days"),
    )
    # One row per booking and day, however often it was delivered.
    booked = facts.groupBy(F.col("customer_id").alias("booked_by"), "booking_id", "booking_date").agg(F.sum("total_amount").alias("amount"))
    inside = F.col("booking_date").between(F.date_sub("start_date", F.col("window_days")), F.col("last_date"))
    rows = windows.join(booked, (F.col("customer_id") == F.col("booked_by")) & inside, "left")
    during = F.col("booking_date") >= F.col("start_date")
    fl = X.Flags()
    counts = [
        fl.count_distinct("booking_id", ~during, "before").alias("bookings_before"),
        fl.count_distinct("booking_id", during, "during").alias("bookings_during"),
        X.money(F.coalesce(X.sum_if("amount", ~during), F.lit(0))).alias("spend_before"),
        X.money(F.coalesce(X.sum_if("amount", during), F.lit(0))).alias("spend_during"),
    ]
    found = fl.apply(rows).groupBy("subscription_id", "customer_id", "start_date", "window_days").agg(*counts)
    return found.withColumn("spend_change", X.money(F.col("spend_during") - F.col("spend_before")))
