"""Silver facts: bookings, pass subscriptions and benefit redemptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X

# ---------------------------------------------------------------- bookings

FACT_BOOKING_COLUMNS = (
    "booking_id", "movie_id", "booking_date_key", "booking_category", "raw_booking_category", "booking_status",
    "ticket_type", "booking_date", "booking_time", "quantity", "ticket_base_amount", "snack_amount",
    "gross_amount", "promo_code", "promo_discount", "pass_subscription_id", "pass_ticket_discount",
    "pass_snack_discount", "pass_dining_voucher", "restaurant_instant_discount", "total_pass_savings",
    "has_pass_benefit", "booking_charge_base", "booking_charge_gst", "booking_fee_total", "service_charge",
    "cover_charge_settlement", "tax_amount", "discount_applied", "convenience_fee", "total_amount",
    "total_savings", "payment_method", "payment_status", "is_cancelled", "rating", "source_file", "customer_id",
    "venue_id", "customer_key", "venue_key",
)


def fact_bookings(
    bronze: DataFrame,
    calendar_start: dt.date,
    calendar_end: dt.date,
    customers: DataFrame | None = None,
    venues: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per bronze row with a non-blank booking id; repeats are kept.

    The date key is computed from the date and the calendar bounds, so no
    calendar join is needed. Customer and venue keys are hashes of the natural
    ids, exactly as the dimensions derive them; when ``customers`` or
    ``venues`` are given, only ids present there get a key (a left join on the
    id, so unmatched rows keep NULL). ``keep`` names bronze columns to carry
    through after the fact's own columns.
    """
    cat = X.trimmed("booking_category")
    d = F.col("booking_date")
    rows = bronze.filter(X.present("booking_id")).select(
        X.trimmed("booking_id").alias("booking_id"),
        F.when(
            cat.isin(X.MOVIE_CATEGORY, X.SNACK_CATEGORY),
            F.coalesce(X.trimmed("event_name"), X.trimmed("venue_id")),
        ).alias("movie_id"),
        F.when(d.between(F.lit(calendar_start), F.lit(calendar_end)), X.yyyymmdd(d)).alias("booking_date_key"),
        cat.alias("booking_category"),
        F.col("booking_category").alias("raw_booking_category"),
        X.trimmed("booking_status").alias("booking_status"),
        X.trimmed("ticket_type").alias("ticket_type"),
        "booking_date",
        "booking_time",
        "quantity",
        "ticket_base_amount",
        "snack_amount",
        (X.nz("ticket_base_amount") + X.nz("snack_amount")).cast("decimal(11,2)").alias("gross_amount"),
        X.trimmed("promo_code").alias("promo_code"),
        "promo_discount",
        X.trimmed("pass_subscription_id").alias("pass_subscription_id"),
        "pass_ticket_discount",
        "pass_snack_discount",
        "pass_dining_voucher",
        "restaurant_instant_discount",
        (X.nz("pass_ticket_discount") + X.nz("pass_snack_discount") + X.nz("pass_dining_voucher"))
        .cast("decimal(12,2)")
        .alias("total_pass_savings"),
        X.present("pass_subscription_id").alias("has_pass_benefit"),
        "booking_charge_base",
        "booking_charge_gst",
        (X.nz("booking_charge_base") + X.nz("booking_charge_gst")).cast("decimal(11,2)").alias("booking_fee_total"),
        "service_charge",
        "cover_charge_settlement",
        "tax_amount",
        "discount_applied",
        "convenience_fee",
        "total_amount",
        "total_savings",
        X.trimmed("payment_method").alias("payment_method"),
        X.trimmed("payment_status").alias("payment_status"),
        F.col("cancellation_date").isNotNull().alias("is_cancelled"),
        "rating",
        "source_file",
        X.trimmed("user_id").alias("customer_id"),
        X.trimmed("venue_id").alias("venue_id"),
        *keep,
    )
    rows = rows.withColumn(
        "customer_key", F.when(X.present("customer_id"), X.surrogate_key("customer_id"))
    ).withColumn("venue_key", F.when(X.present("venue_id"), X.surrogate_key("venue_id")))
    if customers is not None:
        known = customers.filter(F.col("is_current")).select("customer_id", F.lit(True).alias("_known_c"))
        rows = rows.join(known, "customer_id", "left").withColumn(
            "customer_key", F.when(F.col("_known_c"), F.col("customer_key"))
        )
    if venues is not None:
        known = venues.select("venue_id", F.lit(True).alias("_known_v"))
        rows = rows.join(known, "venue_id", "left").withColumn(
            "venue_key", F.when(F.col("_known_v"), F.col("venue_key"))
        )
    return rows.select(*FACT_BOOKING_COLUMNS, *keep)


# ---------------------------------------------------------------- pass plan


def current_plan(plans: DataFrame) -> DataFrame:
    """The plan in force: the current row with the smallest plan id (one row at most)."""
    w = Window.orderBy("pass_plan_id", "version_number")
    return (
        plans.filter(F.col("is_current"))
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def plan_constants(plans_with_keys: DataFrame) -> dict | None:
    """Read the single plan in force as a row of constants.

    The catalogue holds a handful of rows and at most one is picked, so this
    brings one row to the driver; every subscription then carries the plan as
    literals instead of joining to it.
    """
    row = current_plan(plans_with_keys).first()
    return None if row is None else row.asDict()


# ---------------------------------------------------------------- subscriptions

PASS_GROUP = ("pass_subscription_id", "customer_id")


def pass_rows(facts: DataFrame) -> DataFrame:
    """Fact rows booked under a pass (non-blank subscription id)."""
    return facts.filter(X.present("pass_subscription_id"))


def first_benefit_label(ticket, voucher, snack) -> F.Column:
    return (
        F.when(X.positive(ticket), F.lit("Movie"))
        .when(X.positive(voucher), F.lit("Dining"))
        .when(X.positive(snack), F.lit("Snack"))
    )


def subscription_base(facts: DataFrame) -> DataFrame:
    """One aggregated row per (subscription id, customer) with every per-pass figure.

    A single partial-aggregated ``groupBy`` over pass rows; the only distinct
    count is on booking id.
    """
    rows = pass_rows(facts)
    cat = F.col("booking_category")
    agg = rows.groupBy(*PASS_GROUP).agg(
        F.min("booking_date").alias("purchase_date"),
        F.max("booking_date").alias("last_redemption_date"),
        F.sum(X.nz("pass_ticket_discount")).alias("movie_discounts_given"),
        F.sum(X.nz("pass_dining_voucher")).alias("dining_discounts_given"),
        F.sum(X.nz("pass_snack_discount")).alias("snack_discounts_given"),
        F.sum(X.nz("restaurant_instant_discount")).alias("instant_discounts_given"),
        F.count_if(X.positive("pass_ticket_discount")).alias("movie_benefits_used"),
        F.count_if(X.positive("pass_dining_voucher")).alias("dining_benefits_used"),
        F.count_if(X.positive("pass_snack_discount")).alias("snack_benefits_used"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.count_if(F.coalesce(cat.isin(X.MOVIE_CATEGORY, X.SNACK_CATEGORY), F.lit(False))).alias("movie_bookings"),
        F.count_if(F.coalesce(cat == F.lit("Dining"), F.lit(False))).alias("dining_bookings"),
        F.count_if(F.coalesce((cat == F.lit(X.SNACK_CATEGORY)) & (F.col("snack_amount") > 0), F.lit(False))).alias(
            "snack_bookings"
        ),
        F.sum(X.nz("total_amount")).alias("total_spend_during_pass"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("payment_method").alias("payment_method"),
        F.max("source_file").alias("source_file"),
        F.min(
            F.struct(
                "booking_date",
                "booking_id",
                first_benefit_label("pass_ticket_discount", "pass_dining_voucher", "pass_snack_discount").alias("t"),
            )
        ).alias("first_row"),
    )
    # The first benefit is read from the earliest row of the subscription id
    # over all its customers; groups per id are tiny, so a window is cheap.
    first = F.min("first_row").over(Window.partitionBy("pass_subscription_id"))
    return agg.withColumn("first_benefit_type", first.getField("t")).drop("first_row")


def fact_pass_subscription(facts: DataFrame, plan: dict | None, as_of: dt.date) -> DataFrame:
    """Pass subscription fact: plan, dates, status, economics, utilisation, timing, segment.

    Without a current plan every subscription stays, with NULL in whatever depends on the plan.
    """
    base = subscription_base(facts)
    plan = plan or dict.fromkeys(("pass_plan_key", "plan_name", "plan_price", "validity_days"))
    validity = F.lit(plan["validity_days"]).cast("int")
    price = F.lit(None).cast("decimal(10,2)") if plan["plan_price"] is None else F.lit(plan["plan_price"])
    snack_limit = None if plan.get("snack_is_unlimited") else 999
    movie_limit = plan.get("movie_benefit_limit")
    dining_limit = plan.get("dining_benefit_limit")
    as_of_lit = F.lit(as_of)
    start = F.col("purchase_date")
    end = F.date_add(start, validity)
    total_disc = (
        F.col("movie_discounts_given") + F.col("dining_discounts_given")
        + F.col("snack_discounts_given") + F.col("instant_discounts_given")
    )
    m, d, s = F.col("movie_benefits_used"), F.col("dining_benefits_used"), F.col("snack_benefits_used")
    lm = F.lit(movie_limit).cast("int")
    ld = F.lit(dining_limit).cast("int")
    t = m + d + s
    power = F.coalesce((m >= lm) & (d >= ld), F.lit(False))
    out = base.select(
        X.surrogate_key(F.concat("pass_subscription_id", F.lit("|"), "customer_id")).alias("subscription_key"),
        F.col("pass_subscription_id").alias("subscription_id"),
        "customer_id",
        X.surrogate_key("customer_id").alias("customer_key"),
        F.lit(plan["pass_plan_key"]).cast("bigint").alias("pass_plan_key"),
        F.lit(plan["plan_name"]).alias("pass_plan_name"),
        price.cast("decimal(10,2)").alias("pass_plan_price"),
        validity.alias("pass_plan_validity_days"),
        start.alias("purchase_date"),
        start.alias("start_date"),
        end.alias("end_date"),
        X.yyyymmdd(start).alias("purchase_date_key"),
        X.yyyymmdd(start).alias("start_date_key"),
        X.yyyymmdd(end).alias("end_date_key"),
        F.trunc(start, "month").alias("cohort_month"),
        F.trunc(start, "quarter").alias("cohort_quarter"),
        F.year(start).alias("purchase_year"),
        X.month_name(start).alias("purchase_month_name"),
        F.when(as_of_lit < start, F.lit("Pending"))
        .when(as_of_lit <= end, F.lit("Active"))
        .otherwise(F.lit("Expired"))
        .alias("subscription_status"),
        ((as_of_lit >= start) & (as_of_lit <= end)).alias("is_active"),
        (as_of_lit > end).alias("is_expired"),
        F.datediff(as_of_lit, start).alias("days_since_purchase"),
        F.greatest(F.datediff(end, as_of_lit), F.lit(0)).alias("days_until_expiry"),
        price.cast("decimal(10,2)").alias("pass_revenue"),
        X.money(F.col("movie_discounts_given")).alias("movie_discounts_given"),
        X.money(F.col("dining_discounts_given")).alias("dining_discounts_given"),
        X.money(F.col("snack_discounts_given")).alias("snack_discounts_given"),
        X.money(F.col("dining_discounts_given") + F.col("instant_discounts_given")).alias("total_dining_discounts"),
        X.money(total_disc).alias("total_discounts_given"),
        X.money(price - total_disc).alias("net_revenue_impact"),
        X.money(F.round(X.exact_quotient(total_disc * F.lit(100), price), 2)).alias(
            "discount_to_revenue_ratio"
        ),
        m.alias("movie_benefits_used"),
        d.alias("dining_benefits_used"),
        s.alias("snack_benefits_used"),
        t.alias("total_benefits_redeemed"),
        lm.alias("movie_benefit_limit"),
        ld.alias("dining_benefit_limit"),
        F.lit(snack_limit).cast("int").alias("snack_benefit_limit"),
        X.pct(m, lm).alias("movie_utilization_pct"),
        X.pct(d, ld).alias("dining_utilization_pct"),
        X.pct(m + d, lm + ld).alias("overall_utilization_pct"),
        "total_bookings",
        "movie_bookings",
        "dining_bookings",
        "snack_bookings",
        X.money(F.col("total_spend_during_pass")).alias("total_spend_during_pass"),
        X.money(X.ratio("total_spend_during_pass", "row_count")).alias("avg_booking_value"),
        X.ratio_double(F.col("total_bookings") * F.lit(7), validity).alias("bookings_per_week"),
        F.datediff(start, start).alias("days_to_first_redemption"),
        "first_benefit_type",
        start.alias("first_redemption_date"),
        F.datediff(F.col("last_redemption_date"), start).alias("days_to_last_redemption"),
        "last_redemption_date",
        F.datediff(F.col("last_redemption_date"), start).alias("redemption_span_days"),
        F.when(power, F.lit("Power User"))
        .when(t.isin(1, 2), F.lit("Casual User"))
        .when(t == 0, F.lit("Underutilizer"))
        .otherwise(F.lit("Regular User"))
        .alias("customer_type"),
        power.alias("is_power_user"),
        t.isin(1, 2).alias("is_casual_user"),
        (t == 0).alias("is_underutilizer"),
        ((m > 0).cast("int") + (d > 0).cast("int") + (s > 0).cast("int") >= 2).alias("is_multi_category"),
        "payment_method",
        F.lit("Paid").alias("payment_status"),
        F.concat(F.lit("TXN_"), F.upper(F.substring(F.md5("pass_subscription_id"), 1, 10))).alias("transaction_id"),
        "source_file",
    )
    return out


# ---------------------------------------------------------------- redemptions

# Benefit type looked up for each redemption category.
BENEFIT_TYPE_FOR_CATEGORY = (
    ("Movie", "MOVIE_FREE_TICKET"),
    ("Dining Voucher", "DINING_VOUCHER_250"),
    ("Restaurant Instant", "DINING_INSTANT_DISCOUNT_10PCT"),
    ("Snack", "SNACK_DISCOUNT_20PCT"),
)
DEFAULT_MIN_BILL = 250


def redemption_category() -> F.Column:
    """One category per booking, by priority; NULL when no benefit applies."""
    return (
        F.when(X.positive("pass_ticket_discount"), F.lit("Movie"))
        .when(X.positive("pass_dining_voucher"), F.lit("Dining Voucher"))
        .when(X.positive("restaurant_instant_discount"), F.lit("Restaurant Instant"))
        .when(X.positive("pass_snack_discount"), F.lit("Snack"))
    )


def _type_id_for(category: F.Column) -> F.Column:
    expr = None
    for cat, type_id in BENEFIT_TYPE_FOR_CATEGORY:
        expr = F.when(category == cat, F.lit(type_id)) if expr is None else expr.when(category == cat, F.lit(type_id))
    return expr


def redemption_rows(facts: DataFrame) -> DataFrame:
    """Redeemed bookings with category and usage sequence (before any join).

    The sequence numbers a subscription's uses of one category in order of
    date and booking id. It is computed in two parts so that no window holds
    a whole (subscription, category) group: a running total of uses over the
    group's days (one row per day, so bounded by the calendar) gives each
    day's offset, and a row number within the (group, day) adds the rest.
    """
    rows = facts.filter(F.col("has_pass_benefit") | X.positive("restaurant_instant_discount")).withColumn(
        "benefit_category", redemption_category()
    )
    rows = rows.filter(F.col("benefit_category").isNotNull())
    group = ["pass_subscription_id", "benefit_category"]
    per_day = rows.groupBy(*group, "booking_date").agg(F.count(F.lit(1)).alias("_day_uses"))
    before = F.sum("_day_uses").over(
        Window.partitionBy(*group).orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_day.select(*group, "booking_date", F.coalesce(before, F.lit(0)).alias("_offset"))
    within_day = F.row_number().over(Window.partitionBy(*group, "booking_date").orderBy("booking_id"))
    # A null-safe join keeps rows whose subscription id is NULL (instant discounts without a pass).
    keys = (*group, "booking_date")
    renamed = offsets.withColumnsRenamed({c: f"_o_{c}" for c in keys})
    j = rows.join(renamed, [rows[c].eqNullSafe(F.col(f"_o_{c}")) for c in keys]).drop(*[f"_o_{c}" for c in keys])
    return j.withColumn("usage_sequence", (F.col("_offset") + within_day).cast("int")).drop("_offset").withColumn(
        "benefit_type_id", _type_id_for(F.col("benefit_category"))
    )


def subscription_windows(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select(
        F.col("subscription_id").alias("pass_subscription_id"),
        F.col("customer_id").alias("subscription_customer_id"),
        "subscription_key",
        "pass_plan_key",
        "start_date",
        "end_date",
    )


def fact_benefit_redemption(facts: DataFrame, subscriptions: DataFrame, benefit_types: DataFrame) -> DataFrame:
    """One row per redeemed booking and matching subscription row.

    A subscription id held by two customers matches both of them, so such
    redemptions appear twice. Benefit types are joined by id with a left
    join; a missing type (the instant discount) leaves type columns NULL.
    """
    red = redemption_rows(facts)
    subs = subscription_windows(subscriptions)
    types = benefit_types.select(
        "benefit_type_id",
        "benefit_type_key",
        F.col("benefit_category").alias("type_category"),
        F.col("discount_value").alias("type_discount_value"),
        F.col("min_transaction_value").alias("type_min_transaction_value"),
    )
    repeat = repeat_pass_buyers(subscriptions).select(
        "customer_id",
        F.col("pass_purchase_count").alias("customer_pass_purchase_count"),
        "is_repeat_pass_buyer",
    )
    j = red.join(subs, "pass_subscription_id").join(types, "benefit_type_id", "left")
    j = j.join(repeat, "customer_id", "left")
    cat = F.col("benefit_category")
    original = F.when(cat == "Snack", F.col("snack_amount")).otherwise(F.col("ticket_base_amount"))
    discount = (
        F.when(cat == "Movie", F.col("pass_ticket_discount"))
        .when(cat == "Dining Voucher", F.col("pass_dining_voucher"))
        .when(cat == "Restaurant Instant", F.col("restaurant_instant_discount"))
        .when(cat == "Snack", F.col("pass_snack_discount"))
    )
    min_bill = F.coalesce(F.col("type_min_transaction_value"), F.lit(DEFAULT_MIN_BILL).cast("decimal(10,2)"))
    forfeited = F.when(
        (cat == "Dining Voucher") & (F.col("ticket_base_amount") < min_bill), min_bill - F.col("ticket_base_amount")
    ).otherwise(F.lit(0))
    red_id_text = F.concat("booking_id", "benefit_category")
    return j.select(
        X.surrogate_key(F.concat("booking_id", F.lit("|"), "benefit_category")).alias("redemption_key"),
        F.concat(F.lit("RED_"), F.upper(F.substring(F.md5(red_id_text), 1, 12))).alias("redemption_id"),
        "subscription_key",
        "customer_key",
        "benefit_type_key",
        "pass_plan_key",
        "booking_id",
        F.col("booking_date_key").alias("redemption_date_key"),
        "venue_key",
        F.col("booking_date").alias("redemption_date"),
        F.col("booking_time").alias("redemption_time"),
        F.datediff("booking_date", "start_date").alias("days_into_pass"),
        F.coalesce(F.col("booking_date").between(F.col("start_date"), F.col("end_date")), F.lit(False)).alias(
            "redemption_within_validity"
        ),
        "benefit_category",
        "usage_sequence",
        original.alias("original_amount"),
        discount.alias("discount_amount"),
        (original - discount).cast("decimal(11,2)").alias("final_amount"),
        F.col("type_discount_value").alias("benefit_value"),
        F.col("total_amount").alias("customer_paid_amount"),
        X.pct(discount, original).alias("discount_pct_of_original"),
        X.pct(discount, F.col("total_amount")).alias("customer_savings_pct"),
        forfeited.cast("decimal(11,2)").alias("forfeited_amount"),
        "booking_category",
        "is_cancelled",
        F.when(cat == "Movie", F.col("ticket_type")).alias("ticket_category"),
        F.when(cat == "Movie", F.col("quantity")).alias("tickets_in_booking"),
        F.when(cat == "Movie", F.col("pass_ticket_discount")).alias("free_ticket_price"),
        F.when(cat == "Dining Voucher", F.col("type_discount_value")).alias("dining_voucher_value"),
        F.when(cat == "Restaurant Instant", F.col("type_discount_value")).alias("restaurant_discount_pct"),
        F.when(cat == "Restaurant Instant", F.col("restaurant_instant_discount")).alias("restaurant_discount_amt"),
        F.when(cat == "Snack", F.col("snack_amount")).alias("snack_subtotal"),
        F.when(cat == "Snack", F.col("type_discount_value")).alias("snack_discount_pct_applied"),
        "customer_pass_purchase_count",
        F.coalesce(F.col("is_repeat_pass_buyer"), F.lit(False)).alias("is_repeat_pass_buyer"),
        "source_file",
        "pass_subscription_id",
        "subscription_customer_id",
        "customer_id",
        "type_category",
    )


def repeat_pass_buyers(subscriptions: DataFrame) -> DataFrame:
    """Passes bought per customer; a repeat buyer holds more than one."""
    return subscriptions.groupBy("customer_id").agg(
        F.count_distinct("subscription_id").alias("pass_purchase_count"),
        (F.count_distinct("subscription_id") > 1).alias("is_repeat_pass_buyer"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
