"""Jobs: one function per published table or report.

Every job takes a Spark session and the folder holding the input tables
(plus keyword parameters with the defaults of ``marquee.params``) and
returns a DataFrame. Jobs that publish a table write it through
``TableStore`` (a new committed version, never an in-place overwrite) and
return the table read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masking import mask_for_role
from ..operators import approx as A
from ..operators import dimensions as D
from ..operators import facts as FX
from ..operators import incremental as INC
from ..operators import marts as M
from ..operators import pass_marts as PM
from ..operators import quality as Q
from ..operators import recommendations as RC
from ..operators import reports as R
from ..operators import scd2 as S
from ..operators.cleaning import standardize_category
from ..params import DEFAULT, RunParams
from ..sources import tables
from . import updates as U
from .silver import Silver
from .storage import TableStore
from .warehouse import Change, Warehouse

log = logging.getLogger(__name__)

SUBSCRIPTION_KEY = ("subscription_id", "customer_id")


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def _scratch_store(spark: SparkSession, store: TableStore | None, job: str) -> TableStore:
    """A store of its own for a job that starts from a state it builds itself."""
    base = _store(spark, store)
    return TableStore(spark, f"{base.root.rstrip('/')}/_runs/{job}-{uuid.uuid4().hex[:12]}")


def _own_warehouse(spark: SparkSession, warehouse: Warehouse | None, job: str) -> Warehouse:
    """The given warehouse, to continue from; else a new one for a job that starts from a state it builds itself."""
    return warehouse or Warehouse(spark, _scratch_store(spark, None, job).root)


def _stored(spark, store, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for a report that reads it several times."""
    return _scratch_store(spark, store, name).replace(df, name)


def _publish(spark, store, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    return _store(spark, store).replace(df, name, partition_by)


# ---------------------------------------------------------------- dimensions


def build_dim_date(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    return _publish(spark, store, Silver(spark, data_dir, params).calendar, "dim_date")


def build_dim_movie(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    return _publish(spark, store, Silver(spark, data_dir, params).movies, "dim_movie")


def build_dim_venue(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    return _publish(spark, store, Silver(spark, data_dir, params).venues, "dim_venue")


def build_dim_customer_initial(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    st = _store(spark, store)
    out = st.replace(Silver(spark, data_dir, params).customers, "dim_customer")
    log.info("dim_customer initial load: %d rows inserted", st.last_rows["dim_customer"])
    return out


def build_dim_customer_incremental(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Initial load from rows before the cutoff; then only the customers first seen in the later batch are added."""
    w = _own_warehouse(spark, warehouse, "dim_customer")
    for name, rows in _batches(spark, data_dir, params):
        with w.change() as c:
            if not c.missing("dim_customer", [name]):
                continue
            if "dim_customer" in c:
                _, new = D.dim_customer_incremental(c.read("dim_customer"), rows)
            else:
                new = D.dim_customer_initial(rows)
            before = c.rows("dim_customer")
            c.append("dim_customer", new.select(*D.CUSTOMER_COLUMNS), sources=[name])
            log.info("dim_customer: %d rows inserted", c.rows("dim_customer") - before)
    return w.tables().read("dim_customer")


def build_dim_pass_plan(spark, data_dir, params: RunParams = DEFAULT, store=None, price_updates=None) -> DataFrame:
    plans = D.dim_pass_plan(tables.pass_plans(spark, data_dir), price_updates)
    first = ["pass_plan_id", "version_number", "plan_name", "plan_price", "validity_days", "movie_benefit_limit",
             "dining_benefit_limit", "snack_is_unlimited", "effective_from_date", "effective_to_date", "is_current",
             "is_active", "pass_plan_key"]
    return _publish(spark, store, plans.select(*first, *[c for c in plans.columns if c not in first]), "dim_pass_plan")


def build_dim_pass_benefit_type(spark, data_dir, params: RunParams = DEFAULT, store=None, limit_updates=None):
    types = D.dim_pass_benefit_type(tables.benefit_types(spark, data_dir), limit_updates)
    cols = ["benefit_type_id", "benefit_category", "benefit_name", "discount_type", "discount_value", "usage_limit",
            "min_transaction_value", "max_discount_value", "is_active", "benefit_type_key"]
    return _publish(spark, store, types.select(*cols), "dim_pass_benefit_type")


def customer_scd2_merge(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    """City history: versions from rows before the cutoff, then the later batch merged in."""
    bronze = tables.bronze(spark, data_dir)
    cutoff = F.lit(params.batch_cutoff).cast("timestamp_ntz")
    states = S.customer_day_states(bronze.filter(F.col("loaded_at") < cutoff))
    versions = S.versions_from_states(states)
    _, merged = S.scd2_merge(states, versions, bronze.filter(F.col("loaded_at") >= cutoff))
    return merged.select(*S.VERSION_COLUMNS)


def customer_version_as_of(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    versions = S.versions_from_states(S.customer_day_states(s.bronze))
    return S.version_as_of(s.facts, versions)


def customer_city_moves(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    """Monthly customer city changes from the type-2 city history."""
    versions = S.versions_from_states(S.customer_day_states(tables.bronze(spark, data_dir)))
    return S.city_moves_by_month(versions)


# ---------------------------------------------------------------- facts

FACT_PARTITION = "booking_month"


def _with_month(facts: DataFrame) -> DataFrame:
    """The fact laid out for its month-partitioned write.

    Rows are brought together by month, so that a task writes few files.
    Adaptive execution splits months that are large and joins small ones by the
    sizes it finds in the shuffle, so no rows are computed beforehand to sample
    their keys, and a month holding most rows is still written by many tasks.
    """
    month = facts.withColumn(FACT_PARTITION, F.date_format("booking_date", "yyyy-MM"))
    return month.hint("rebalance", F.col(FACT_PARTITION))


def build_fact_bookings(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    """Write the booking fact partitioned by booking month."""
    out = _publish(spark, store, _with_month(Silver(spark, data_dir, params).facts), "fact_bookings", [FACT_PARTITION])
    return out.select(*FX.FACT_BOOKING_COLUMNS)


def build_fact_pass_subscription(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    return _publish(spark, store, Silver(spark, data_dir, params).subscriptions, "fact_pass_subscription")


def build_fact_benefit_redemption(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    red = Silver(spark, data_dir, params).redemptions
    return _publish(spark, store, red, "fact_benefit_redemption")


def _subs(spark, data_dir, params) -> DataFrame:
    return Silver(spark, data_dir, params).subscriptions


def subscription_status(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return _subs(spark, data_dir, params).select(
        *SUBSCRIPTION_KEY, "purchase_date", "start_date", "end_date", "subscription_status", "is_active",
        "is_expired", "days_since_purchase", "days_until_expiry", "cohort_month", "cohort_quarter",
    )


def subscription_economics(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return _subs(spark, data_dir, params).select(
        *SUBSCRIPTION_KEY, "pass_revenue", "movie_discounts_given", "dining_discounts_given", "snack_discounts_given",
        "total_dining_discounts", "total_discounts_given", "net_revenue_impact", "discount_to_revenue_ratio",
    )


def subscription_utilization(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return _subs(spark, data_dir, params).select(
        *SUBSCRIPTION_KEY, "movie_benefits_used", "dining_benefits_used", "snack_benefits_used",
        "total_benefits_redeemed", "movie_benefit_limit", "dining_benefit_limit", "snack_benefit_limit",
        "movie_utilization_pct", "dining_utilization_pct", "overall_utilization_pct", "total_bookings",
        "movie_bookings", "dining_bookings", "snack_bookings", "total_spend_during_pass", "avg_booking_value",
        "bookings_per_week",
    )


def subscription_first_benefit(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return _subs(spark, data_dir, params).select(
        *SUBSCRIPTION_KEY, "first_benefit_type", "first_redemption_date", "last_redemption_date",
        "days_to_first_redemption", "days_to_last_redemption", "redemption_span_days",
    )


def subscription_segments(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return _subs(spark, data_dir, params).select(
        *SUBSCRIPTION_KEY, "customer_type", "is_power_user", "is_casual_user", "is_underutilizer", "is_multi_category",
    )


def redemption_sequence(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return Silver(spark, data_dir, params).redemptions.select(
        "booking_id", "subscription_customer_id", "benefit_category", "redemption_date", "usage_sequence",
        "days_into_pass", "redemption_within_validity",
    )


def redemption_amounts(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return Silver(spark, data_dir, params).redemptions.select(
        "booking_id", "subscription_customer_id", "benefit_category", "original_amount", "discount_amount",
        "final_amount", "benefit_value", "customer_paid_amount", "discount_pct_of_original", "customer_savings_pct",
        "forfeited_amount",
    )


def repeat_pass_buyers(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return FX.repeat_pass_buyers(_subs(spark, data_dir, params))


# ---------------------------------------------------------------- gold marts


def _cal(p: RunParams):
    return p.calendar_start, p.calendar_end


def build_gold_customer_metrics(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return _publish(spark, store, M.gold_customer_metrics(s.customers, s.facts, params.as_of), "gold_customer_metrics")


def build_gold_revenue_daily(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    df = M.gold_revenue_daily(s.calendar, s.facts, params.as_of, *_cal(params))
    return _publish(spark, store, df, "gold_revenue_daily")


def build_gold_venue_performance(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return _publish(spark, store, M.gold_venue_performance(s.venues, s.facts, params.as_of), "gold_venue_performance")


def build_gold_movie_analytics(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return _publish(spark, store, M.gold_movie_analytics(s.movies, s.facts, s.customers), "gold_movie_analytics")


def build_gold_booking_trends(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    df = M.gold_booking_trends(s.facts, s.calendar, s.customers, *_cal(params))
    return _publish(spark, store, df, "gold_booking_trends")


def build_gold_customer_cohorts(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return _publish(spark, store, M.gold_customer_cohorts(s.customers, s.facts), "gold_customer_cohorts")


def retention_curve(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return M.retention_curve(M.gold_customer_cohorts(s.customers, s.facts))


def build_gold_venue_daily_metrics(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return _publish(spark, store, M.gold_venue_daily_metrics(s.venues, s.facts), "gold_venue_daily_metrics")


def venue_utilization_trend(spark, data_dir, params: RunParams = DEFAULT, days: int = 7) -> DataFrame:
    """Trailing 7-day capacity utilisation per venue and booking day."""
    s = Silver(spark, data_dir, params)
    return M.venue_utilization_trend(M.gold_venue_daily_metrics(s.venues, s.facts), s.venues, days)


def venue_revenue_rank(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    performance = M.gold_venue_performance(s.venues, s.facts, params.as_of)
    return M.venue_revenue_rank(_stored(spark, store, performance, "gold_venue_performance"))


def movie_booking_rank(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    analytics = M.gold_movie_analytics(s.movies, s.facts, s.customers)
    return M.movie_booking_rank(_stored(spark, store, analytics, "gold_movie_analytics"))


def _pass_mart_inputs(spark, data_dir, params):
    s = Silver(spark, data_dir, params)
    subs = PM.mart_subscriptions(s.subscriptions, s.customers)
    return s, subs


def build_gold_pass_performance(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    df = PM.gold_pass_performance(s.subscriptions, s.redemptions, s.facts, s.customers, params.as_of)
    return _publish(spark, store, df, "gold_pass_performance")


def pass_performance_status(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    _, subs = _pass_mart_inputs(spark, data_dir, params)
    return PM.pass_performance_status(subs, params.as_of)


def pass_roi(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s, subs = _pass_mart_inputs(spark, data_dir, params)
    return PM.pass_roi(subs, PM.typed_redemption_stats(s.redemptions))


def pass_engagement(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s, subs = _pass_mart_inputs(spark, data_dir, params)
    return PM.pass_engagement(subs, PM.pass_id_booking_stats(s.facts), params.as_of)


def pass_redemption_timing(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s, subs = _pass_mart_inputs(spark, data_dir, params)
    return PM.pass_redemption_timing(subs, PM.typed_redemption_stats(s.redemptions))


def pass_segments(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s, subs = _pass_mart_inputs(spark, data_dir, params)
    return PM.pass_segments(subs, PM.typed_redemption_stats(s.redemptions))


def build_gold_pass_daily_kpis(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    df = PM.gold_pass_daily_kpis(s.calendar, s.facts, params.as_of, *_cal(params))
    return _publish(spark, store, df, "gold_pass_daily_kpis")


def _daily_pass(spark, data_dir, params) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return PM.daily_pass_frame(s.calendar, s.facts, params.as_of, *_cal(params))


def pass_daily_bookings(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return PM.pass_daily_bookings_from(_daily_pass(spark, data_dir, params))


def pass_daily_discounts(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return PM.pass_daily_discounts_from(_daily_pass(spark, data_dir, params))


def pass_vs_non_pass(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return PM.pass_vs_non_pass_from(_daily_pass(spark, data_dir, params))


def pass_moving_averages(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return PM.pass_moving_averages_from(PM.pass_daily_bookings_from(_daily_pass(spark, data_dir, params)))


# ---------------------------------------------------------------- reports


def category_revenue_mix(spark, data_dir, params: RunParams = DEFAULT, from_date=dt.date(2025, 1, 1), to_date=None):
    facts = Silver(spark, data_dir, params).facts
    return R.category_revenue_mix(facts, from_date, to_date or params.as_of)


def customer_rfm_scores(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    s = Silver(spark, data_dir, params)
    metrics = M.gold_customer_metrics(s.customers, s.facts, params.as_of)
    return R.customer_rfm_scores(_stored(spark, store, metrics, "gold_customer_metrics"))


def customer_status_distribution(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.customer_status_distribution(M.gold_customer_metrics(s.customers, s.facts, params.as_of))


def lifetime_value_histogram(spark, data_dir, params: RunParams = DEFAULT, bin_width: float = 1000.0) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.lifetime_value_histogram(M.gold_customer_metrics(s.customers, s.facts, params.as_of), bin_width)


def genre_popularity(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.genre_popularity(M.gold_movie_analytics(s.movies, s.facts, s.customers))


def day_of_week_patterns(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.day_of_week_patterns(Silver(spark, data_dir, params).facts)


def fiscal_quarter_revenue(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.fiscal_quarter_revenue(Silver(spark, data_dir, params).facts)


def holiday_revenue_lift(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.holiday_revenue_lift(M.gold_revenue_daily(s.calendar, s.facts, params.as_of, *_cal(params)))


def shared_pass_ids(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.shared_pass_ids(Silver(spark, data_dir, params).facts)


def pass_revenue_summary(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.pass_revenue_summary(s.subscriptions, s.customers)


def pass_adoption_by_city(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.pass_adoption_by_city(s.customers, s.subscriptions)


def benefit_popularity(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.benefit_popularity(Silver(spark, data_dir, params).redemptions)


def pass_before_after(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    return R.pass_before_after(s.subscriptions, s.facts, params.as_of)


def movie_recommendations(spark, data_dir, params: RunParams = DEFAULT, store=None, k: int = 10) -> DataFrame:
    titles = _stored(spark, store, RC.customer_titles(tables.bronze(spark, data_dir)), "customer_titles")
    numbers = _stored(spark, store, RC.numbered_titles(titles), "title_numbers")
    owned = titles.join(numbers, "movie_id").select("customer_id", "title")
    similarity = _stored(spark, store, RC.title_similarity(owned, numbers), "title_similarity")
    return RC.recommend_movies(owned, similarity, numbers, k)


def pass_daily_activity(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    s = Silver(spark, data_dir, params)
    days = PM.pass_days(s.calendar, params.as_of, *_cal(params))
    return R.pass_daily_activity(days, s.subscriptions, s.redemptions)


def _venues(spark, data_dir, params) -> DataFrame:
    return Silver(spark, data_dir, params).venues


def venues_by_category_set(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.venues_by_category_set(_venues(spark, data_dir, params))


def top_venues(spark, data_dir, params: RunParams = DEFAULT, k: int = 10) -> DataFrame:
    return R.top_venues(_venues(spark, data_dir, params), k)


def venue_type_distribution(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.venue_type_distribution(_venues(spark, data_dir, params))


def venue_city_distribution(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.venue_city_distribution(_venues(spark, data_dir, params))


def venue_pass_support(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.venue_pass_support(_venues(spark, data_dir, params))


def multi_category_venues(spark, data_dir, params: RunParams = DEFAULT, k: int = 10) -> DataFrame:
    return R.multi_category_venues(_venues(spark, data_dir, params), k)


def venue_completeness(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.venue_completeness(_venues(spark, data_dir, params))


def mask_customers_for_role(spark, data_dir, params: RunParams = DEFAULT, role: str = "ANALYST") -> DataFrame:
    return mask_for_role(Silver(spark, data_dir, params).customers, role)


def standardize_booking_categories(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return standardize_category(tables.bronze(spark, data_dir), tables.category_aliases(spark, data_dir))


def duplicate_bookings_report(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return R.duplicate_bookings_report(tables.bronze(spark, data_dir))


def late_arrival_report(spark, data_dir, params: RunParams = DEFAULT, lag_days: int = 3) -> DataFrame:
    return R.late_arrival_report(tables.bronze(spark, data_dir), lag_days)


# ---------------------------------------------------------------- approximate


def approx_daily_unique_customers(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return A.approx_daily_unique_customers(tables.bronze(spark, data_dir))


def approx_venue_reach(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return A.approx_venue_reach(tables.bronze(spark, data_dir))


def weekly_unique_customers(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    """Weekly estimated distinct customers and bookings, merged from daily sketches."""
    return A.weekly_unique_from_sketches(A.daily_unique_sketches(tables.bronze(spark, data_dir)))


def booking_value_quantiles(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return A.booking_value_quantiles(tables.bronze(spark, data_dir))


# ---------------------------------------------------------------- landing and quarantine


def load_validation(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return Q.load_validation(tables.landed_lines(spark, data_dir))


QUARANTINE_COLUMNS = ("source_file", "line_number", "line_text", "errors", "status", "quarantined_at")
REMEDIATION_COLUMNS = ("source_file", "line_number", "line_text", "fields", "fixed_columns", "errors", "status")


def _load_landed(change: Change, spark, data_dir, run_ts) -> None:
    if tables.BRONZE not in change:
        change.adopt(tables.BRONZE, tables.table_path(data_dir, tables.BRONZE))
    U.load_lines(change, tables.landed_lines(spark, data_dir), run_ts)


def quarantine_split(spark, data_dir, params: RunParams = DEFAULT, warehouse=None, run_ts=None) -> DataFrame:
    """Load landed files into the warehouse's bronze table and quarantine the lines that fail.

    Both happen in one change, and each file is loaded once, however often the
    job runs. Returns the lines in quarantine.
    """
    w = _own_warehouse(spark, warehouse, "quarantine_split")
    with w.change() as c:
        _load_landed(c, spark, data_dir, run_ts or dt.datetime.now())
    return w.tables().read(U.QUARANTINE).select(*QUARANTINE_COLUMNS)


def quarantine_remediate(spark, data_dir, params: RunParams = DEFAULT, warehouse=None, run_ts=None) -> DataFrame:
    """Apply manual fixes to quarantined lines and load those that pass now into bronze, once.

    Files that landed since the last run are loaded first. Returns all lines
    that are or were in quarantine, with their fields and status after fixing.
    """
    run_ts = run_ts or dt.datetime.now()
    w = _own_warehouse(spark, warehouse, "quarantine_remediate")
    with w.change() as c:
        _load_landed(c, spark, data_dir, run_ts)
        U.repair_lines(c, tables.row_fixes(spark, data_dir), run_ts)
    now = w.tables()
    return now.read(U.QUARANTINE).unionByName(now.read(U.REPAIRED)).select(*REMEDIATION_COLUMNS)


def _remediated(spark, data_dir, run_ts=None) -> DataFrame:
    _, bad = Q.quarantine_split(tables.landed_lines(spark, data_dir), run_ts or dt.datetime.now())
    return Q.quarantine_remediate(bad, tables.row_fixes(spark, data_dir))


def quarantine_summary(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return Q.quarantine_summary(_remediated(spark, data_dir))


def quarantine_top_errors(spark, data_dir, params: RunParams = DEFAULT, k: int = 10) -> DataFrame:
    return Q.quarantine_top_errors(tables.landed_lines(spark, data_dir), k)


def quarantine_by_file(spark, data_dir, params: RunParams = DEFAULT) -> DataFrame:
    return Q.quarantine_by_file(tables.landed_lines(spark, data_dir))


def quarantine_aging(spark, data_dir, params: RunParams = DEFAULT, as_of: dt.date = dt.date(2026, 5, 31)):
    return Q.quarantine_aging(_remediated(spark, data_dir), as_of)


# ---------------------------------------------------------------- incremental


def _split(spark, data_dir, params):
    bronze = tables.bronze(spark, data_dir)
    cutoff = F.lit(params.batch_cutoff).cast("timestamp_ntz")
    return bronze.filter(F.col("loaded_at") < cutoff), bronze.filter(F.col("loaded_at") >= cutoff)


def _batches(spark, data_dir, params):
    """(name, bronze rows) of the rows before the cutoff and of those from it on."""
    old, new = _split(spark, data_dir, params)
    return (f"before {params.batch_cutoff}", old), (f"from {params.batch_cutoff}", new)


def incremental_fact_bookings(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Fact from rows before the cutoff, then the later batch appended as a part of its own."""
    w = _own_warehouse(spark, warehouse, "fact_bookings")
    for name, rows in _batches(spark, data_dir, params):
        add_bookings(w, name, rows, params)
    return w.tables().read("fact_bookings").select(*FX.FACT_BOOKING_COLUMNS)


def add_bookings(w: Warehouse, batch: str, bronze_rows: DataFrame, params: RunParams) -> None:
    """Append a batch of bronze rows to the booking fact; a batch that is there already changes nothing."""
    with w.change() as c:
        if c.missing("fact_bookings", [batch]):
            c.append("fact_bookings", _with_month(FX.fact_bookings(bronze_rows, *_cal(params))), [FACT_PARTITION], sources=[batch])


def add_daily_revenue(w: Warehouse, batch: str, bronze_rows: DataFrame, params: RunParams) -> None:
    """Bring the figures behind the daily revenue mart up to date from one batch of bronze rows."""
    facts = FX.fact_bookings(bronze_rows, *_cal(params))
    with w.change() as c:
        if c.missing("first_days", [batch]):
            U.add_to_figures(c, "gold_revenue_daily", M.DAILY_STATS, M.calendar_rows(facts), [batch])
            c.append("first_days", facts.agg(F.min("booking_date").alias("day")), sources=[batch])


def add_venue_figures(w: Warehouse, batch: str, bronze_rows: DataFrame, params: RunParams) -> None:
    facts = FX.fact_bookings(bronze_rows, *_cal(params))
    with w.change() as c:
        if c.missing("dim_venue_totals", [batch]):
            U.add_to_figures(c, "dim_venue", D.VENUE_STATS, D.venue_rows(bronze_rows), [batch])
            U.add_to_figures(c, "gold_venue_performance", M.VENUE_STATS, M.venue_rows(facts), [batch])


def add_customer_figures(w: Warehouse, batch: str, bronze_rows: DataFrame, params: RunParams) -> None:
    facts = FX.fact_bookings(bronze_rows, *_cal(params))
    with w.change() as c:
        if c.missing("dim_customer_totals", [batch]):
            U.add_to_figures(c, "dim_customer", D.CUSTOMER_STATS, D.customer_rows(bronze_rows), [batch])
            U.add_to_figures(c, "gold_customer_metrics", M.CUSTOMER_STATS, M.customer_rows(facts), [batch])


def _daily_revenue(c, calendar: DataFrame, params: RunParams) -> DataFrame:
    days = M.revenue_days(calendar, c.read("first_days").agg(F.min("day")).scalar(), params.as_of)
    return M.finish_revenue_daily(days, U.figures(c, "gold_revenue_daily", M.DAILY_STATS))


def incremental_revenue_daily(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Daily revenue kept current: the later batch adds to the days it touches, and no earlier row is read again."""
    w = _own_warehouse(spark, warehouse, "gold_revenue_daily")
    for name, rows in _batches(spark, data_dir, params):
        add_daily_revenue(w, name, rows, params)
    with w.change() as c:
        c.replace("gold_revenue_daily", _daily_revenue(c, Silver(spark, data_dir, params).calendar, params))
    return w.tables().read("gold_revenue_daily")


def incremental_venue_performance(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Venue performance kept current from each batch's own rows."""
    w = _own_warehouse(spark, warehouse, "gold_venue_performance")
    for name, rows in _batches(spark, data_dir, params):
        add_venue_figures(w, name, rows, params)
    with w.change() as c:
        venues = D.finish_venues(U.figures(c, "dim_venue", D.VENUE_STATS))
        stats = U.figures(c, "gold_venue_performance", M.VENUE_STATS)
        c.replace("gold_venue_performance", M.finish_venue_performance(venues, stats, params.as_of))
    return w.tables().read("gold_venue_performance")


def incremental_customer_metrics(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Customer metrics kept current from each batch's own rows."""
    w = _own_warehouse(spark, warehouse, "gold_customer_metrics")
    for name, rows in _batches(spark, data_dir, params):
        add_customer_figures(w, name, rows, params)
    with w.change() as c:
        customers = D.finish_customers(U.figures(c, "dim_customer", D.CUSTOMER_STATS), "INITIAL_LOAD")
        stats = U.figures(c, "gold_customer_metrics", M.CUSTOMER_STATS)
        c.replace("gold_customer_metrics", M.finish_customer_metrics(customers, stats, params.as_of))
    return w.tables().read("gold_customer_metrics")


def booking_current_state(spark, data_dir, params: RunParams = DEFAULT, store=None) -> DataFrame:
    """Latest version per booking id: state from rows before the cutoff, batch merged in."""
    old, batch = _split(spark, data_dir, params)
    st = _scratch_store(spark, store, "booking_current_state")
    state = st.replace(INC.latest_rows(INC.current_state_rows(old, *_cal(params))), "booking_current_state")
    merged = INC.upsert_latest(state, INC.current_state_rows(batch, *_cal(params)))
    return st.replace(merged, "booking_current_state").select(*FX.FACT_BOOKING_COLUMNS)


# ---------------------------------------------------------------- full refresh

SILVER_AND_GOLD = (
    "dim_date", "dim_movie", "dim_venue", "dim_customer", "dim_pass_plan", "dim_pass_benefit_type", "fact_bookings",
    "fact_pass_subscription", "fact_benefit_redemption", "gold_customer_metrics", "gold_revenue_daily",
    "gold_venue_performance", "gold_movie_analytics", "gold_booking_trends", "gold_customer_cohorts",
    "gold_pass_performance", "gold_pass_daily_kpis",
)


def _run_waves(waves):
    """Run each wave's writes concurrently; a wave starts when the previous one is done.

    Spark schedules jobs from several driver threads at once, so small
    independent tables share the executors instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    for wave in waves:
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            for f in [pool.submit(fn) for fn in wave]:
                f.result()


def _catalogue_tables(put, s: Silver) -> list:
    return [
        put("dim_date", lambda: s.calendar),
        put("dim_pass_plan", lambda: s.pass_plans),
        put("dim_pass_benefit_type", lambda: s.benefit_types),
    ]


def _marts_from_facts(c: Change, put, params: RunParams) -> list:
    """Waves of tables that are computed from the stored fact and dimensions."""
    facts = lambda: c.read("fact_bookings").drop(FACT_PARTITION)
    table = c.read
    return [
        [
            put("fact_pass_subscription",
                lambda: FX.fact_pass_subscription(facts(), FX.plan_constants(table("dim_pass_plan")), params.as_of)),
            put("gold_movie_analytics", lambda: M.gold_movie_analytics(table("dim_movie"), facts(), table("dim_customer"))),
            put("gold_booking_trends",
                lambda: M.gold_booking_trends(facts(), table("dim_date"), table("dim_customer"), *_cal(params))),
            put("gold_customer_cohorts", lambda: M.gold_customer_cohorts(table("dim_customer"), facts())),
            put("gold_pass_daily_kpis",
                lambda: PM.gold_pass_daily_kpis(table("dim_date"), facts(), params.as_of, *_cal(params))),
        ],
        [
            put("fact_benefit_redemption",
                lambda: FX.fact_benefit_redemption(facts(), table("fact_pass_subscription"), table("dim_pass_benefit_type"))),
        ],
        [
            put("gold_pass_performance",
                lambda: PM.gold_pass_performance(
                    table("fact_pass_subscription"), table("fact_benefit_redemption"), facts(), table("dim_customer"),
                    params.as_of)),
        ],
    ]


def _putter(c: Change):
    def put(name, make, *partitioning, sources=()):
        return lambda: c.replace(name, make(), *partitioning, sources=sources)

    return put


def full_refresh(spark, data_dir, params: RunParams = DEFAULT, warehouse=None) -> DataFrame:
    """Rebuild every dimension, fact and mart in dependency order, as one change of the warehouse.

    Bronze is the folder's table; whatever a warehouse held before is replaced.
    Downstream tables read the written versions of their inputs. Readers see the
    new tables all at once when the last is written, and a failed run leaves the
    previous ones as they were. Independent tables are written concurrently. The
    figures behind tables that ``warehouse_update`` continues are stored as well.
    """
    w = warehouse or Warehouse(spark)
    s = Silver(spark, data_dir, params)
    with w.change() as c:
        for name in list(c.tables):
            c.drop(name)
        c.adopt(tables.BRONZE, tables.table_path(data_dir, tables.BRONZE))
        put = _putter(c)
        facts = lambda: c.read("fact_bookings").drop(FACT_PARTITION)
        from_bronze = lambda name, stats, rows: U.start(c, name, stats, tables.BRONZE, rows(s.bronze))
        from_facts = lambda name, stats, rows: U.start(c, name, stats, "fact_bookings", rows(facts()))

        def daily_revenue() -> DataFrame:
            days = M.revenue_days(c.read("dim_date"), facts().agg(F.min("booking_date")).scalar(), params.as_of)
            return M.finish_revenue_daily(days, from_facts("gold_revenue_daily", M.DAILY_STATS, M.calendar_rows))

        first, *later = _marts_from_facts(c, put, params)
        _run_waves([
            [
                *_catalogue_tables(put, s),
                put("dim_movie", lambda: D.finish_movies(from_bronze("dim_movie", D.MOVIE_STATS, D.movie_rows))),
                put("dim_venue", lambda: D.finish_venues(from_bronze("dim_venue", D.VENUE_STATS, D.venue_rows))),
                put("dim_customer",
                    lambda: D.finish_customers(from_bronze("dim_customer", D.CUSTOMER_STATS, D.customer_rows), "INITIAL_LOAD")),
                put("fact_bookings", lambda: _with_month(s.facts), [FACT_PARTITION], sources=c.parts(tables.BRONZE)),
            ],
            [
                *first,
                put("gold_customer_metrics",
                    lambda: M.finish_customer_metrics(
                        c.read("dim_customer"), from_facts("gold_customer_metrics", M.CUSTOMER_STATS, M.customer_rows),
                        params.as_of)),
                put("gold_revenue_daily", daily_revenue),
                put("gold_venue_performance",
                    lambda: M.finish_venue_performance(
                        c.read("dim_venue"), from_facts("gold_venue_performance", M.VENUE_STATS, M.venue_rows), params.as_of)),
            ],
            *later,
        ])
    counts = [(name, c.rows(name)) for name in SILVER_AND_GOLD]
    return spark.createDataFrame(counts, "table_name string, rows bigint").coalesce(1)


def warehouse_update(spark, data_dir, params: RunParams = DEFAULT, warehouse=None, run_ts=None) -> DataFrame:
    """Load newly landed files and bring every table of the warehouse up to date, as one change.

    Continues from the tables of the last run (``full_refresh`` where there are
    none yet). Dimensions, customer metrics, daily revenue and venue performance
    take up only what is new in bronze, from the figures that the refresh
    stored. The other marts depend on attributes that may change for old
    bookings too, and are computed from the stored fact. Without anything new
    nothing changes. Returns each table's rows before and after.
    """
    w = _own_warehouse(spark, warehouse, "warehouse_update")
    if "fact_bookings" not in w.tables():
        full_refresh(spark, data_dir, params, w)
    before = w.tables()
    with w.change() as c:
        U.load_lines(c, tables.landed_lines(spark, data_dir), run_ts or dt.datetime.now())
        new = c.missing("fact_bookings", c.parts(tables.BRONZE))
        if new:
            _bring_up_to_date(c, new, Silver(spark, data_dir, params), params)
    names = (*SILVER_AND_GOLD, tables.BRONZE, U.QUARANTINE)
    rows = [(name, before.rows(name), c.rows(name)) for name in names]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint").coalesce(1)


def _bring_up_to_date(c: Change, new: list[str], s: Silver, params: RunParams) -> None:
    put = _putter(c)
    slice_ = _with_month(FX.fact_bookings(c.read(tables.BRONZE, only=new), *_cal(params)))
    c.append("fact_bookings", slice_, [FACT_PARTITION], sources=new)

    def from_bronze(name, stats, rows, finish):
        return put(name, lambda: finish(U.follow(c, name, stats, tables.BRONZE, rows)))

    def from_facts(name, stats, rows, finish):
        return put(name, lambda: finish(U.follow(c, name, stats, "fact_bookings", rows)))

    def daily(stats: DataFrame) -> DataFrame:
        # The first day is read from the fact's file statistics.
        first = c.read("fact_bookings").agg(F.min("booking_date")).scalar()
        return M.finish_revenue_daily(M.revenue_days(c.read("dim_date"), first, params.as_of), stats)

    _run_waves([
        [
            *_catalogue_tables(put, s),
            from_bronze("dim_movie", D.MOVIE_STATS, D.movie_rows, D.finish_movies),
            from_bronze("dim_venue", D.VENUE_STATS, D.venue_rows, D.finish_venues),
            from_bronze("dim_customer", D.CUSTOMER_STATS, D.customer_rows, lambda x: D.finish_customers(x, "INITIAL_LOAD")),
        ],
        [
            from_facts("gold_customer_metrics", M.CUSTOMER_STATS, M.customer_rows,
                       lambda x: M.finish_customer_metrics(c.read("dim_customer"), x, params.as_of)),
            from_facts("gold_revenue_daily", M.DAILY_STATS, M.calendar_rows, daily),
            from_facts("gold_venue_performance", M.VENUE_STATS, M.venue_rows,
                       lambda x: M.finish_venue_performance(c.read("dim_venue"), x, params.as_of)),
        ],
        *_marts_from_facts(c, put, params),
    ])
