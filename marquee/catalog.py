"""Catalogue of the published jobs, by table or report name.

Every entry takes ``(spark, data_dir)`` plus optional keyword parameters and
returns a DataFrame. ``python -m marquee`` runs entries from the command line.
"""

from __future__ import annotations

from .plans import jobs
from .streaming import jobs as streams

JOBS = {
        "category_revenue_mix": jobs.category_revenue_mix,
        "customer_rfm_scores": jobs.customer_rfm_scores,
        "customer_status_distribution": jobs.customer_status_distribution,
        "lifetime_value_histogram": jobs.lifetime_value_histogram,
        "genre_popularity": jobs.genre_popularity,
        "day_of_week_patterns": jobs.day_of_week_patterns,
        "fiscal_quarter_revenue": jobs.fiscal_quarter_revenue,
        "holiday_revenue_lift": jobs.holiday_revenue_lift,
        "shared_pass_ids": jobs.shared_pass_ids,
        "pass_revenue_summary": jobs.pass_revenue_summary,
        "dim_date": jobs.build_dim_date,
        "dim_movie": jobs.build_dim_movie,
        "dim_venue": jobs.build_dim_venue,
        "dim_customer_initial": jobs.build_dim_customer_initial,
        "dim_customer_incremental": jobs.build_dim_customer_incremental,
        "dim_customer_stream": streams.stream_dim_customer,
        "customer_scd2_merge": jobs.customer_scd2_merge,
        "customer_version_as_of": jobs.customer_version_as_of,
        "dim_pass_plan": jobs.build_dim_pass_plan,
        "dim_pass_benefit_type": jobs.build_dim_pass_benefit_type,
        "fact_bookings": jobs.build_fact_bookings,
        "fact_pass_subscription": jobs.build_fact_pass_subscription,
        "subscription_status": jobs.subscription_status,
        "subscription_economics": jobs.subscription_economics,
        "subscription_utilization": jobs.subscription_utilization,
        "subscription_first_benefit": jobs.subscription_first_benefit,
        "subscription_segments": jobs.subscription_segments,
        "fact_benefit_redemption": jobs.build_fact_benefit_redemption,
        "redemption_sequence": jobs.redemption_sequence,
        "redemption_amounts": jobs.redemption_amounts,
        "repeat_pass_buyers": jobs.repeat_pass_buyers,
        "full_refresh": jobs.full_refresh,
        "incremental_fact_bookings": jobs.incremental_fact_bookings,
        "incremental_revenue_daily": jobs.incremental_revenue_daily,
        "incremental_venue_performance": jobs.incremental_venue_performance,
        "incremental_customer_metrics": jobs.incremental_customer_metrics,
        "booking_current_state": jobs.booking_current_state,
        "stream_daily_revenue": streams.stream_daily_revenue,
        "approx_daily_unique_customers": jobs.approx_daily_unique_customers,
        "approx_venue_reach": jobs.approx_venue_reach,
        "booking_value_quantiles": jobs.booking_value_quantiles,
        "load_validation": jobs.load_validation,
        "quarantine_split": jobs.quarantine_split,
        "quarantine_remediate": jobs.quarantine_remediate,
        "warehouse_update": jobs.warehouse_update,
        "movie_recommendations": jobs.movie_recommendations,
        "pass_before_after": jobs.pass_before_after,
        "quarantine_summary": jobs.quarantine_summary,
        "quarantine_top_errors": jobs.quarantine_top_errors,
        "quarantine_by_file": jobs.quarantine_by_file,
        "quarantine_aging": jobs.quarantine_aging,
        "duplicate_bookings_report": jobs.duplicate_bookings_report,
        "late_arrival_report": jobs.late_arrival_report,
        "gold_customer_metrics": jobs.build_gold_customer_metrics,
        "gold_revenue_daily": jobs.build_gold_revenue_daily,
        "gold_venue_performance": jobs.build_gold_venue_performance,
        "gold_movie_analytics": jobs.build_gold_movie_analytics,
        "gold_booking_trends": jobs.build_gold_booking_trends,
        "gold_customer_cohorts": jobs.build_gold_customer_cohorts,
        "retention_curve": jobs.retention_curve,
        "gold_venue_daily_metrics": jobs.build_gold_venue_daily_metrics,
        "venue_revenue_rank": jobs.venue_revenue_rank,
        "movie_booking_rank": jobs.movie_booking_rank,
        "gold_pass_performance": jobs.build_gold_pass_performance,
        "pass_performance_status": jobs.pass_performance_status,
        "pass_roi": jobs.pass_roi,
        "pass_engagement": jobs.pass_engagement,
        "pass_redemption_timing": jobs.pass_redemption_timing,
        "pass_segments": jobs.pass_segments,
        "gold_pass_daily_kpis": jobs.build_gold_pass_daily_kpis,
        "pass_daily_bookings": jobs.pass_daily_bookings,
        "pass_daily_discounts": jobs.pass_daily_discounts,
        "pass_vs_non_pass": jobs.pass_vs_non_pass,
        "pass_moving_averages": jobs.pass_moving_averages,
        "venues_by_category_set": jobs.venues_by_category_set,
        "top_venues": jobs.top_venues,
        "venue_type_distribution": jobs.venue_type_distribution,
        "venue_city_distribution": jobs.venue_city_distribution,
        "venue_pass_support": jobs.venue_pass_support,
        "multi_category_venues": jobs.multi_category_venues,
        "venue_completeness": jobs.venue_completeness,
        "mask_customers_for_role": jobs.mask_customers_for_role,
        "standardize_category": jobs.standardize_booking_categories,
        "pass_adoption_by_city": jobs.pass_adoption_by_city,
        "benefit_popularity": jobs.benefit_popularity,
        "pass_daily_activity": jobs.pass_daily_activity,
        "weekly_unique_customers": jobs.weekly_unique_customers,
        "customer_city_moves": jobs.customer_city_moves,
        "venue_utilization_trend": jobs.venue_utilization_trend,
}
