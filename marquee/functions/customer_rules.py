"""Customer classification rules: age groups and loyalty tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import col

# Loyalty tiers, checked in this order: (tier, minimum lifetime value, minimum bookings).
LOYALTY_TIERS = (
    ("Platinum", 50000, 20),
    ("Gold", 25000, 10),
    ("Silver", 10000, 5),
)
BASE_TIER = "Bronze"

# Age groups as (label, lowest age, highest age), inclusive; ages 56 and over are "56+".
AGE_GROUPS = (
    ("Under 18", None, 17),
    ("18-25", 18, 25),
    ("26-35", 26, 35),
    ("36-45", 36, 45),
    ("46-55", 46, 55),
    ("56+", 56, None),
)
UNKNOWN_AGE = "Unknown"


def age_number(age_text: str | Column) -> Column:
    """Age text as a whole number, rounded half up; NULL when not numeric."""
    return F.trim(col(age_text)).try_cast("decimal(38,0)")


def age_group(age: str | Column) -> Column:
    a = col(age)
    expr = None
    for label, low, high in AGE_GROUPS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (a >= F.lit(low))
        if high is not None:
            cond = cond & (a <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_AGE))


def loyalty_tier(lifetime_value: str | Column, bookings: str | Column) -> Column:
    """First tier whose value bound or booking bound is reached (inclusive)."""
    v, n = col(lifetime_value), col(bookings)
    expr = None
    for tier, min_value, min_bookings in LOYALTY_TIERS:
        cond = F.coalesce(v >= F.lit(min_value), F.lit(False)) | F.coalesce(n >= F.lit(min_bookings), F.lit(False))
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(BASE_TIER))


def recency_status(days_since_last: str | Column) -> Column:
    """Customer status from days since the last booking; no bookings is Churned."""
    d = col(days_since_last)
    return (
        F.when(d <= 30, F.lit("Active"))
        .when(d <= 90, F.lit("At Risk"))
        .when(d <= 180, F.lit("Dormant"))
        .otherwise(F.lit("Churned"))
    )
