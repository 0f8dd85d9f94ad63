"""Classification rules and calendar attributes at their boundaries."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions.customer_rules import age_group, age_number, loyalty_tier, recency_status
from marquee.operators.dimensions import dim_date


def test_age_groups(spark):
    ages = ["17", "18", "25", "25.5", "55", "56", "n/a", " 40 ", "NaN", None]
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    got = [r.g for r in df.select(age_group(age_number("age")).alias("g")).collect()]
    assert got == ["Under 18", "18-25", "18-25", "26-35", "46-55", "56+", "Unknown", "36-45", "Unknown", "Unknown"]


def test_loyalty_tiers(spark):
    rows = [(Decimal("49999.99"), 19), (Decimal("50000"), 0), (None, 5), (None, 4), (Decimal("10000"), 0)]
    df = spark.createDataFrame(rows, "v decimal(10,2), n bigint")
    got = [r.t for r in df.select(loyalty_tier("v", "n").alias("t")).collect()]
    assert got == ["Gold", "Platinum", "Silver", "Bronze", "Silver"]


def test_recency(spark):
    df = spark.createDataFrame([(d,) for d in (30, 31, 90, 91, 180, 181, None)], "d int")
    got = [r.s for r in df.select(recency_status("d").alias("s")).collect()]
    assert got == ["Active", "At Risk", "At Risk", "Dormant", "Dormant", "Churned", "Churned"]


def test_calendar(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2025, 10, 20), "Dussehra"), (dt.date(2025, 10, 20), "Diwali"), (dt.date(2031, 1, 1), "Far")],
        "holiday_date date, holiday_name string",
    )
    cal = dim_date(spark, dt.date(2025, 3, 31), dt.date(2025, 12, 31), holidays)
    rows = {r.full_date: r for r in cal.collect()}
    assert len(rows) == cal.count() == 276
    assert rows[dt.date(2025, 3, 31)].fiscal_quarter_year == "FQ4-FY2024"
    assert rows[dt.date(2025, 4, 1)].fiscal_quarter_year == "FQ1-FY2025"
    d = rows[dt.date(2025, 10, 20)]
    assert (d.is_holiday, d.holiday_name) == (True, "Diwali")
    sun = rows[dt.date(2025, 4, 6)]
    assert (sun.day_of_week, sun.day_name, sun.is_weekend, sun.month_year) == (0, "Sun", True, "Apr-2025")
    assert rows[dt.date(2025, 12, 29)].week_of_year == 1
    assert cal.filter(F.col("date_key") == 20250331).count() == 1
