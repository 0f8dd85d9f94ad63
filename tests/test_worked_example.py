"""A six-booking example whose figures were derived by hand.

Customers, ids and amounts are made up for the test. One pass (P1) belongs
to U1; U2 books without a pass. Silver and gold define some pass figures
differently, and both definitions are checked.
"""

import datetime as dt
from decimal import Decimal

import pytest

from marquee.operators import dimensions as D
from marquee.operators import facts as FX
from marquee.operators import marts as M

from .rows import bronze_rows

AS_OF = dt.date(2026, 2, 15)
CAL = (dt.date(2024, 10, 1), dt.date(2026, 12, 31))


def _booking(bid, user, pass_id, date, cat, base, total, snack=None, tdisc=None, voucher=None, instant=None,
             sdisc=None, cancelled=False):
    return dict(
        booking_id=bid, user_id=user, venue_id="V1", pass_subscription_id=pass_id, booking_date=date,
        booking_category=cat, ticket_base_amount=base, snack_amount=snack, pass_ticket_discount=tdisc,
        pass_dining_voucher=voucher, restaurant_instant_discount=instant, pass_snack_discount=sdisc,
        total_amount=total, quantity=2, customer_city="Alpha", customer_gender="Female", age="30",
        cancellation_date=(dt.date.fromisoformat(date) + dt.timedelta(days=1)).isoformat() if cancelled else None,
        booking_status="CANCELLED" if cancelled else "CONFIRMED", payment_status="SUCCESS",
    )


ROWS = [
    _booking("B1", "U1", "P1", "2026-01-10", "Movies", 600, 300, tdisc=300),
    _booking("B2", "U1", "P1", "2026-01-12", "Dining", 2000, 1550, voucher=250, instant=200),
    _booking("B3", "U1", "P1", "2026-01-20", "Dining", 1800, 1620, instant=180),
    _booking("B4", "U1", "P1", "2026-02-01", "Movies - Snacks", 500, 890, snack=800, tdisc=250, sdisc=160),
    _booking("B5", "U2", None, "2026-01-10", "Food Festival", 1000, 1000, cancelled=True),
    _booking("B6", "U2", None, "2026-01-12", "Dining", 1600, 1440, instant=160),
]


@pytest.fixture(scope="module")
def example(spark):
    bronze = bronze_rows(spark, ROWS)
    facts = FX.fact_bookings(bronze, *CAL)
    plans = spark.createDataFrame(
        [("PLAN-1", "Quarterly", Decimal("199.00"), 90, 3, 2, True, dt.date(2026, 1, 1), None, True, 1, True)],
        "pass_plan_id string, plan_name string, plan_price decimal(10,2), validity_days int, "
        "movie_benefit_limit int, dining_benefit_limit int, snack_is_unlimited boolean, "
        "effective_from_date date, effective_to_date date, is_current boolean, version_number int, is_active boolean",
    )
    types = spark.createDataFrame(
        [
            ("MOVIE_FREE_TICKET", "Movie", Decimal("100"), 3, None),
            ("DINING_VOUCHER_250", "Dining", Decimal("250"), 2, Decimal("1500")),
            ("SNACK_DISCOUNT_20PCT", "Snack", Decimal("20"), 999, Decimal("750")),
        ],
        "benefit_type_id string, benefit_category string, discount_value decimal(10,2), usage_limit int, "
        "min_transaction_value decimal(10,2)",
    )
    plan = FX.plan_constants(D.dim_pass_plan(plans))
    subs = FX.fact_pass_subscription(facts, plan, AS_OF)
    red = FX.fact_benefit_redemption(facts, subs, D.dim_pass_benefit_type(types))
    customers = D.dim_customer_initial(bronze)
    return dict(bronze=bronze, facts=facts, subs=subs, red=red, customers=customers)


def test_silver_subscription(example):
    s = example["subs"].collect()
    assert len(s) == 1
    r = s[0]
    assert (r.start_date, r.end_date) == (dt.date(2026, 1, 10), dt.date(2026, 4, 10))
    assert r.subscription_status == "Active" and r.days_until_expiry == 54
    assert r.total_discounts_given == Decimal("1340.00")
    assert r.snack_discounts_given == Decimal("160.00")
    assert r.net_revenue_impact == Decimal("-1141.00")
    assert r.discount_to_revenue_ratio == Decimal("673.37")
    assert (r.movie_utilization_pct, r.dining_utilization_pct, r.overall_utilization_pct) == (66.67, 50.0, 60.0)
    assert r.movie_bookings == 2
    assert r.bookings_per_week == 0.31
    assert r.customer_type == "Regular User"
    assert r.days_to_first_redemption == 0 and r.first_benefit_type == "Movie"


def test_redemptions(example):
    rows = {r.booking_id: r for r in example["red"].collect()}
    assert set(rows) == {"B1", "B2", "B3", "B4"}
    assert (rows["B1"].benefit_category, rows["B1"].usage_sequence, rows["B1"].discount_amount) == (
        "Movie", 1, Decimal("300.00"))
    assert (rows["B2"].benefit_category, rows["B2"].discount_amount) == ("Dining Voucher", Decimal("250.00"))
    assert rows["B3"].benefit_category == "Restaurant Instant" and rows["B3"].benefit_type_key is None
    assert (rows["B4"].benefit_category, rows["B4"].usage_sequence) == ("Movie", 2)


def test_customer_metrics(example):
    m = {r.customer_id: r for r in M.gold_customer_metrics(example["customers"], example["facts"], AS_OF).collect()}
    u1, u2 = m["U1"], m["U2"]
    assert (u1.total_bookings, u1.movie_bookings, u1.dining_bookings, u1.event_bookings) == (4, 1, 2, 1)
    assert u1.lifetime_revenue == Decimal("4360.00") and u1.customer_status == "Active"
    assert (u2.dining_bookings, u2.lifetime_revenue, u2.cancellation_rate_pct) == (2, Decimal("2440.00"), 50.0)
    assert u2.customer_status == "At Risk"


def test_revenue_daily(example, spark):
    cal = D.dim_date(spark, *CAL)
    daily = M.gold_revenue_daily(cal, example["facts"], AS_OF, *CAL).orderBy("booking_date").limit(3).collect()
    assert [r.total_revenue for r in daily] == [Decimal("1300.00"), Decimal("0.00"), Decimal("2990.00")]
    assert [r.revenue_7day_ma for r in daily] == [1300.0, 650.0, 1430.0]


def test_cohorts(example):
    c = M.gold_customer_cohorts(example["customers"], example["facts"]).orderBy("activity_month").collect()
    jan = [r for r in c if r.cohort_month == dt.date(2026, 1, 1)]
    assert [(r.cohort_size, r.retention_rate_pct) for r in jan] == [(2, 100.0), (2, 50.0)]
