"""Incremental jobs equal a full rebuild, and replaying a batch changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marquee.operators import incremental as INC
from marquee.operators import marts as M
from marquee.params import DEFAULT
from marquee.plans import jobs
from marquee.plans.silver import Silver
from marquee.sources import tables

CAL = (DEFAULT.calendar_start, DEFAULT.calendar_end)


def same_multiset(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_fact_bookings(spark, data, request):
    d = request.getfixturevalue(data)
    same_multiset(jobs.incremental_fact_bookings(spark, d), Silver(spark, d).facts)


def three_batches(bronze):
    """Rows by load time, so that later batches hold late rows, repeats and new versions of earlier bookings."""
    edges = [dt.datetime(2000, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1), dt.datetime(2100, 1, 1)]
    at = lambda t: F.lit(t).cast("timestamp_ntz")
    return [bronze.where((F.col("loaded_at") >= at(a)) & (F.col("loaded_at") < at(b))) for a, b in zip(edges, edges[1:], strict=False)]


def test_marts_from_two_batches_equal_a_rebuild(spark, odd_dir):
    s = Silver(spark, odd_dir)
    same_multiset(jobs.incremental_revenue_daily(spark, odd_dir), M.gold_revenue_daily(s.calendar, s.facts, s.params.as_of, *CAL))
    same_multiset(jobs.incremental_venue_performance(spark, odd_dir), M.gold_venue_performance(s.venues, s.facts, s.params.as_of))
    same_multiset(jobs.incremental_customer_metrics(spark, odd_dir), M.gold_customer_metrics(s.customers, s.facts, s.params.as_of))


def test_current_state_is_split_independent(spark, odd_dir):
    bronze = tables.bronze(spark, odd_dir)
    rows = INC.current_state_rows(bronze, *CAL)
    full = INC.latest_rows(rows)
    parts = [bronze.filter(F.col("loaded_at") < F.lit(c).cast("timestamp_ntz"))
             for c in (dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1))]
    state = INC.latest_rows(INC.current_state_rows(parts[0], *CAL))
    state = INC.upsert_latest(state, INC.current_state_rows(parts[1], *CAL))
    state = INC.upsert_latest(state, rows)
    state = INC.upsert_latest(state, rows)
    same_multiset(state.select(*full.columns), full)
    assert full.count() == full.select("booking_id").distinct().count()
