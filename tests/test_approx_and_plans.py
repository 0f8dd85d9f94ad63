"""Sketch accuracy against exact counts, and the shape of physical plans."""

from pyspark.sql import functions as F

from marquee.functions import exprs as X
from marquee.operators import approx as A
from marquee.operators import recommendations as RC
from marquee.operators import reports as R
from marquee.plans import jobs
from marquee.sources import tables

from .rows import bronze_rows


def test_daily_estimates_within_five_percent(spark, sf001):
    bronze = tables.bronze(spark, sf001)
    exact = bronze.filter(X.present("booking_id")).groupBy("booking_date").agg(
        F.count_distinct(F.when(X.present("user_id"), F.trim("user_id"))).alias("c"),
        F.count_distinct(F.trim("booking_id")).alias("b"),
    )
    j = A.approx_daily_unique_customers(bronze).join(exact, "booking_date")
    bad = j.filter((F.abs(F.col("approx_customers") - F.col("c")) > 0.05 * F.col("c"))
                   | (F.abs(F.col("approx_bookings") - F.col("b")) > 0.05 * F.col("b")))
    assert bad.count() == 0 and j.count() == exact.count()


def test_weekly_rollup_from_sketches(spark, sf001):
    bronze = tables.bronze(spark, sf001)
    weekly = A.weekly_unique_from_sketches(A.daily_unique_sketches(bronze))
    exact = bronze.filter(X.present("booking_id")).groupBy(
        F.date_trunc("week", "booking_date").cast("date").alias("week_start")
    ).agg(F.count_distinct(F.trim("booking_id")).alias("b"))
    j = weekly.join(exact, "week_start")
    assert j.filter(F.abs(F.col("approx_bookings") - F.col("b")) > 0.05 * F.col("b")).count() == 0


def test_venue_reach_small_counts_exact(spark, odd_dir):
    bronze = tables.bronze(spark, odd_dir)
    exact = bronze.filter(X.present("venue_id")).groupBy(F.trim("venue_id").alias("venue_id")).agg(
        F.count_distinct(F.when(X.present("user_id"), F.trim("user_id"))).alias("c"),
        F.count_distinct(F.trim("customer_city")).alias("k"),
    )
    j = A.approx_venue_reach(bronze).join(exact, "venue_id")
    assert j.filter((F.col("c") < 10) & (F.col("approx_customers") != F.col("c"))).count() == 0
    assert j.filter((F.col("k") < 10) & (F.col("approx_cities") != F.col("k"))).count() == 0
    assert j.filter(F.abs(F.col("approx_customers") - F.col("c")) > 0.05 * F.col("c")).count() == 0


def test_quantiles_are_actual_values_near_exact_rank(spark, sf001):
    bronze = tables.bronze(spark, sf001)
    q = {r.bucket: r for r in A.booking_value_quantiles(bronze).collect()}
    rows = bronze.filter(X.present("booking_id") & F.col("total_amount").isNotNull()).select(
        X.trend_bucket(F.trim("booking_category")).alias("bucket"), "total_amount"
    ).collect()
    import math
    for bucket, r in q.items():
        vals = sorted(x.total_amount for x in rows if x.bucket == bucket)
        n = len(vals)
        assert r.rows == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            target = math.ceil(p * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_cartesian(spark, sf001):
    for fn in (jobs.customer_status_distribution, jobs.pass_roi, jobs.pass_vs_non_pass, jobs.load_validation,
               jobs.customer_version_as_of, jobs.venue_revenue_rank, jobs.pass_daily_activity):
        plan = _physical(fn(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (fn.__name__, bad)


def test_scan_prunes_columns(spark, sf001):
    plan = _physical(jobs.day_of_week_patterns(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("review_text" not in line for line in read)


def test_filtered_distinct_counts_share_one_copy(spark, sf001):
    """Nine booking counts with different filters plus one customer count expand each row at most twice."""
    from marquee.operators import marts as M
    from marquee.plans.silver import Silver

    plan = _physical(M.daily_revenue_stats(Silver(spark, sf001).facts))
    expand = [line for line in plan.splitlines() if "Expand [" in line]
    assert expand
    for line in expand:
        # Three projections (plain aggregates, customers, bookings) and the output attribute list.
        assert line.count("[booking_date#") == 4


def test_ranks_equal_a_window_over_all_rows(spark):
    from pyspark.sql import Window

    from marquee.operators.ranking import with_rank

    df = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.hash("id"), F.lit(150))).alias("n"))
    want = df.withColumn("place", F.rank().over(Window.orderBy(F.desc("n"))))
    got = with_rank(df, "n", "place", ranges=9).select(want.columns)
    assert got.count() == 1000 and got.exceptAll(want).count() == 0
    assert with_rank(df.limit(0), "n", "place").count() == 0


def _shuffled_bytes(df) -> int:
    """Bytes that a query's shuffles write, by the metrics of its finished plan."""
    df.collect()
    plan, total = df._jdf.queryExecution().executedPlan(), 0
    todo = [plan]
    while todo:
        node = todo.pop()
        if node.metrics().contains("shuffleBytesWritten"):
            total += node.metrics().apply("shuffleBytesWritten").value()
        inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan", "TableCacheQueryStageExec": "plan"}
        name = node.getClass().getSimpleName()
        todo += [getattr(node, inner[name])()] if name in inner else [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_recommendations_send_titles_and_not_candidates(spark):
    # Made up: 400 customers with 2 of 40 titles each, so that everyone has dozens of candidates.
    titles = spark.range(800).selectExpr("concat('c', id % 400) AS customer_id", "concat('t', (id * 7 + id DIV 400 * (1 + id % 13)) % 40) AS movie_id").distinct().localCheckpoint()
    numbers = RC.numbered_titles(titles).localCheckpoint()
    owned = titles.join(numbers, "movie_id").select("customer_id", "title").localCheckpoint()
    similarity = RC.title_similarity(owned, numbers).localCheckpoint()
    few = RC.recommend_movies(owned, similarity, numbers, 3)
    assert _shuffled_bytes(few) < 40 * 800

    has, customers = {}, {}
    for r in titles.collect():
        has.setdefault(r.customer_id, set()).add(r.movie_id)
        customers.setdefault(r.movie_id, set()).add(r.customer_id)
    alike = {(a, b): len(customers[a] & customers[b]) / (len(customers[a]) * len(customers[b])) ** 0.5 for a in customers for b in customers if a != b}
    expected = set()
    for c, own in has.items():
        scores = [(-round(sum(alike[m, t] for m in own), 6), t) for t in customers if t not in own]
        expected |= {(c, i + 1, t, -s) for i, (s, t) in enumerate(sorted(x for x in scores if x[0] < 0)[:3])}
    assert {tuple(r) for r in few.select("customer_id", "rank", "movie_id", "score").collect()} == expected


def test_recommendations_without_broadcast_are_the_same(spark, monkeypatch):
    titles = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("c", "w")], "customer_id string, movie_id string")
    numbers = RC.numbered_titles(titles).localCheckpoint()
    owned = titles.join(numbers, "movie_id").select("customer_id", "title")
    similarity = RC.title_similarity(owned, numbers)
    monkeypatch.setattr(RC, "BROADCAST_PAIRS", 0)
    found = RC.recommend_movies(owned, similarity, numbers, 10).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "z", 0.707107), ("b", 1, "x", 0.707107)]


def test_duplicate_report_sends_fingerprints_and_not_whole_rows(spark):
    # Made-up bookings, each twice: every third pair differs only in which of two columns holds the text.
    long_text = "-".join(str(i * i) for i in range(400))
    rows = [{"booking_id": f"b{i}", "booking_date": "2026-01-01", "review_text": f"{i}{long_text}"} for i in range(60)]
    again = [r | ({"review_text": None, "promo_code": r["review_text"]} if i % 3 == 0 else {}) for i, r in enumerate(rows)]
    bronze = bronze_rows(spark, rows + again)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = R.duplicate_bookings_report(bronze)
        assert _shuffled_bytes(report) < 120 * 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.booking_id: (r.row_count, r.distinct_versions, r.files) for r in report.collect()} == {f"b{i}": (2, 2 if i % 3 == 0 else 1, 1) for i in range(60)}


def test_distinct_counts_beside_wide_figures_copy_no_rows(spark):
    from marquee.operators.running import Distinct, Stats

    rows = spark.createDataFrame(
        [("a", "x", 1, 5), ("a", "x", 2, None), ("a", None, 2, 7), ("b", None, None, 1), ("b", "y", None, -1)], "k string, v string, w int, n int"
    )
    declared = {"total": ("sum", "n")}, {"values": Distinct("v"), "positive": Distinct("v", "n > 0"), "others": Distinct("w")}
    apart, together = Stats("k", *declared, apart=True).of(rows), Stats("k", *declared).of(rows)
    assert sorted(apart.collect()) == sorted(together.collect()) == [("a", 12, 1, 1, 2), ("b", 0, 1, 0, 0)]
    assert "Expand" in _physical(together) and "Expand" not in _physical(apart)


def test_the_fact_is_laid_out_without_sampling_it(spark):
    """A range partitioning would compute every row twice, first to sample the keys."""
    # Made-up bookings on two days of different months.
    rows = spark.createDataFrame([(f"b{i}", f"2026-0{1 + i % 2}-01") for i in range(100)], "booking_id string, booking_date string")
    laid_out = jobs._with_month(rows.withColumn("booking_date", F.to_date("booking_date")))
    assert "rangepartitioning" not in _physical(laid_out) and "hashpartitioning(booking_month" in _physical(laid_out)
    assert {(r.booking_month, r["count"]) for r in laid_out.groupBy("booking_month").count().collect()} == {("2026-01", 50), ("2026-02", 50)}
