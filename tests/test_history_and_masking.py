"""Type-2 city history, point-in-time lookup and role masking."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.functions.masking import mask_for_role
from marquee.operators import scd2 as S
from marquee.plans import jobs
from marquee.plans.silver import Silver
from marquee.sources import tables

from .rows import bronze_rows


def test_merge_equals_rebuild(spark, odd_dir):
    merged = jobs.customer_scd2_merge(spark, odd_dir)
    full = S.versions_from_states(S.customer_day_states(tables.bronze(spark, odd_dir))).select(*S.VERSION_COLUMNS)
    assert merged.count() == full.count() and merged.exceptAll(full).count() == 0


def test_versions_are_contiguous_with_one_current(spark, sf001):
    v = jobs.customer_scd2_merge(spark, sf001)
    assert v.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).filter("c != 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("version_number")
    gaps = v.withColumn("next", F.lead("effective_date").over(w)).filter(
        F.col("next").isNotNull() & (F.col("next") != F.col("expiry_date"))
    )
    assert gaps.count() == 0


def test_city_change_opens_version(spark):
    # Made-up customer moving from Alpha to Beta and back.
    rows = [
        dict(booking_id="B1", user_id="U1", venue_id="V", booking_date="2025-01-01", customer_city="Alpha"),
        dict(booking_id="B2", user_id="U1", venue_id="V", booking_date="2025-02-01", customer_city="Beta"),
        dict(booking_id="B3", user_id="U1", venue_id="V", booking_date="2025-02-01", customer_city="Beta",
             loaded_at="2025-02-01T00:00:00"),
        dict(booking_id="B4", user_id="U1", venue_id="V", booking_date="2025-03-01", customer_city="Alpha"),
    ]
    v = S.versions_from_states(S.customer_day_states(bronze_rows(spark, rows))).orderBy("version_number").collect()
    assert [(r.version_number, r.customer_city, r.change_reason) for r in v] == [
        (1, "Alpha", "INITIAL_LOAD"), (2, "Beta", "CITY_CHANGE"), (3, "Alpha", "CITY_CHANGE")]
    assert v[0].expiry_date == dt.date(2025, 2, 1) and v[2].is_current


def test_version_as_of_keeps_every_booking(spark, sf001):
    s = Silver(spark, sf001)
    out = jobs.customer_version_as_of(spark, sf001)
    assert out.count() == s.facts.filter(F.trim("customer_id") != "").count()


def test_masking(spark):
    # Made-up personal data.
    df = spark.createDataFrame(
        [("U1", "Nila Varo", "nila.varo@mailbox.test", "+99-9564446374", "Alpha", 100.0),
         ("U2", "Mono", None, None, "Beta", 5.0)],
        "customer_id string, customer_name string, customer_email string, customer_phone string, "
        "customer_city string, user_lifetime_value double",
    ).withColumn("user_lifetime_value", F.col("user_lifetime_value").cast("decimal(10,2)"))
    a = {r.customer_id: r for r in mask_for_role(df, "ANALYST").collect()}
    assert (a["U1"].customer_name, a["U1"].customer_email, a["U1"].customer_phone) == (
        "Nila V.", "ni****@m****.test", "******6374")
    assert a["U1"].user_lifetime_value is None and a["U2"].customer_name == "Mono" and a["U2"].customer_email is None
    s = {r.customer_id: r for r in mask_for_role(df, "SUPPORT").collect()}
    assert s["U1"].user_lifetime_value is not None and s["U1"].customer_city == "Alpha"
    e = mask_for_role(df, "ENGINEER").collect()
    assert {r.customer_email for r in e} == {"nila.varo@mailbox.test", None}
