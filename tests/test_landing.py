"""Parsing, validating and typing landed CSV lines.

The lines below are made up for the test, including the deliberately broken ones.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import quality as Q
from marquee.sources import tables
from marquee.sources.landing import bronze_batch_load, parse_lines
from marquee.sources.schema import BRONZE_COLUMNS


def _line(overrides: dict) -> str:
    values = {c: "" for c in BRONZE_COLUMNS}
    values.update(booking_id="BK1", user_id="U1", venue_id="V1", booking_date="2026-04-20", quantity="2",
                  total_amount="100.50")
    values.update(overrides)
    return ",".join(values[c] for c in BRONZE_COLUMNS)


def _landed(spark, lines):
    rows = [("f.csv", 1, "HEADER", dt.datetime(2026, 4, 25, 1, 0))]
    rows += [("f.csv", i + 2, t, dt.datetime(2026, 4, 25, 1, 0)) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line_text string, landed_at timestamp_ntz")


def test_split_handles_quotes_tokens_and_widths(spark):
    lines = spark.createDataFrame(
        [
            ('  "a, b" , NULL,null,None,,"say ""hi""",x',),
            (",lead",),
            (",".join(str(i) for i in range(80)),),
        ],
        "line_text string",
    )
    rows = parse_lines(lines).select("fields").collect()
    f0 = rows[0].fields
    assert len(f0) == 74
    assert f0[:7] == ["a, b", None, None, None, None, 'say "hi"', "x"]
    assert all(v is None for v in f0[7:])
    assert rows[1].fields[:2] == [None, "lead"]
    assert rows[2].fields[-1] == "73" and len(rows[2].fields) == 74


def test_errors_by_kind(spark):
    lines = [
        _line({}),
        _line({"quantity": "12..5", "ticket_base_amount": "123456789.99"}),
        _line({"booking_id": "NULL", "booking_date": "30/04/2026", "certification": "X" * 11}),
        _line({"event_date": "2025-02-30", "booking_time": "25:00:00"}),
    ]
    errs = Q.load_validation(_landed(spark, lines)).collect()
    got = sorted((r.line_number, r.column_name, r.error) for r in errs)
    assert got == [
        (3, "quantity", "NOT_NUMBER"),
        (3, "ticket_base_amount", "OVERFLOW"),
        (4, "booking_date", "BAD_DATE"),
        (4, "booking_id", "MISSING"),
        (4, "certification", "TOO_LONG"),
    ]


def test_typed_load_is_lenient_for_optional_dates(spark):
    lines = [_line({"event_date": "2025-02-30", "booking_time": "9:05:01", "rating": "4.55"})]
    parsed = parse_lines(_landed(spark, lines).filter("line_number > 1"))
    row = bronze_batch_load(parsed, dt.datetime(2026, 5, 1)).collect()[0]
    assert row.event_date is None
    assert row.booking_time == "09:05:01"
    assert row.rating == Decimal("4.6")
    assert row.total_amount == Decimal("100.50")
    assert row.source_file == "f.csv" and row.loaded_at == dt.datetime(2026, 5, 1)


def test_quarantine_partitions_every_data_line(spark, sf001):
    from marquee.sources import tables

    landed = tables.landed_lines(spark, sf001)
    good, bad = Q.quarantine_split(landed, dt.datetime(2026, 5, 1))
    data = landed.filter("line_number > 1").count()
    assert good.count() + bad.count() == data
    assert bad.filter(F.size("errors") == 0).count() == 0
    labels = bad.select(F.explode("errors")).distinct().count()
    assert labels > 0


def test_remediation_statuses(spark):
    lines = [_line({"quantity": "abc"}), _line({"quantity": "abc"}), _line({"user_id": ""})]
    landed = _landed(spark, lines)
    fixes = spark.createDataFrame(
        [
            ("f.csv", 2, 10, "quantity", "7", "ops", dt.datetime(2026, 5, 2)),
            ("f.csv", 2, 10, "quantity", "x", "ops", dt.datetime(2026, 5, 1)),
            ("f.csv", 3, 10, "quantity", "still bad", "ops", dt.datetime(2026, 5, 2)),
            # Of two values fixed at the same time the greater one counts, whoever entered it.
            ("f.csv", 2, 9, "ticket_type", "Gold", "zoe", dt.datetime(2026, 5, 2)),
            ("f.csv", 2, 9, "ticket_type", "Silver", "amy", dt.datetime(2026, 5, 2)),
            ("f.csv", 99, 10, "quantity", "1", "ops", dt.datetime(2026, 5, 2)),
        ],
        "source_file string, line_number bigint, field_number int, field_name string, new_value string, "
        "fixed_by string, fixed_at timestamp_ntz",
    )
    _, bad = Q.quarantine_split(landed, dt.datetime(2026, 5, 3))
    found = Q.quarantine_remediate(bad, fixes)
    got = {r.line_number: (r.status, r.fixed_columns, r.errors) for r in found.collect()}
    assert got == {
        2: ("REMEDIATED", ["quantity", "ticket_type"], []),
        3: ("STILL_INVALID", ["quantity"], ["quantity:NOT_NUMBER"]),
        4: ("NEW", [], ["user_id:MISSING"]),
    }
    repaired = bronze_batch_load(found.where("line_number = 2"), dt.datetime(2026, 5, 3)).first()
    assert (repaired.quantity, repaired.ticket_type) == (7, "Silver")


def test_long_quoted_fields_are_parsed_and_reported(spark):
    texts = ["x" * 2_000, "y" * 300_000, 'say ""no"" ' * 1_000]
    lines = [_line({"review_text": f'"{t}"'}) for t in texts]
    landed = _landed(spark, lines)
    at = BRONZE_COLUMNS.index("review_text")
    fields = {r.line_number: r.fields[at] for r in parse_lines(landed).collect()}
    assert [fields[i + 2] for i in range(3)] == [t.replace('""', '"').strip() for t in texts]
    errors = {(r.line_number, r.column_name, r.error) for r in Q.load_validation(landed).collect()}
    assert errors == {(i + 2, "review_text", "TOO_LONG") for i in range(3)}


def test_subscriptions_stay_without_a_current_plan(spark, sf0001):
    from marquee.operators import facts as FX
    from marquee.params import DEFAULT
    from marquee.plans.silver import Silver

    silver = Silver(spark, sf0001, DEFAULT)
    usual, without = silver.subscriptions, FX.fact_pass_subscription(silver.facts, None, DEFAULT.as_of)
    assert [f.name for f in without.schema] == [f.name for f in usual.schema]
    assert without.count() == usual.count() > 0
    assert without.where("pass_plan_price is not null or end_date is not null").count() == 0
