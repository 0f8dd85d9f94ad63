"""Load validation and the quarantine of landed CSV lines.

Every landed data line is either loaded into bronze or quarantined with its
original text and the list of its errors; never both, never neither. Fixes
entered by operators are applied field by field and the line is validated
again. All steps are per-line column expressions plus small aggregates keyed
by file or error, so they scale with the number of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import pct
from ..sources.landing import bronze_batch_load, failing_fields, line_errors, normalize_field, parse_lines
from ..sources.schema import BRONZE_COLUMNS

STATUS_NEW = "NEW"
STATUS_REMEDIATED = "REMEDIATED"
STATUS_STILL_INVALID = "STILL_INVALID"


LINE_KEY = ["source_file", "line_number"]


def data_lines(landed: DataFrame) -> DataFrame:
    """Landed lines other than each file's header (line 1), split into fields."""
    return parse_lines(landed.filter(F.col("line_number") > 1))


def load_validation(landed: DataFrame) -> DataFrame:
    """One row per failing field of a landed data line, with the reason."""
    return failing_fields(data_lines(landed), LINE_KEY)


def quarantine_split(landed: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split landed data lines into bronze rows and quarantined lines.

    Returns ``(good_bronze_rows, quarantined)``. The failing lines are the
    keys of the error table; an anti-join gives the loadable lines and an
    inner join the quarantined ones, so the two outputs partition the input.
    """
    lines = data_lines(landed)
    errs = line_errors(lines, LINE_KEY)
    good = loadable(landed, errs, run_ts)
    quarantined = lines.join(errs, LINE_KEY).select(
        "source_file",
        "line_number",
        "line_text",
        "errors",
        F.lit(STATUS_NEW).alias("status"),
        F.lit(run_ts).cast("timestamp").alias("quarantined_at"),
        "fields",
        F.array().cast("array<string>").alias("fixed_columns"),
        "landed_at",
    )
    return good, quarantined


def loadable(landed: DataFrame, failing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bronze rows of the landed data lines that are not among the ``failing`` ones."""
    return bronze_batch_load(data_lines(landed).join(failing.select(*LINE_KEY), LINE_KEY, "left_anti"), run_ts)


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Per line, a map of field number to its most recent fixed value (of equally recent ones the greatest)."""
    per_field = fixes.where(F.col("field_number").between(1, len(BRONZE_COLUMNS))).groupBy("source_file", "line_number", "field_number").agg(
        F.max_by("new_value", F.struct("fixed_at", "new_value")).alias("new_value")
    )
    return per_field.groupBy("source_file", "line_number").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("field_number").cast("int"), "new_value"))).alias("fixes")
    )


def quarantine_remediate(quarantined: DataFrame, fixes: DataFrame) -> DataFrame:
    """Quarantined lines with all fixes applied to their fields, validated again.

    REMEDIATED lines now pass (``bronze_batch_load`` types them), STILL_INVALID
    ones had a fix but fail, NEW ones had none. ``fixed_columns`` names the
    columns that fixes replaced. A fix with an empty value sets the field to
    NULL. Fixes apply to the fields of ``line_text``, so repeating the step with
    more fixes gives the same as applying all of them at once.
    """
    lines = parse_lines(quarantined.drop("status", "fixed_columns")).join(latest_fixes(fixes), LINE_KEY, "left")
    fixed = F.transform(
        "fields",
        lambda x, i: F.when(
            F.map_contains_key(F.col("fixes"), i + 1), normalize_field(F.element_at(F.col("fixes"), i + 1))
        ).otherwise(x),
    )
    names = F.array(*[F.lit(c) for c in BRONZE_COLUMNS])
    touched = F.array_sort(F.transform(F.map_keys("fixes"), lambda n: F.element_at(names, n)))
    has_fix = F.col("fixes").isNotNull()
    lines = lines.select(
        *[c for c in quarantined.columns if c not in ("fields", "status", "fixed_columns")],
        F.when(has_fix, fixed).otherwise(F.col("fields")).alias("fields"),
        F.coalesce(touched, F.array().cast("array<string>")).alias("fixed_columns"),
    )
    left = line_errors(lines.where(F.size("fixed_columns") > 0), LINE_KEY).select(*LINE_KEY, F.col("errors").alias("left"))
    is_fixed = F.size("fixed_columns") > 0
    errors = F.when(is_fixed, F.coalesce("left", F.array().cast("array<string>"))).otherwise(F.col("errors"))
    status = (
        F.when(~is_fixed, F.lit(STATUS_NEW))
        .when(F.col("left").isNull(), F.lit(STATUS_REMEDIATED))
        .otherwise(F.lit(STATUS_STILL_INVALID))
    )
    return lines.join(left, LINE_KEY, "left").withColumns({"errors": errors, "status": status}).select(*quarantined.columns)


def quarantine_summary(remediated: DataFrame) -> DataFrame:
    return remediated.groupBy("status").agg(
        F.count(F.lit(1)).alias("quarantined_lines"), F.count_distinct("source_file").alias("files")
    )


def quarantine_top_errors(landed: DataFrame, k: int = 10) -> DataFrame:
    """The k (column, error) pairs failing the most lines, ranked."""
    errs = load_validation(landed)
    counts = errs.groupBy("column_name", "error").agg(F.count_distinct(*LINE_KEY).alias("lines"))
    # One row per (column, error) pair: a few hundred rows at most to rank.
    w = Window.orderBy(F.col("lines").desc(), "column_name", "error")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "column_name", "error", "lines")
    )


def quarantine_by_file(landed: DataFrame) -> DataFrame:
    """Per landed file with a failing data line: data lines, bad lines, errors, share."""
    files = landed.groupBy("source_file").agg(
        F.count_if(F.col("line_number") > 1).alias("data_lines"), F.min("landed_at").alias("first_landed_at")
    )
    bad = (
        line_errors(data_lines(landed), LINE_KEY)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.sum("error_count").cast("bigint").alias("error_count"))
    )
    return bad.join(files, "source_file").select(
        "source_file", "data_lines", "bad_lines", "error_count",
        pct("bad_lines", "data_lines").alias("bad_pct"),
        "first_landed_at",
    )


# Age bands of unresolved lines: (label, lowest age in days, highest age in days).
AGE_BANDS = (("0-1", None, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31+", 31, None))


def quarantine_aging(remediated: DataFrame, as_of: dt.date) -> DataFrame:
    unresolved = remediated.filter(F.col("status").isin(STATUS_NEW, STATUS_STILL_INVALID))
    age = F.datediff(F.lit(as_of), F.to_date("landed_at"))
    band = None
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        unresolved.withColumn("age_band", band)
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("unresolved_lines"), F.min("landed_at").alias("oldest_landed_at"))
    )
