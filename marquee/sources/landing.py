"""Reading landed CSV booking files: parse, validate and type.

The feed is a comma-separated file with one header line and 74 positional
fields, optionally double-quoted (a doubled quote is a literal quote), with
padding around values. ``NULL``, ``null``, ``None`` and empty fields are
missing values. Short lines are padded with NULLs and long lines are cut to
74 fields.

Files are parsed by Spark's CSV reader; lines already held in a table are
split by one regular-expression pass per line. Both run in the executors,
line by line, and never pass through the driver. Validation is one generic
check per field; typing is one cast per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import BRONZE_FIELDS, LINEAGE_FIELDS, NULL_TOKENS, RAW_SCHEMA, REQUIRED_FIELDS, FieldSpec

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ERROR_NOT_NUMBER = "NOT_NUMBER"
ERROR_OVERFLOW = "OVERFLOW"
ERROR_TOO_LONG = "TOO_LONG"
ERROR_MISSING = "MISSING"
ERROR_BAD_DATE = "BAD_DATE"


def normalize_field(c: Column) -> Column:
    """Trim a raw field and turn the feed's null tokens into NULL."""
    t = F.trim(c)
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


# One CSV field and the delimiter after it: a quoted value (doubled quotes
# inside, spaces around) or a run of anything but commas. The quoted part never
# gives characters back, so its length costs no stack.
CSV_TOKEN = r'(\s*"[^"]*+(?:""[^"]*+)*+"\s*|[^,]*)(?:,|$)'


def _unquote(x: Column) -> Column:
    t = F.trim(x)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return F.when(quoted, F.trim(inner)).otherwise(t)


def split_csv_line(line: Column, width: int = len(BRONZE_FIELDS)) -> Column:
    """The fields of one CSV line as an array of exactly ``width`` normalised values.

    A single regular-expression pass tokenises the line in the JVM; quotes are
    stripped, null tokens become NULL, short lines are padded with NULL and
    long lines are cut.
    """
    tokens = F.transform(F.regexp_extract_all(line, F.lit(CSV_TOKEN), 1), lambda x: normalize_field(_unquote(x)))
    return F.slice(F.concat(tokens, F.array_repeat(F.lit(None).cast("string"), width)), 1, width)


def parse_lines(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Add ``fields``: the 74 normalised fields of each CSV line, as an array."""
    return lines.withColumn("fields", split_csv_line(F.col(text_col)))


def csv_scan(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read landed CSV files as 74 normalised text fields plus the file path.

    Gzip and other codecs are detected from the file extension by Spark.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", "true").schema(RAW_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.csv(path)
    return df.select(
        F.array(*[normalize_field(F.col(f"f{i + 1}")) for i in range(len(BRONZE_FIELDS))]).alias("fields"),
        F.col("_metadata.file_path").alias("source_file"),
    )


# ---------------------------------------------------------------- validation


def _integer_digits(v: Column) -> Column:
    """Significant digits before the decimal point of a plain number."""
    whole = F.regexp_extract(v, r"^[+-]?0*([0-9]*)", 1)
    return F.length(whole)


def _spec_literal() -> Column:
    """The field specification as one array literal, aligned with the parsed fields."""
    items = []
    for i, spec in enumerate(BRONZE_FIELDS):
        checked = spec.name not in LINEAGE_FIELDS
        items.append(
            F.struct(
                F.lit(i + 1).alias("field_number"),
                F.lit(spec.name).alias("column_name"),
                F.lit(checked and spec.name in REQUIRED_FIELDS).alias("required"),
                F.lit(checked and spec.name == "booking_date").alias("strict_date"),
                F.lit(checked and spec.is_numeric).alias("numeric"),
                F.lit(spec.integer_digits if checked and spec.is_numeric else 0).alias("digits"),
                F.lit(spec.length if checked and spec.kind == "text" else None).cast("int").alias("max_length"),
            )
        )
    return F.array(*items)


def _check(v: Column, s: Column) -> Column:
    """The reason one field stops its line from loading, or NULL."""
    bad_date = F.coalesce(~v.rlike(ISO_DATE) | F.try_to_date(v, "yyyy-MM-dd").isNull(), F.lit(False))
    return (
        F.when(s["required"] & v.isNull(), F.lit(ERROR_MISSING))
        .when(s["strict_date"] & bad_date, F.lit(ERROR_BAD_DATE))
        .when(s["numeric"] & F.coalesce(~v.rlike(PLAIN_NUMBER), F.lit(False)), F.lit(ERROR_NOT_NUMBER))
        .when(s["numeric"] & F.coalesce(_integer_digits(v) > s["digits"], F.lit(False)), F.lit(ERROR_OVERFLOW))
        .when(F.coalesce(F.char_length(v) > s["max_length"], F.lit(False)), F.lit(ERROR_TOO_LONG))
    )


def field_specs(spark: SparkSession) -> DataFrame:
    """The 74-row field specification as a table, for joining to exploded fields."""
    return spark.range(1).select(F.inline(_spec_literal()))


def failing_fields(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per failing field: ``keys``, field_number, column_name, error, raw_value.

    Fields are exploded with their position and joined to the field
    specification (74 rows, broadcast), so one generic check in generated
    code serves every field.
    """
    spark = lines.sparkSession
    spec = F.broadcast(field_specs(spark))
    exploded = lines.select(*keys, F.posexplode("fields").alias("pos", "raw_value"))
    j = exploded.join(spec, F.col("pos") + 1 == F.col("field_number"))
    s = F.struct(*[F.col(c) for c in ("required", "strict_date", "numeric", "digits", "max_length")])
    return (
        j.withColumn("error", _check(F.col("raw_value"), s))
        .filter(F.col("error").isNotNull())
        .select(*keys, F.col("field_number").cast("int").alias("field_number"), "column_name", "error", "raw_value")
    )


def line_errors(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per failing line, its sorted distinct ``column_name:ERROR`` labels and error count."""
    label = F.concat(F.col("column_name"), F.lit(":"), F.col("error"))
    return failing_fields(lines, keys).groupBy(*keys).agg(
        F.array_sort(F.collect_set(label)).alias("errors"), F.count(F.lit(1)).alias("error_count")
    )


# ---------------------------------------------------------------- typed load


def _typed(spec: FieldSpec, v: Column) -> Column:
    if spec.kind == "text":
        return v
    if spec.kind == "date":
        return F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
    if spec.kind == "time":
        parts = F.split(v, ":")
        hh = F.lpad(parts.getItem(0), 2, "0")
        norm = F.concat_ws(":", hh, parts.getItem(1), F.coalesce(parts.getItem(2), F.lit("00")))
        return F.when(v.rlike(TIME_OF_DAY), norm)
    if spec.is_numeric:
        num = F.when(v.rlike(PLAIN_NUMBER), v).try_cast("decimal(38,9)")
        return F.round(num, spec.scale or 0).try_cast(spec.spark_type)
    raise ValueError(spec.kind)


def typed_bronze(fields: Column, source_file: Column, loaded_at: Column) -> list[Column]:
    """The 74 bronze columns from parsed fields; lineage comes from the load."""
    cols = []
    for i, spec in enumerate(BRONZE_FIELDS):
        if spec.name == "loaded_at":
            cols.append(loaded_at.cast("timestamp_ntz").alias("loaded_at"))
        elif spec.name == "source_file":
            cols.append(source_file.alias("source_file"))
        else:
            cols.append(_typed(spec, fields.getItem(i)).alias(spec.name))
    return cols


def bronze_batch_load(parsed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Typed bronze rows from parsed lines (``fields`` and ``source_file`` columns)."""
    return parsed.select(*typed_bronze(F.col("fields"), F.col("source_file"), F.lit(load_time)))
