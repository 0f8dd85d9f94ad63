"""Column expressions shared by the dimensions, facts and marts.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact division: numerators hold sums of money or coordinates (16 integer and
# 8 fractional digits), denominators counts or money (2 fractional digits).
# Spark then keeps 20 fractional digits in a quotient (16 in a percentage),
# so rounding that quotient half up gives the exactly rounded result.
_NUM = "decimal(24,8)"
_DEN = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.trim(col(c))


def blank(c: str | Column) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def present(c: str | Column) -> Column:
    return ~blank(c)


def nz(c: str | Column) -> Column:
    """NULL as 0, keeping the column's type."""
    return F.coalesce(col(c), F.lit(0))


def positive(c: str | Column) -> Column:
    """``c > 0`` with NULL read as false."""
    return F.coalesce(col(c) > F.lit(0), F.lit(False))


def surrogate_key(c: str | Column) -> Column:
    """Stable 64-bit key: the first 15 hex digits of the MD5 of the text.

    60 bits of a cryptographic hash are reproducible in any engine, never
    negative, and collide with negligible probability below about 10^8 keys.
    """
    return F.conv(F.substring(F.md5(col(c).cast("string")), 1, 15), 16, 10).cast("bigint")


def fingerprint(*columns: str) -> Column:
    """SHA-256 of a row's values, 32 bytes: equal only for rows that agree in all ``columns``, NULLs being equal.

    Each value is preceded by its length, so that none can be taken for
    another column's. Meant for text, whole numbers, decimals, dates and
    timestamps without time zone, whose text is as exact as they are.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def exact_quotient(num: str | Column, den: str | Column) -> Column:
    """num / den in exact decimal arithmetic; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast(_NUM), col(den).cast(_DEN))


def ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """round(num / den, digits) half up, NULL when den is 0; decimal result."""
    return F.round(exact_quotient(num, den), digits)


def ratio_double(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    return ratio(num, den, digits).cast("double")


def pct(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """round(100 * num / den, digits) half up as double, NULL when den is 0."""
    return F.round(
        F.try_divide(col(num).cast(_NUM) * F.lit(100), col(den).cast(_DEN)), digits
    ).cast("double")


def mean_double(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean as double: the exact sum converted once, divided by the count.

    One conversion and one IEEE division, so any engine doing the same two
    steps gives the same bits; NULL when the count is 0.
    """
    return F.try_divide(col(total).cast("double"), F.nullif(col(count), F.lit(0)).cast("double"))


def money(c: Column, precision: int = 20) -> Column:
    return c.cast(f"decimal({precision},2)")


def cap_100(c: Column) -> Column:
    """Cap at 100 while keeping NULL (``least`` would turn NULL into 100)."""
    return F.when(c > F.lit(100), F.lit(100.0)).otherwise(c)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def yyyymmdd(d: str | Column) -> Column:
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week0(d: str | Column) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col(d), "EEE")


def month_name(d: str | Column) -> Column:
    return F.date_format(col(d), "MMM")


def whole_months_between(later: str | Column, earlier: str | Column) -> Column:
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def fiscal_year(d: str | Column) -> Column:
    """Fiscal years start on 1 April and are named by their starting year."""
    return F.year(F.add_months(col(d), -3)).cast("int")


def fiscal_quarter(d: str | Column) -> Column:
    """1 = Apr-Jun .. 4 = Jan-Mar."""
    return F.quarter(F.add_months(col(d), -3)).cast("int")


def fiscal_quarter_label(d: str | Column) -> Column:
    return F.concat(F.lit("FQ"), fiscal_quarter(d).cast("string"), F.lit("-FY"), fiscal_year(d).cast("string"))


# Category buckets. Comparison is exact: case and spelling variants are not
# folded here (see operators.cleaning.standardize_category for that).
MOVIE_CATEGORY = "Movies"
SNACK_CATEGORY = "Movies - Snacks"
DINING_CATEGORIES = ("Dining", "Food Festival")


def is_movie(category: str | Column) -> Column:
    return F.coalesce(col(category) == F.lit(MOVIE_CATEGORY), F.lit(False))


def is_dining(category: str | Column) -> Column:
    return F.coalesce(col(category).isin(*DINING_CATEGORIES), F.lit(False))


def is_event(category: str | Column) -> Column:
    """Any other non-NULL category (snack bookings land here too)."""
    c = col(category)
    return c.isNotNull() & ~is_movie(c) & ~is_dining(c)


def bucket(category: str | Column, null_label: str | None = "uncategorised") -> Column:
    c = col(category)
    b = F.when(is_movie(c), F.lit("movie")).when(is_dining(c), F.lit("dining")).when(c.isNotNull(), F.lit("event"))
    return b.otherwise(F.lit(null_label)) if null_label is not None else b


def trend_bucket(category: str | Column) -> Column:
    """Trend-mart buckets: a NULL category counts as Events."""
    c = col(category)
    return F.when(is_movie(c), F.lit("Movies")).when(is_dining(c), F.lit("Dining")).otherwise(F.lit("Events"))


def count_distinct_if(value: str | Column, cond: Column) -> Column:
    """Distinct count of ``value`` over rows where ``cond`` holds (standalone use).

    Inside a larger aggregate prefer ``Flags.count_distinct``, whose counts
    over one column share a single copy of each row.
    """
    return F.count_distinct(F.when(cond, col(value)))


class Flags:
    """Conditional distinct counts that share one copy of each row.

    ``count(DISTINCT x) FILTER (WHERE p)`` over one column ``x`` is expanded
    once whatever the filters, while ``count(DISTINCT CASE WHEN p THEN x END)``
    is expanded once per condition. The conditions are projected once as
    boolean columns and the aggregates filter on them::

        fl = Flags()
        aggs = [fl.count_distinct("booking_id", F.col("is_cancelled"), "cancelled")]
        fl.apply(df).groupBy(key).agg(*aggs)
    """

    def __init__(self) -> None:
        self.conds: dict[str, Column] = {}

    def count_distinct(self, value: str, cond: Column, name: str) -> Column:
        self.conds[name] = cond
        return F.expr(f"count(DISTINCT `{value}`) FILTER (WHERE `_f_{name}`)")

    def apply(self, df):
        return df.select("*", *[F.coalesce(c, F.lit(False)).alias(f"_f_{n}") for n, c in self.conds.items()])


def sum_if(value: str | Column, cond: Column) -> Column:
    return F.sum(F.when(cond, col(value)))


def sum_if_zero(value: str | Column, cond: Column) -> Column:
    """Sum over matching rows with 0 for the rest (never NULL when rows exist)."""
    return F.sum(F.when(cond, col(value)).otherwise(F.lit(0)))
