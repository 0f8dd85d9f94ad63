"""Masking of customer personal data by reader role.

This is a projection applied when data is served, not access control. All
rules are string functions on code points, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_ENGINEER = "ENGINEER"
ROLE_ANALYST = "ANALYST"
ROLE_SUPPORT = "SUPPORT"
ROLES = (ROLE_ENGINEER, ROLE_ANALYST, ROLE_SUPPORT)
MASK = "****"


def mask_email(c: Column) -> Column:
    """'nila.varo@mailbox.test' -> 'ni****@m****.test'."""
    local = F.substring_index(c, "@", 1)
    domain = F.substring_index(c, "@", -1)
    dot = F.length(domain) - F.locate(".", F.reverse(domain)) + 1
    suffix = F.when(F.locate(".", domain) > 0, domain.substr(dot, F.length(domain))).otherwise(F.lit(""))
    masked_local = F.concat(F.substring(local, 1, 2), F.lit(MASK))
    with_domain = F.concat(masked_local, F.lit("@"), F.substring(domain, 1, 1), F.lit(MASK), suffix)
    return F.when(c.isNull(), F.lit(None)).when(F.locate("@", c) > 0, with_domain).otherwise(masked_local)


def mask_phone(c: Column) -> Column:
    """Keep the last four digits: '+99-9564446374' -> '******6374'."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("******"), F.substring(digits, -4, 4))
    )


def mask_name(c: Column) -> Column:
    """First word and the initial of the last word: 'Nila Varo' -> 'Nila V.'."""
    words = F.split(F.trim(c), r"\s+")
    n = F.size(words)
    last = F.element_at(words, -1)
    return F.when(c.isNull(), F.lit(None)).when(
        n >= 2, F.concat(F.element_at(words, 1), F.lit(" "), F.substring(last, 1, 1), F.lit("."))
    ).otherwise(c)


def mask_for_role(customers: DataFrame, role: str) -> DataFrame:
    """Customer id, name, email, phone, city and lifetime value as ``role`` may see them."""
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    base = customers.select(
        "customer_id", "customer_name", "customer_email", "customer_phone", "customer_city", "user_lifetime_value"
    )
    if role == ROLE_ENGINEER:
        return base
    value = F.lit(None).cast("decimal(10,2)") if role == ROLE_ANALYST else F.col("user_lifetime_value")
    return base.select(
        "customer_id",
        mask_name(F.col("customer_name")).alias("customer_name"),
        mask_email(F.col("customer_email")).alias("customer_email"),
        mask_phone(F.col("customer_phone")).alias("customer_phone"),
        "customer_city",
        value.alias("user_lifetime_value"),
    )
