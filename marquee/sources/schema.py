"""Column specification of the bronze booking table.

The CSV feed carries 74 positional fields. Each entry below gives the bronze
column name, its Spark type and, for text, the declared length in characters
(numeric entries carry the number of integer digits their type admits). The
order is the order of the fields in the file and of the columns in bronze.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # text, date, time, int, long, decimal, timestamp
    length: int | None = None  # text: max characters
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind in ("text", "time"):
            return T.StringType()
        if self.kind == "date":
            return T.DateType()
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "long":
            return T.LongType()
        if self.kind == "timestamp":
            return T.TimestampNTZType()
        return T.DecimalType(self.precision, self.scale)

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("int", "long", "decimal")

    @property
    def integer_digits(self) -> int | None:
        """How many digits the integer part of a numeric field may hold."""
        if self.kind == "int" or self.kind == "long":
            return self.precision
        if self.kind == "decimal":
            return self.precision - self.scale
        return None


def _text(name: str, length: int = 50) -> FieldSpec:
    return FieldSpec(name, "text", length=length)


def _money(name: str) -> FieldSpec:
    return FieldSpec(name, "decimal", precision=10, scale=2)


# The 74 source fields in file order, with declared types and text lengths.
BRONZE_FIELDS: tuple[FieldSpec, ...] = (
    _text("booking_id", 100),
    _text("user_id"),
    _text("customer_name", 100),
    _text("customer_city"),
    _text("venue_id"),
    FieldSpec("booking_date", "date"),
    FieldSpec("booking_time", "time"),
    _text("booking_category"),
    _text("ticket_type"),
    FieldSpec("quantity", "int", precision=5, scale=0),
    _money("ticket_base_amount"),
    _money("snack_amount"),
    _text("promo_code"),
    _money("promo_discount"),
    _text("pass_subscription_id"),
    _money("pass_ticket_discount"),
    _money("pass_snack_discount"),
    _money("pass_dining_voucher"),
    _money("restaurant_instant_discount"),
    _money("booking_charge_base"),
    _money("booking_charge_gst"),
    _money("service_charge"),
    _money("cover_charge_settlement"),
    _money("tax_amount"),
    _money("discount_applied"),
    _money("convenience_fee"),
    _money("total_amount"),
    _money("total_savings"),
    _text("payment_method"),
    _text("payment_status", 20),
    FieldSpec("rating", "decimal", precision=3, scale=1),
    FieldSpec("loaded_at", "timestamp"),
    _text("source_file", 255),
    _text("user_email", 200),
    _text("user_phone", 20),
    _text("user_state"),
    _text("user_country"),
    FieldSpec("user_signup_date", "date"),
    _text("user_segment", 20),
    _money("user_lifetime_value"),
    _text("preferred_category"),
    _text("booking_status"),
    FieldSpec("cancellation_date", "date"),
    _text("cancellation_reason", 255),
    _text("event_name", 200),
    _text("genre"),
    _text("language"),
    FieldSpec("duration_minutes", "int", precision=5, scale=0),
    _text("event_type"),
    _text("certification", 10),
    FieldSpec("event_date", "date"),
    FieldSpec("event_time", "time"),
    _text("venue_name", 200),
    _text("venue_type"),
    _text("venue_city"),
    _text("venue_state"),
    FieldSpec("venue_capacity", "long", precision=10, scale=0),
    _text("screen_number"),
    _text("seating_section"),
    FieldSpec("latitude", "decimal", precision=10, scale=6),
    FieldSpec("longitude", "decimal", precision=10, scale=6),
    _money("base_price"),
    _text("dynamic_pricing_flag", 10),
    _money("processing_fee"),
    _text("payment_id", 100),
    _text("payment_provider"),
    _text("transaction_id", 100),
    _text("review_id", 100),
    _text("review_text", 1000),
    FieldSpec("review_date", "date"),
    _text("review_status"),
    _text("venue_pricing_tier"),
    _text("age"),
    _text("customer_gender", 10),
)

BRONZE_COLUMNS: tuple[str, ...] = tuple(f.name for f in BRONZE_FIELDS)

# Fields the load replaces with its own lineage values (load time, file path).
LINEAGE_FIELDS = frozenset({"loaded_at", "source_file"})

# Fields that must be present for a line to load.
REQUIRED_FIELDS = ("booking_id", "user_id", "venue_id", "booking_date")

# Text tokens the feed uses for a missing value.
NULL_TOKENS = ("NULL", "null", "None", "")

BRONZE_SCHEMA = T.StructType([T.StructField(f.name, f.spark_type) for f in BRONZE_FIELDS])

RAW_SCHEMA = T.StructType([T.StructField(f"f{i + 1}", T.StringType()) for i in range(len(BRONZE_FIELDS))])

assert len(BRONZE_FIELDS) == 74
