"""Schema definitions for the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def _field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_ID = LongType()
_TEXT = StringType()
_AMOUNT = DecimalType(10, 2)

SOURCE_SCHEMA = StructType(
    [
        _field("index_id", _ID, "Number of the record; unique."),
        _field("order_id", _ID, "The order. A resent order repeats it."),
        _field("date", DateType(), "Day on which the order was placed."),
        _field("customer_id", _ID, "The buyer."),
        _field("zone", _TEXT, "Area in which the order was placed."),
        _field("cuisine", _TEXT, "The store's kind of food."),
        _field("store_name", _TEXT, "Restaurant or chain."),
        _field(
            "branch_name",
            _TEXT,
            "Branch of the store. Store and branch together are a partner.",
        ),
        _field("promo_id", _TEXT, "Promotion code; '0' or null without one."),
        _field("promo_name", _TEXT, "Campaign; 'NO PROMO' or null without one."),
        _field(
            "cashback_expiration_date",
            _TEXT,
            "Last day to use this order's cashback; '0' for none.",
        ),
        _field("gmv", DecimalType(12, 2), "Value of the order; negative for a refund."),
        _field(
            "platform_commission",
            _AMOUNT,
            "What the platform takes of the order value.",
        ),
        _field("cashback_gained", _AMOUNT, "Cashback that this order granted."),
        _field(
            "cashback_remaining_snapshot",
            _AMOUNT,
            "How much of that was unspent at export.",
        ),
        _field("discount", _AMOUNT, "Price reduction on this order."),
        _field(
            "platform_discount_share",
            _AMOUNT,
            "What the platform pays of the discount.",
        ),
        _field(
            "merchant_discount_share", _AMOUNT, "What the partner pays of the discount."
        ),
        _field("cashback_redeemed", _AMOUNT, "Earlier cashback spent on this order."),
        _field(
            "platform_cashback_share",
            _AMOUNT,
            "What the platform pays of the granted cashback.",
        ),
        _field(
            "merchant_cashback_share",
            _AMOUNT,
            "What the partner pays of the granted cashback.",
        ),
    ]
)

ID_COLUMNS = tuple(field.name for field in SOURCE_SCHEMA if field.dataType == _ID)
TEXT_COLUMNS = tuple(field.name for field in SOURCE_SCHEMA if field.dataType == _TEXT)
AMOUNT_COLUMNS = tuple(
    field.name for field in SOURCE_SCHEMA if isinstance(field.dataType, DecimalType)
)
# No warehouse table computes anything from these columns, so an evolved schema may drop them.
DESCRIPTIVE_COLUMNS = ("zone", "cuisine", "promo_id")

DELIVERED_SCHEMA = StructType(
    [*SOURCE_SCHEMA, _field("load_no", IntegerType(), "The delivery that brought it.")]
)

REVISION_SCHEMA = StructType(
    [
        *SOURCE_SCHEMA,
        _field("revised_at", TimestampType(), "When the version was made."),
    ]
)

UNTYPED_SCHEMA = StructType(
    [
        StructField(field.name, _ID if field.name in ID_COLUMNS else _TEXT)
        for field in SOURCE_SCHEMA
    ]
)

TRIAL_SCHEMA = StructType(
    [
        _field("campaign_name", _TEXT, "The campaign on trial."),
        _field("customer_id", _ID, "A customer of the market, with or without orders."),
        _field(
            "held_out",
            BooleanType(),
            "Whether the campaign was withheld from them, by lot.",
        ),
        _field("start_date", DateType(), "First day of the offer."),
        _field("end_date", DateType(), "Last day on which the trial is observed."),
    ]
)

FILE_LINE_SCHEMA = StructType(
    [
        _field("file_name", _TEXT, "The uploaded file."),
        _field(
            "line_no", LongType(), "Position in the file, from 1. Line 1 is the header."
        ),
        _field("line", _TEXT, "The source columns, comma-separated."),
    ]
)


def check_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise `SchemaMismatch` if any expected columns are missing or have the wrong type, listing all of them."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch("; ".join(errors))
