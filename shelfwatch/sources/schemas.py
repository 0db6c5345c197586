"""Fixed schemas of the twelve source tables.

Timestamps are ``timestamp_ntz`` (local business time, no zone). Every column
is nullable in the schema; which ones are always filled is a property of the
data, checked by the data-quality reports, not assumed by the readers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORAGE_RULE = _schema(("unit_id", IntegerType()), ("shelf_life", DoubleType()))

SCHEMAS: dict[str, StructType] = {
    "stores": _schema(
        ("store_id", LongType()), ("name", StringType()), ("is_active", BooleanType()), ("opened_at", TimestampNTZType())
    ),
    "providers": _schema(("provider_id", LongType()), ("name", StringType()), ("is_active", BooleanType())),
    "products": _schema(
        ("product_id", LongType()),
        ("name", StringType()),
        ("deleted", BooleanType()),
        ("internal_type_id", IntegerType()),
        ("storage_rules", ArrayType(STORAGE_RULE, True)),
    ),
    "product_items": _schema(
        ("item_id", LongType()),
        ("product_id", LongType()),
        ("store_id", LongType()),
        ("provider_id", LongType()),
        ("unit_id", IntegerType()),
        ("dimension_type", IntegerType()),
        ("weight", DoubleType()),
        ("is_active", BooleanType()),
        ("is_sellout", BooleanType()),
    ),
    "provider_products": _schema(
        ("provider_product_id", LongType()),
        ("product_id", LongType()),
        ("provider_id", LongType()),
        ("is_active", BooleanType()),
    ),
    "hub_products": _schema(
        ("hub_record_id", LongType()),
        ("product_id", LongType()),
        ("dimension_type", IntegerType()),
        ("unit_id", IntegerType()),
        ("weight", DoubleType()),
        ("is_actual", BooleanType()),
        ("correction_coef", DoubleType()),
    ),
    "store_stock": _schema(
        ("entry_id", LongType()),
        ("item_id", LongType()),
        ("ts", TimestampNTZType()),
        ("qty", DoubleType()),
        ("type_id", IntegerType()),
    ),
    "hub_stock": _schema(
        ("entry_id", LongType()),
        ("provider_product_id", LongType()),
        ("ts", TimestampNTZType()),
        ("qty", DoubleType()),
        ("type_id", IntegerType()),
    ),
    "sale_periods": _schema(
        ("period_id", LongType()), ("item_id", LongType()), ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType())
    ),
    "status_samples": _schema(
        ("item_id", LongType()), ("ts", TimestampNTZType()), ("ab", BooleanType()), ("instant", BooleanType())
    ),
    "supply_lines": _schema(
        ("line_id", LongType()),
        ("product_id", LongType()),
        ("delivered_at", TimestampNTZType()),
        ("fact", DoubleType()),
        ("purchase_nominal", DoubleType()),
        ("package_count", DoubleType()),
        ("count_original", DoubleType()),
    ),
    "weekly_stats": _schema(
        ("product_id", LongType()), ("week_start", TimestampNTZType()), ("rpr", DoubleType()), ("pwo", DoubleType())
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
