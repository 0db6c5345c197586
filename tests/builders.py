"""Build small source-table bundles from Python rows for worked examples."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.types import DoubleType

from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.tables import Tables

DAY = datetime(2024, 1, 10)


def at(hours: float) -> datetime:
    """A timestamp ``hours`` after midnight of the example day (negative: before it)."""
    return DAY + timedelta(hours=hours)


def tables(spark, **rows) -> Tables:
    """Tables with the given rows (lists of dicts); missing columns are NULL, missing tables empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        def value(r, f):
            v = r.get(f.name)
            return float(v) if v is not None and isinstance(f.dataType, DoubleType) else v

        data = [tuple(value(r, f) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(**frames)


def ledger(hours_qty, first_id=1, **keys):
    """Ledger rows ``(hour, qty)`` in entry-id order."""
    return [dict(entry_id=first_id + i, ts=at(h), qty=q, **keys) for i, (h, q) in enumerate(hours_qty)]


def base_rows(*, store_items=None, hub_records=None, extra_stores=()):
    """One live product (1) offered to the hub, listed in store 1 only; stores 1 and 2 active."""
    return dict(
        stores=[dict(store_id=1, name="S1", is_active=True), dict(store_id=2, name="S2", is_active=True), *extra_stores],
        providers=[dict(provider_id=100, name="P", is_active=True)],
        products=[dict(product_id=1, name="Product one", deleted=False)],
        product_items=store_items
        if store_items is not None
        else [dict(item_id=11, product_id=1, store_id=1, provider_id=100, is_active=True, is_sellout=False)],
        provider_products=[
            dict(provider_product_id=21, product_id=1, provider_id=100, is_active=True),
            dict(provider_product_id=22, product_id=1, provider_id=100, is_active=False),
        ],
        hub_products=hub_records or [],
    )
