"""Ledger snapshots: what later periods need of a ledger's history, kept as a small table.

A snapshot holds each item's (or hub offer's) last ledger entry up to some entry id, where
all entries up to that id are dated before an instant. Levels from that instant on depend
on these entries and on newer ones alone, late ones included. A run for a late week
therefore reads the snapshot and the end of the ledger instead of its whole history, and
the next snapshot is made from the last one. Snapshots do not depend on other tables, so
products, stores and listings may change in between.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import ntz
from shelfwatch.jobs import SUCCESS_MARKER, list_subdirs, path_exists
from shelfwatch.operators.materialize import at_once
from shelfwatch.sources.tables import Tables

#: The ledgers and what their rows are about.
LEDGERS = {"store_stock": "item_id", "hub_stock": "provider_product_id"}
INSTANT = "%Y%m%dT%H%M%S%f"


def _complete(t: Tables, path: str) -> bool:
    return path_exists(t.stores.sparkSession, f"{path}/{SUCCESS_MARKER}")


def _written(t: Tables, ledger: str, folder: str, until: datetime) -> tuple[int, str] | None:
    """Last entry id and path of the latest snapshot for ``until`` or earlier."""
    found = []
    for name in list_subdirs(t.stores.sparkSession, f"{folder}/{ledger}"):
        before, last = (part.split("=")[1] for part in name.split("_to_"))
        if datetime.strptime(before, INSTANT) <= until and _complete(t, f"{folder}/{ledger}/{name}"):
            found.append((before, int(last), f"{folder}/{ledger}/{name}"))
    return max(found)[1:] if found else None


def recent_ledger(t: Tables, ledger: str, folder: str, since: datetime) -> DataFrame:
    """The entries that levels from ``since`` on depend on: the latest fitting snapshot and what is newer."""
    entries = getattr(t, ledger)
    known = _written(t, ledger, folder, since)
    if known is None:
        return entries
    last, path = known
    kept = entries.sparkSession.read.schema(entries.schema).parquet(path)
    return kept.unionByName(entries.filter(F.col("entry_id") > last))


def with_snapshots(t: Tables, folder: str, since: datetime) -> Tables:
    """``t`` with ledgers cut by the snapshots in ``folder``; any metric of periods from ``since`` on is the same."""
    return t.replace(**{ledger: recent_ledger(t, ledger, folder, since) for ledger in LEDGERS})


def write_snapshots(t: Tables, folder: str, before: datetime) -> dict[str, str]:
    """Write a snapshot of each ledger for periods from ``before`` on; returns their paths.

    It covers the entries with ids below the first one dated ``before`` or later, and is
    made from the last snapshot and newer entries. One that exists is kept. Entries must
    not arrive with ids that a snapshot already covers.
    """

    def write(ledger: str, about: str) -> str:
        entries = recent_ledger(t, ledger, folder, before)
        first, highest = entries.agg(
            F.min(F.when(F.col("ts") >= ntz(before), F.col("entry_id"))), F.max("entry_id")
        ).first()
        last = first - 1 if first is not None else highest or 0
        path = f"{folder}/{ledger}/before={before.strftime(INSTANT)}_to_last={last}"
        if not _complete(t, path):
            row = F.max_by(F.struct(*entries.columns), "entry_id").alias("row")
            kept = entries.filter(F.col("entry_id") <= last).groupBy(about).agg(row).select("row.*")
            kept.write.mode("overwrite").parquet(path)
        return path

    steps = [lambda ledger=ledger, about=about: write(ledger, about) for ledger, about in LEDGERS.items()]
    return dict(zip(LEDGERS, at_once(t.stores.sparkSession, steps)))


def opening_levels(t: Tables, folder: str, instants: list[datetime]) -> DataFrame:
    """opening, item_id, entry_id, ts, qty: the snapshots of the store ledger at each instant, each made from the last."""
    frames = []
    for opening in sorted(instants):
        path = write_snapshots(t, folder, opening)["store_stock"]
        kept = t.store_stock.sparkSession.read.schema(t.store_stock.schema).parquet(path)
        frames.append(kept.select(ntz(opening).alias("opening"), "item_id", "entry_id", "ts", "qty"))
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB) for one instant ``{opening}``.
OPENING_LEVELS_SQL = """
SELECT TIMESTAMP '{opening}' AS opening, item_id, entry_id, ts, qty FROM (
  SELECT DISTINCT * FROM store_stock
  WHERE entry_id < (SELECT coalesce(min(entry_id), 9223372036854775807) FROM store_stock WHERE ts >= TIMESTAMP '{opening}'))
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY entry_id DESC) = 1"""
