"""Skew-safe ordered scans over keyed series.

A stock ledger is a set of series (one per product-store pair, or per product
at the hub) ordered by entry id. The metrics need, per entry, the next entry's
timestamp (``lead``) and the latest timestamp among earlier entries (a running
``max``). A plain ``Window.partitionBy(series)`` puts a whole series in one task,
and one series may hold a third of the ledger.

:func:`ordered_scan` therefore splits every series into contiguous *blocks*:
the rows are range-partitioned on ``(series keys, order)``, so a long series
is cut across several partitions, and each row is tagged with its partition
index. Windows then run per ``(series, block)``, whose size is bounded by one
range partition. A per-block summary (a handful of rows per series) carries
each block's first row and maximum to the next block through a second, small
window, and is joined back to stitch the block boundaries. Everything is
built-in DataFrame operators; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

BLOCK = "_blk"


def with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Tag rows with a block index: a contiguous run of one series in ``order``.

    Range partitioning on ``keys + order`` samples the data, so a series much
    larger than a partition spans several partitions; the partition index is
    then a valid block number (blocks of one series are ordered like the rows).

    The result is materialised: callers read it twice (rows and per-block
    summary), and a second evaluation would sample new range bounds and number
    the blocks differently. A materialised copy keeps one numbering, also when
    lost partitions are recomputed from the same shuffle.
    """
    blocked = df.repartitionByRange(*keys, *order).withColumn(BLOCK, F.spark_partition_id())
    return materialize(blocked)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    next_of: str | None = None,
    next_as: str = "next_value",
    prior_max_of: str | None = None,
    prior_max_as: str = "prior_max",
    include_peers: bool = False,
    sums_of: Sequence[str] = (),
    dedupe_on: Sequence[str] | None = None,
    blocked: DataFrame | None = None,
) -> DataFrame:
    """Add the next row's ``next_of``, the maximum of ``prior_max_of`` over earlier rows, or running sums.

    Rows are ordered by ``order`` within each series ``keys``. ``next_as`` is NULL
    for the last row of a series; ``prior_max_as`` is NULL for the first. With
    ``include_peers``, the maximum also covers the row itself and every row with
    equal ``order`` values (a range frame), whatever their physical order.
    ``sum_<name>`` is the sum of each of ``sums_of`` up to and including the row; rows
    of equal ``order`` may come in any order. With
    ``dedupe_on``, rows equal on those columns (plus the keys) are kept once
    before scanning; copies share their order values, so they share a block.
    ``blocked`` is ``with_blocks(df, keys, order)`` when the caller already made it.
    """
    keys, order = list(keys), list(order)
    written = with_blocks(df, keys, order) if blocked is None else blocked
    # Cluster after the read-back: a written table does not keep its partitioning.
    blocked = written.repartition(*keys, BLOCK)
    # Copies adjoin in order, so a search for the next row needs no other step to leave them out.
    adjoining = bool(dedupe_on) and list(dedupe_on) == order and prior_max_of is None and not sums_of
    if dedupe_on and not adjoining:
        blocked = blocked.dropDuplicates([*keys, BLOCK, *dedupe_on])

    w_blk = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    out_cols = []
    if next_of is not None:
        blocked = blocked.withColumn("_in_next", F.lead(next_of).over(w_blk))
    if adjoining:
        this = F.struct(*order)
        blocked = blocked.withColumn("_copied", F.lead(this).over(w_blk).eqNullSafe(this)).filter(~F.col("_copied"))
    if prior_max_of is not None:
        frame = (
            w_blk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            if include_peers
            else w_blk.rowsBetween(Window.unboundedPreceding, -1)
        )
        blocked = blocked.withColumn("_in_prior", F.max(prior_max_of).over(frame))

    for name in sums_of:
        blocked = blocked.withColumn(f"_in_{name}", F.sum(name).over(w_blk.rowsBetween(Window.unboundedPreceding, 0)))

    first_row = F.struct(*order) if len(order) > 1 else F.col(order[0])  # a plain value needs no sorting to find the least
    aggs = [F.min(first_row).alias("_blk_first")]
    if next_of is not None:
        aggs.append(F.min_by(F.col(next_of), first_row).alias("_blk_head"))
    if prior_max_of is not None:
        aggs.append(F.max(prior_max_of).alias("_blk_max"))
    aggs += [F.sum(name).alias(f"_blk_{name}") for name in sums_of]
    # Copies change sums only. The written rows lie in order, so most of a block is summed up before any shuffle.
    summary = (blocked if dedupe_on and sums_of else written).groupBy(*keys, BLOCK).agg(*aggs)

    w_series = Window.partitionBy(*keys).orderBy("_blk_first")
    stitched = []
    if next_of is not None:
        summary = summary.withColumn("_next_head", F.lead("_blk_head").over(w_series))
        stitched.append("_next_head")
    if prior_max_of is not None:
        summary = summary.withColumn(
            "_before_max", F.max("_blk_max").over(w_series.rowsBetween(Window.unboundedPreceding, -1))
        )
        stitched.append("_before_max")
    for name in sums_of:
        before = F.sum(f"_blk_{name}").over(w_series.rowsBetween(Window.unboundedPreceding, -1))
        summary = summary.withColumn(f"_before_{name}", before)
        stitched.append(f"_before_{name}")
    joined = blocked.join(summary.select(*keys, BLOCK, *stitched), [*keys, BLOCK], "left")

    if next_of is not None:
        joined = joined.withColumn(next_as, F.coalesce(F.col("_in_next"), F.col("_next_head")))
        out_cols.append(next_as)
    if prior_max_of is not None:
        joined = joined.withColumn(prior_max_as, F.greatest(F.col("_in_prior"), F.col("_before_max")))
        out_cols.append(prior_max_as)
    for name in sums_of:
        total = F.col(f"_in_{name}") + F.coalesce(F.col(f"_before_{name}"), F.lit(0))
        joined = joined.withColumn(f"sum_{name}", total)
        out_cols.append(f"sum_{name}")
    keep = [c for c in df.columns] + out_cols
    return joined.select(*keep)
