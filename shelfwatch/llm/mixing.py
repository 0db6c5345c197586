"""Mixing document sources to target weights.

Every source gets a share of the mix in proportion to its weight, but is
repeated at most ``max_epochs`` times. The targets fill up like connected
vessels: sources whose share would exceed their limit are clamped to it, and
the excess is shared among the others by weight until none is above. Ordering
the sources by the level at which each one fills up gives the final level in
one pass, without iterating.

A source whose target is 1.6 times its size is taken once in full, and six
tenths of it once more. Which documents are repeated is decided by a seeded hash
that puts each source's documents in a fixed random order: they are taken from
the start until the remaining words are reached. The order is cut into buckets,
so that no task orders a whole source: whole buckets are decided from their
totals, and only the bucket in which a source's remainder ends is cut document
by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: Pieces that each source's random order is cut into.
BUCKETS = 1024


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.withColumn("weight", F.element_at(weights, (place % len(cycle) + 1).cast("int")))


def source_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's words in the mix, to ``(source, source_size, weight)``.

    The targets add up to the total size, unless too little of it lies in sources
    of positive weight. Sources without words or weight have target 0.
    """
    limit, weight = F.col("source_size") * F.lit(max_epochs), F.col("weight")
    fills_at = F.when(weight > 0, limit / weight)
    total = F.sum("source_size").over(Window.partitionBy())
    fuller = Window.orderBy("fills_at", "source")
    shared = (
        sources.withColumn("fills_at", fills_at)
        .withColumn("total", total)
        .withColumn("clamped", F.sum(F.when(weight > 0, limit)).over(fuller.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("sharing", F.sum(weight).over(fuller.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.coalesce("clamped", F.lit(0.0))) / F.col("sharing"))
    )
    # The first source that does not fill up sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source", "level"))).over(Window.partitionBy())
    filled = F.least(limit, F.coalesce(level["level"], F.lit(float("inf"))) * weight)
    return shared.withColumn("target", F.when(weight > 0, filled).otherwise(0.0)).select(*sources.columns, "target")


def mix_repeats(
    docs: DataFrame,
    *,
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of the source) and ``repeats``. A NULL source is a source of its own.
    Documents without words are taken as often as their source's whole
    repetitions. Rows that share an id are separate documents.
    The result depends on the rows and the seed only.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            n_words(F.col(text_col)).alias("size"),
            order.alias("place"),
            F.pmod(order, F.lit(BUCKETS)).alias("bucket"),
        )
    )
    buckets = materialize(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources), max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "of"), F.expr("source <=> of")
    )
    rest = F.col("target") - F.col("whole") * F.col("source_size") - F.col("before")
    parts = parts.select("source", "bucket", "source_size", "target", "whole", rest.alias("rest"))

    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    ordered = sized.withColumn("up_to", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    joined = ordered.alias("d").join(parts.alias("p"), F.expr("d.source <=> p.source and d.bucket = p.bucket"))
    # A document is repeated once more if at least half of it lies within the remaining words.
    again = (F.col("up_to") - F.col("size") / 2 < F.col("rest")) & (F.col("size") > 0)
    return joined.select(
        "doc_id", "d.source", "size", "source_size", "target", (F.col("whole") + again.cast("long")).alias("repeats")
    )
