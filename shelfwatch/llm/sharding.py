"""Cutting a corpus into shards of limited size by extendible hashing.

Every document has a hash. A shard holds the documents whose hash starts with
its prefix; a shard above the byte limit is split on one more bit, and only that
one. Shards so follow the data: where much text meets, prefixes are longer. A
document finds its shard through the directory of prefixes.

Sizes are summed once for cells of several more bits than will be needed. All
splits are decided on those sums; only cells that are still too large are looked
into again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

HASH_BITS = 62
#: Low bits of the hash that tell rows with equal ids apart.
ROW_BITS = 20
#: Bits by which the sums go beyond the number of shards expected, and beyond each other.
MORE_BITS = 6
#: Columns that sharding adds.
ADDED = ("n_bytes", "shard", "shard_bytes", "shard_docs")


def shard_documents(
    docs: DataFrame, max_bytes: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes, shard, shard_bytes, shard_docs`` to every row of ``docs``.

    ``shard`` is the shard's prefix in binary digits, empty if everything fits in
    one. No shard has more than ``max_bytes`` bytes of UTF-8 text unless it
    consists of a single document that is larger. Rows that share an id (NULL
    included) are spread like others once their shard is too large. Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    keyed = F.pmod(F.xxhash64(id_col), F.lit(1 << (HASH_BITS - ROW_BITS)))
    row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << ROW_BITS))
    kept = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in ADDED))
    # Written with the texts: a row's number may differ when the input is read again.
    rows = materialize(
        docs.select(
            kept.alias("row"),
            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
            (keyed * F.lit(1 << ROW_BITS) + row).alias("h"),
        )
    )
    pending = rows.select("n_bytes", "h")
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    bits, done = 0, []
    upto = min(HASH_BITS, (total // max_bytes).bit_length() + MORE_BITS)
    while True:
        cell = F.shiftright("h", HASH_BITS - upto).alias("cell")
        cells = pending.groupBy(cell).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs"))
        directory = materialize(_split_cells(cells, bits, upto, max_bytes))
        done.append(rows.withColumn("cell", cell).join(directory.filter("shard is not null"), "cell"))
        too_large = directory.filter("shard is null").select("cell")
        if upto == HASH_BITS or not too_large.limit(1).count():
            break
        pending = materialize(pending.withColumn("cell", cell).join(too_large, "cell").select("n_bytes", "h"))
        bits, upto = upto, min(HASH_BITS, upto + MORE_BITS)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("row.*", *ADDED)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows of :func:`shard_documents` to ``path``, each shard as one file, and return the written table.

    The file of shard ``0101`` is in the folder ``part=s0101``. (Bare digits would be read back as a number.)
    """
    named = sharded.withColumn("part", F.concat(F.lit("s"), "shard"))
    named.repartition("part").write.partitionBy("part").option("compression", "zstd").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(*sharded.columns)


def _split_cells(cells: DataFrame, bits: int, upto: int, max_bytes: int) -> DataFrame:
    """``(cell, shard, shard_bytes, shard_docs)``: the shortest prefix of each cell, from ``bits`` on, that fits.

    ``shard`` is NULL for cells that are too large themselves, unless no bit is left.
    """
    prefix = F.expr(f"transform(sequence({bits}, {upto}), b -> struct(b as bits, shiftright(cell, {upto} - b) as prefix))")
    levels = cells.select("cell", "bytes", "docs", F.inline(prefix))
    fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1)
    sums = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
    if upto == HASH_BITS:
        fits = fits | (F.col("bits") == upto)
    found = levels.select("cell", "bits", "prefix").join(sums.filter(fits), ["bits", "prefix"])
    best = found.groupBy("cell").agg(F.min(F.struct("bits", "prefix", "shard_bytes", "shard_docs")).alias("s"))
    digits = F.when(F.col("s.bits") == 0, "").otherwise(F.expr("lpad(bin(s.prefix), s.bits, '0')"))
    named = best.select("cell", digits.alias("shard"), "s.shard_bytes", "s.shard_docs")
    return cells.select("cell").join(named, "cell", "left")
