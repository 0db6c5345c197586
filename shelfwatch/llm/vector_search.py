"""Exact top-k search by inner product over an impact-ordered index.

Vectors are whole numbers here. The index of a block of vectors orders its entries
(vector, dimension, value) by *impact*, the magnitude of the value, quantised to
powers of two; entries of equal impact form a segment. Queries are scored a
segment at a time, from the highest impact down. After each segment, the scores
still to come are bounded for every vector by the length of what is left of it
(Cauchy-Schwarz). Scoring stops only once this proves which few vectors can still
be among the best; those are then scored exactly, from all their values.

Queries and candidates meet in a grid of blocks, so neither side has to fit in
one task. Every cell returns its best ``k`` for each query, from which the overall
best are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a grid cell's two sides.
CANDIDATES, QUERIES = 1024, 4096
#: Possible members, in multiples of k, that are few enough to stop and score exactly.
FEW = 4
#: Most that rounding can add to what is left of a vector, as a share of its length.
ROUNDING = 1e-7


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries by descending impact: ``(segment, rest)``.

    ``segment`` has the block's shape with all entries of other impacts at 0;
    ``rest`` is the Euclidean length of what follows, for each vector.
    """
    impact = np.frexp(np.abs(vectors))[1]
    squares = vectors**2
    rest = squares.sum(axis=1)
    for level in np.unique(impact[vectors != 0])[::-1]:
        inside = (impact == level) & (vectors != 0)
        rest = rest - np.where(inside, squares, 0).sum(axis=1)
        yield np.where(inside, vectors, 0), np.sqrt(np.maximum(rest, 0))


def best_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of at least the ``k`` best candidates of each query, itself excluded."""
    own = query_ids[:, None] == ids[None, :]
    lengths, whole = (np.sqrt((rows**2).sum(axis=1)) for rows in (queries, vectors))
    score = np.where(own, -np.inf, 0.0)
    possible = ~own
    if len(ids) > k:
        for segment, rest in impact_segments(vectors):
            score += queries @ segment.T
            slack = lengths[:, None] * (rest + ROUNDING * whole) + 1e-6
            assured = np.partition(score - slack, -k, axis=1)[:, -k]
            possible = ~own & (score + slack >= assured[:, None])
            if possible.sum() <= FEW * k * len(query_ids):
                break
    query, candidate = np.nonzero(possible)
    exact = np.einsum("ij,ij->i", queries[query].astype(np.int64), vectors[candidate].astype(np.int64))
    order = np.lexsort((ids[candidate], -exact, query))
    query, candidate, exact = query[order], candidate[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    top = place < k
    return query_ids[query[top]], ids[candidate[top]], exact[top]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    flat, lengths = vectors.combine_chunks().flatten().to_numpy(), vectors.combine_chunks().value_lengths().to_numpy()
    made = np.zeros((len(lengths), width))
    made[np.arange(width) < lengths[:, None]] = flat
    return made


def top_k_inner_product(
    candidates: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of highest inner product for each query.

    Both sides hold an id and an array of whole numbers of magnitude below 2**24. A
    query's own id is no candidate; ties go to the smaller id; with fewer than ``k``
    candidates all are returned. Shorter vectors count as ending in zeros. Rows whose
    id or vector is NULL, or whose vector holds a NULL, take no part.
    """
    whole = F.col(vector_col).cast("array<double>")
    valid = F.col(id_col).isNotNull() & whole.isNotNull() & ~F.exists(whole, lambda x: x.isNull())
    sides = [df.filter(valid).select(F.col(id_col).alias("id"), whole.alias("v")) for df in (candidates, queries)]
    blocks = [max(1, -(-side.count() // rows)) for side, rows in zip(sides, (CANDIDATES, QUERIES))]

    def dealt(side: DataFrame, own: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        places: list[Column] = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
        places[own] = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        return side.withColumn("c", places[0]).withColumn("q", places[1]).groupBy("c", "q")

    def cell(found: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not found.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(pa.compute.max(t["v"].combine_chunks().value_lengths()).as_py() for t in (found, asked))
        best = best_in_block(
            found["id"].to_numpy(), _matrix(found["v"], width), asked["id"].to_numpy(), _matrix(asked["v"], width), k
        )
        return pa.table([pa.array(column, pa.int64()) for column in best], names)

    cells = dealt(sides[0], 0).cogroup(dealt(sides[1], 1)).applyInArrow(cell, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = cells.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
