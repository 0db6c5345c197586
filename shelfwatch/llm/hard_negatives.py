"""Hard negatives for contrastive training: similar rows of other labels, but not too similar.

An anchor's positives are its most similar rows of the same label. For each positive,
the negatives are the most similar rows of other labels whose score lies within a
window below the positive's: near enough to be hard, far enough not to be mislabelled.

**Exact scores at float32 speed.** Vectors are whole numbers, and windows and ties need
exact inner products. The matrices are therefore reduced modulo several small primes
and multiplied once for each: every sum stays below 2**24, where float32 is exact. The
remainders of a score determine it (Chinese remainder theorem), sign included, because
the primes' product exceeds twice any score possible (Cauchy-Schwarz).

Anchors and candidates meet in a grid of blocks, so neither side has to fit in one task,
and each cell returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

#: Most rows of a grid cell's two sides, and the rows below which a side is not divided further.
CANDIDATES, ANCHORS, LEAST_ROWS = 1 << 16, 1 << 14, 1 << 10
#: Scores held at once.
TILE = 1 << 21
#: Columns multiplied at once: more would leave only very small primes.
COLUMNS = 1 << 10
#: Up to here float32 holds every whole number.
FLOAT32_EXACT = 1 << 24
LARGEST_SCORE = 1 << 62


def residue_primes(largest: int, width: int) -> list[int]:
    """Primes whose product exceeds twice ``largest``, small enough for exact float32 sums of ``width`` products."""
    limit = 2 * int((FLOAT32_EXACT / max(1, min(width, COLUMNS))) ** 0.5)
    sieve = np.ones(limit, bool)
    for n in range(2, int(limit**0.5) + 1):
        sieve[n * n :: n] = False
    chosen, product = [], 1
    for prime in np.flatnonzero(sieve)[:2:-1].tolist():  # odd ones, largest first
        if product > 2 * largest:
            break
        chosen.append(prime)
        product *= prime
    return chosen


def nearest_remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2`` of whole numbers held as floats."""
    return values - prime * np.rint(values / prime)


class Residues:
    """A matrix of whole numbers modulo several primes."""

    def __init__(self, matrix: np.ndarray, primes: list[int]) -> None:
        self.primes = primes
        self.parts = [nearest_remainder((matrix % p).astype(float), p).astype(np.float32) for p in primes]

    def products(self, rows: slice | np.ndarray, other: Residues, columns: slice | np.ndarray) -> np.ndarray:
        """Inner products of some rows with some rows of another matrix, as exact 64-bit numbers."""
        digits: list[np.ndarray] = []  # of a number system whose places are worth the products of earlier primes
        worth, total = 1, np.int64(0)
        for prime, left, right in zip(self.primes, self.parts, other.parts):
            left, right = left[rows], right[columns]
            remainder = np.zeros((len(left), len(right)))
            for at in range(0, left.shape[1], COLUMNS):
                remainder += nearest_remainder((left[:, at : at + COLUMNS] @ right[:, at : at + COLUMNS].T).astype(float), prime)
            place = 1
            for earlier, digit in zip(self.primes, digits):
                remainder -= digit * (place % prime)
                place *= earlier
            digit = nearest_remainder(nearest_remainder(remainder, prime) * pow(worth, -1, prime), prime)
            total = total + digit.astype(np.int64) * worth
            digits.append(digit)
            worth *= prime
        return total


def common_residues(a: np.ndarray, b: np.ndarray) -> tuple[Residues, Residues]:
    """Both matrices modulo as many primes as their products need."""
    lengths = [float(np.sqrt((m.astype(float) ** 2).sum(axis=1).max())) for m in (a, b)]
    largest = int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1
    if largest >= LARGEST_SCORE:
        raise ValueError("vectors are too long for 64-bit scores")
    primes = residue_primes(largest, a.shape[1])
    return Residues(a, primes), Residues(b, primes)


def first_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, the highest first; of equal ones the first."""
    found = np.flatnonzero(allowed)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.argsort(-scores[found], kind="stable")[:k]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    rows = vectors.combine_chunks()
    made = np.zeros((len(rows), width), np.int64)
    made[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return made


class Cell:
    """The anchors and candidates of one grid cell, candidates by ascending id."""

    def __init__(self, candidates: pa.Table, anchors: pa.Table) -> None:
        candidates = candidates.sort_by("id")
        self.ids, self.labels = (candidates[name].to_numpy() for name in ("id", "label"))
        self.anchor_ids, self.anchor_labels = (anchors[name].to_numpy() for name in ("id", "label"))
        width = max(int(pa.compute.max(pa.compute.list_value_length(t["v"])).as_py()) for t in (candidates, anchors))
        self.anchors, self.candidates = common_residues(_matrix(anchors["v"], width), _matrix(candidates["v"], width))

    def positives(self, k: int) -> Iterator[tuple[int, int, int]]:
        """``(anchor, positive, score)``; only rows of equal labels are multiplied."""
        for label in np.unique(self.anchor_labels):
            same = np.flatnonzero(self.labels == label)
            asked = np.flatnonzero(self.anchor_labels == label)
            for anchor, scores in self.tiles(asked, same):
                own = self.anchor_ids[anchor]
                best = first_of(scores, self.ids[same] != own, k)
                yield from ((own, self.ids[same[i]], scores[i]) for i in best)

    def negatives(self, positives: list, k: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int]]:
        """``(anchor, positive, positive_score, negative, score)``, with the window in percent of the positive's score."""
        for anchor, scores in self.tiles(np.arange(len(self.anchor_ids)), np.arange(len(self.ids))):
            other = self.labels != self.anchor_labels[anchor]
            for positive in positives[anchor]:
                aim = positive["score"]
                inside = other & (scores >= -(-low * aim // 100)) & (scores <= high * aim // 100)
                for i in first_of(scores, inside, k):
                    yield self.anchor_ids[anchor], positive["id"], aim, self.ids[i], scores[i]

    def tiles(self, anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each of ``anchors`` with its scores for ``candidates``."""
        step = max(1, TILE // max(1, len(candidates)))
        for at in range(0, len(anchors) if len(candidates) else 0, step):
            yield from zip(anchors[at : at + step], self.anchors.products(anchors[at : at + step], self.candidates, candidates))


def _in_cells(candidates: DataFrame, anchors: DataFrame, names: list[str], found_in) -> DataFrame:
    """``found_in(cell, anchors)`` for every cell of the grid, as rows of whole numbers."""
    parallel = candidates.sparkSession.sparkContext.defaultParallelism
    blocks = []
    for side, most in ((candidates, CANDIDATES), (anchors, ANCHORS)):
        n = side.count()
        blocks.append(max(1, -(-n // most), min(parallel, n // LEAST_ROWS)))

    def dealt(side: DataFrame, own: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        places: list[Column] = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
        places[own] = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        return side.withColumn("c", places[0]).withColumn("a", places[1]).groupBy("c", "a")

    def in_cell(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(found_in(Cell(some, asked), asked)) if some.num_rows and asked.num_rows else []
        columns = np.array(found, np.int64).reshape(-1, len(names)).T
        return pa.table([pa.array(np.ascontiguousarray(column)) for column in columns], names)

    return dealt(candidates, 0).cogroup(dealt(anchors, 1)).applyInArrow(in_cell, ", ".join(f"{name} long" for name in names))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down; scores are whole inner
    products of these. Each anchor (a row for which ``is_anchor`` holds) has up to
    ``positives`` most similar other rows of its label, and each of these up to
    ``negatives`` most similar rows of other labels whose score lies in the window, in
    percent of the positive's score. Ties go to smaller ids; ``rank`` counts from 1.
    Anchors without positives, and positives without negatives, have no rows.

    Rows without an id or label, or whose vector is NULL or holds a NULL or non-finite
    component, take no part. Of rows that share an id one counts, that of the smallest
    label, then vector. Shorter vectors count as ending in zeros. Other columns are read
    only by ``is_anchor``. Vectors so long that a score could pass 2**62 are an error.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    valid = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    rows = valid.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("v"), is_anchor.alias("anchor"))).alias("row")
    )
    rows = materialize(rows.select("id", "row.*"))
    anchors = rows.filter("anchor")

    names = ["anchor_id", "id", "score"]
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    similar = _in_cells(rows, anchors, names, lambda cell, _: cell.positives(positives))
    similar = similar.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    aims = similar.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    aimed = materialize(anchors.join(aims, "id"))

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    within = lambda cell, asked: cell.negatives(asked["positives"].to_pylist(), negatives, *window_percent)
    hard = _in_cells(rows, aimed, names, within)
    hard = hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
