"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in at most ``max_bits`` (up to 4) bits, and everything
linked, directly or through others, forms one group.

**Finding links.** Of a fingerprint's eight bytes, four differing bits touch at
most four, so linked fingerprints share at least four bytes *in the same
positions*. An inverted index maps positional bytes to fingerprints; the shared
positional bytes of a pair are tallied, pairs with fewer than the guaranteed
number are dropped, and the rest are verified bit by bit. A posting of a single
byte would hold 1/256 of all fingerprints, and its pairs would grow with the
square of the corpus. The index is therefore keyed by three positional bytes at
a time: 20 of the 56 triples suffice for every four shared bytes to contain one.

**Groups of copies.** Equal fingerprints are merged before indexing. Within one
posting, links are followed outwards from a fingerprint through those not yet
reached, so a dense group of k near copies costs little more than k steps and
leaves k - 1 links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.operators.materialize import materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8
#: Hashes whose bits are counted at once, to bound memory on very long texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z are lower-cased and repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - span + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        first = starts[at : min(n, at + COUNTED_AT_ONCE)].tolist()
        last = ends[at + span - 1 : at + span - 1 + len(first)].tolist()
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)), np.uint64, len(first))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, fp)`` for every row with an id; ``fp`` is the signed fingerprint."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.filter("doc_id is not null").mapInArrow(batches, "doc_id long, fp long")


def index_triples() -> list[tuple[int, int, int]]:
    """20 triples of byte positions such that any four positions contain one.

    The positions form a ring of three groups; a triple lies within one group, or
    has two positions in a group and one in the next. (Four positions always
    include such a triple, and no smaller family does it.)
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    triples = [g for g in groups if len(g) == 3]
    for i, group in enumerate(groups):
        pairs = [(a, b) for a in group for b in group if a < b]
        triples += [(a, b, c) for a, b in pairs for c in groups[(i + 1) % 3]]
    return triples


def _links_in_posting(fps: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning set of links among one posting's distinct fingerprints."""
    left, left_ids = fps, ids
    while len(left) > 1:
        frontier = [(left[0], left_ids[0])]
        left, left_ids = left[1:], left_ids[1:]
        while frontier and len(left):
            fp, own = frontier.pop()
            near = linked(left, fp, max_bits)
            if near.any():
                found = list(zip(left[near], left_ids[near]))
                yield from ((own, other) for _, other in found)
                frontier += found
                left, left_ids = left[~near], left_ids[~near]


def linked(fps: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints share enough positional bytes and differ in few enough bits."""
    differing = (fps ^ other).view(np.uint64)  # bits of signed numbers are not counted as such
    shared = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=-1)
    near = shared >= FINGERPRINT_BYTES - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def _links(rows: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting; rows arrive sorted by posting key."""

    def within(keys: np.ndarray, fps: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[linked(fps[pairs], fps[pairs + 1], max_bits)]
        found = [np.stack([ids[pairs], ids[pairs + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links = list(_links_in_posting(fps[start : start + size], ids[start : start + size], max_bits))
            found.append(np.array(links, np.int64).reshape(-1, 2))
        both = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []  # rows of the posting that the last batch ended in
    for batch in rows:
        if not batch.num_rows:
            continue
        key, fp, own = (batch.column(i).to_numpy() for i in range(3))
        if key[0] == key[-1] and held and held[-1][0][-1] == key[0]:
            held.append((key, fp, own))
            continue
        whole = [np.concatenate(parts) for parts in zip(*held, (key, fp, own))]
        end = int(np.searchsorted(whole[0], whole[0][-1]))
        if end:
            yield within(*(x[:end] for x in whole))
        held = [tuple(x[end:] for x in whole)]
    if held:
        yield within(*(np.concatenate(parts) for parts in zip(*held)))


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all near fingerprints among distinct ``(fp, id)`` rows."""
    byte = lambda i: F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255))
    keys = [
        F.lit(n << 24) + F.shiftleft(byte(a), 16) + F.shiftleft(byte(b), 8) + byte(c)
        for n, (a, b, c) in enumerate(index_triples())
    ]
    postings = fps.select(F.explode(F.array(*keys)).alias("key"), "fp", "id")
    ordered = postings.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(lambda rows: _links(rows, max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id in the document's group, its own if it is
    alone. Documents without words (NULL, empty or blank text) have fingerprint
    zero and are linked like any other. Rows without an id are left out; rows
    that share an id are each returned. Other columns are not read.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4: the index relies on four shared bytes")
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
