"""Packing token sequences without mixing documents.

A document's tokens are cut like its length in binary: as many pieces of the
longest allowed length as fit, then one piece for each set bit of the rest. Every
piece is a sequence of its own whose length is a power of two, so nothing is
padded and attention never crosses documents. Pieces of equal length belong to
the same bucket; a batch is drawn from one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import word_ids_at

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
#: Bytes of ids in one batch that a worker hands back.
BATCH_BYTES = 8 << 20


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` tokens; ``longest`` is a power of two."""
    lengths = [longest] * (n // longest)
    lengths += [bit for bit in (1 << k for k in reversed(range(longest.bit_length() - 1))) if n & bit]
    starts = np.cumsum([0, *lengths])
    return list(zip(starts.tolist(), lengths))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    longest: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers
    (``numpy.frombuffer(ids, "<u4")``). Each document ends with ``end_id``; a NULL
    or empty text is that id alone. ``sequence_id`` is unique, ``offset`` always 0,
    and ``bucket`` the binary logarithm of the length. ``tokenizer_path`` is a
    ``tokenizers`` file that every executor can open. Rows that share an id are
    packed separately.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_ids_at(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        schema = pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
        )
        made, size = [], 0
        for batch in rows:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids.of_text(text.as_py() or "") + end
                n = len(ids) // 4
                made += [(doc_id, at, k, ids[4 * at : 4 * (at + k)], n) for at, k in binary_pieces(n, longest)]
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
                    made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    pieces = rows.mapInArrow(batches, PIECES)
    return (
        pieces.withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
        .withColumn("bucket", F.log2("length").cast("int"))
    )
