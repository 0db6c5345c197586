"""Token-id files: a corpus as one stream of ids in Huffman code, in the order of document ids.

Ids are coded by how often they occur in the whole corpus. Codes are canonical, so the
files hold only each id's code length, and no longer than a limit, so that one lookup in
a table decodes an id. A file set has three Parquet tables, which gives atomic writes on
any file system and lets readers skip what they don't need:

* ``code``: ``id, bits``, the code length of every id that occurs
* ``documents``: ``part, first, doc_id, n_tokens, blocks, bits``, in order within each part
* ``parts``: ``part, start``, how many ids precede each part; written last

``bits`` are a document's codes one after another, highest bit first, filled up to a whole
byte. ``blocks`` are checkpoints: the bit at which each block of 512 ids begins. Blocks can
be decoded on their own, and are: a reader takes one id from each of many blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import word_ids_at
from shelfwatch.operators.materialize import intermediate_path, intermediates, materialize

#: Ids between two checkpoints.
BLOCK_IDS = 512
#: Longest code. The decoding table has an entry for each number of so many bits.
LONGEST_CODE = 18
#: Bytes of texts or ids that a worker codes at once; a longer document goes alone.
BATCH_BYTES = 4 << 20


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Bits of an optimal code for each count, none longer than ``limit`` (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes longer than {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    # In each round, neighbours are packed in pairs and sorted among the single ids again.
    single, packages = [], leaves[:0]
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        place = np.argsort(both, kind="stable")
        single.append(place < n)
        packages = both[place][: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    # Going back, an id's code has one bit for each round in which it is among the cheapest.
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(single):
        ids = int(is_single[:taken].sum())
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


class Code:
    """The canonical code with given lengths: by length, then id, codes are consecutive numbers."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.longest = int(self.lengths[-1]) if len(ids) else 1
        self.width = 1 << (self.longest - self.lengths)  # entries of the decoding table that start with the code
        self.codes = (np.cumsum(self.width) - self.width) >> (self.longest - self.lengths)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of documents of ``sizes`` ids each, where they start, and their checkpoints and how many each has."""
        of_id = np.zeros((2, int(self.ids.max(initial=0)) + 1), np.int64)
        of_id[:, self.ids] = self.codes, self.lengths
        code, bits = of_id[0][ids].astype(np.uint64), of_id[1][ids]
        first = np.cumsum(sizes) - sizes
        ends = np.concatenate(([0], np.cumsum(bits)))
        bounds = np.concatenate(([0], np.cumsum((ends[first + sizes] - ends[first] + 7) // 8)))
        starts = ends[:-1] + np.repeat(8 * bounds[:-1] - ends[first], sizes)

        word, room = starts >> 6, 64 - (starts & 63) - bits
        over = np.flatnonzero(room < 0)  # at most one code crosses into each next word
        shifted = code << np.maximum(room, 0).astype(np.uint64)
        shifted[over] = code[over] >> (-room[over]).astype(np.uint64)
        words = np.zeros((int(bounds[-1]) >> 3) + 2, np.uint64)
        opening = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[opening]] = np.bitwise_or.reduceat(shifted, opening) if len(ids) else 0
        words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)

        place = np.arange(len(ids)) - np.repeat(first, sizes)
        blocks = starts[place % BLOCK_IDS == 0]
        n_blocks = -(-sizes // BLOCK_IDS)
        return words.astype(">u8").view(np.uint8)[: bounds[-1]], bounds, blocks - np.repeat(8 * bounds[:-1], n_blocks), n_blocks

    def decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every number of ``longest`` bits."""
        fill = (0, (1 << self.longest) - int(self.width.sum()))  # only a code of a single id leaves entries unused
        ids = np.pad(np.repeat(self.ids.astype(np.uint32), self.width), fill)
        return ids, np.pad(np.repeat(self.lengths.astype(np.uint64), self.width), fill, constant_values=1)

    def decode(self, data: bytes, starts: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The ids of blocks that begin at the bits ``starts`` and have ``sizes`` ids, one from every block at a time."""
        ids, lengths = table
        words = np.frombuffer(data + bytes(16 - len(data) % 8), ">u8").astype(np.uint64)
        order = np.argsort(-sizes, kind="stable")  # blocks that have ended are the last ones
        at, place = starts[order].astype(np.uint64), (np.cumsum(sizes) - sizes)[order]
        left = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        found = np.empty(sizes.sum(), np.uint32)
        one, down = np.uint64(1), np.uint64(64 - self.longest)
        for n, blocks in enumerate(left):
            at = at[:blocks]
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            seen = ((words[word] << bit) | (words[word + 1] >> one >> (np.uint64(63) - bit))) >> down
            found[place[:blocks] + n] = ids[seen]
            at = at + lengths[seen]
        return found


def document_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, ids`` of every row; ``ids`` are little-endian unsigned 32-bit numbers, ``end_id`` last."""
    end = np.array([end_id], "<u4").tobytes()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_ids_at(tokenizer_path)
        for batch in found:
            texts = batch.column(1).fill_null("")
            for some in runs_of(pc.binary_length(texts).to_numpy()):
                yield pa.RecordBatch.from_arrays([batch.column(0)[some], word_ids.of_texts(texts[some], end)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """``id, n``: how often each id occurs. A task holds one number per id of the vocabulary."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in found:
            counts = np.bincount(binary_bytes(batch.column(0))[0].view("<u4"), minlength=len(total))
            counts[: len(total)] += total
            total = counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    return tokens.select("ids").mapInArrow(batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def runs_of(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive documents of at most ``BATCH_BYTES`` together, from their sizes in bytes."""
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        limit = ends[at] - sizes[at] + BATCH_BYTES
        end = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(at, end)
        at = end


ENCODED = "doc_id long, row long, n_tokens long, blocks array<long>, bits binary"


def encoded_documents(tokens: DataFrame, code: Code) -> DataFrame:
    """``doc_id, row, n_tokens, blocks, bits`` of ``doc_id, row, ids``."""
    shared = tokens.sparkSession.sparkContext.broadcast(code)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            ids, ends = binary_bytes(batch.column(2))
            ids, sizes = ids.view("<u4"), np.diff(ends) // 4
            for some in runs_of(4 * sizes):
                own = ids[ends[some.start] // 4 : ends[some.stop] // 4]
                data, bounds, blocks, n_blocks = shared.value.encode(own, sizes[some])
                columns = [
                    batch.column(0)[some],
                    batch.column(1)[some],
                    pa.array(sizes[some]),
                    pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n_blocks))).astype(np.int32), blocks),
                    binary_array(data, bounds),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_tokens", "blocks", "bits"])

    ids = tokens.select("doc_id", "row", "ids")
    return ids.mapInArrow(batches, ENCODED)


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without NULLs, and where each value starts, with the end as last entry."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


DOCUMENTS = "part int, first long, doc_id long, n_tokens long, blocks array<long>, bits binary"


def numbered(ordered: DataFrame) -> DataFrame:
    """Add ``first``, how many ids precede each document in its partition."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in found:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            first = pa.array(ends - batch.column("n_tokens").to_numpy(), pa.int64())
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays([batch.column(0), first, *batch.columns[1:]], ["part", "first", *batch.schema.names[1:]])

    return ordered.select("part", "doc_id", "n_tokens", "blocks", "bits").mapInArrow(batches, DOCUMENTS)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all documents to ``path``, which must be new, by ascending id.

    Each document ends with ``end_id``; a NULL or empty text is that id alone. Rows
    without an id come first. Rows that share an id are all written, one after another.
    An empty table makes files without documents. ``tokenizer_path`` is a ``tokenizers``
    file that every executor can open. Other columns are not read.
    """
    spark = docs.sparkSession
    with intermediates():
        coded = intermediate_path(spark)
        with intermediates():  # the ids take most room, and go before the documents are ordered
            # Rows of equal ids get an order of their own, so that many of them can be dealt to several tasks.
            tokens = document_tokens(docs, tokenizer_path, end_id, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
            tokens = materialize(tokens)
            counts = np.array(id_counts(tokens).collect(), np.int64).reshape(-1, 2)  # as many rows as the vocabulary has at most
            code = Code(counts[:, 0], code_lengths(counts[:, 1]))
            lengths = zip(code.ids.tolist(), code.lengths.tolist())
            spark.createDataFrame(list(lengths), "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
            encoded_documents(tokens, code).write.parquet(coded)
        # Finding the ranges reads all rows once more, which would code them twice if they were not written.
        ordered = spark.read.schema(ENCODED).parquet(coded).repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
        numbered(ordered.withColumn("part", F.spark_partition_id())).write.parquet(f"{path}/documents")
    sizes = spark.read.schema(DOCUMENTS).parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a file set.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers (``numpy.frombuffer(ids, "<u4")``).
    """
    lengths = np.array(spark.read.parquet(f"{path}/code").collect(), np.int64).reshape(-1, 2)
    shared = spark.sparkContext.broadcast(Code(lengths[:, 0], lengths[:, 1]))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.decoding_table()
        for batch in found:
            (data, ends), sizes = binary_bytes(batch.column("bits")), batch.column("n_tokens").to_numpy()
            for some in runs_of(4 * sizes):
                own, blocks = sizes[some], batch.column("blocks")[some]
                n_blocks = blocks.value_lengths().to_numpy()
                begin, end = ends[some.start], ends[some.stop]
                starts = blocks.flatten().to_numpy() + np.repeat(8 * (ends[some] - begin), n_blocks)
                block_sizes = np.full(len(starts), BLOCK_IDS)
                block_sizes[np.cumsum(n_blocks) - 1] = own - BLOCK_IDS * (n_blocks - 1)
                ids = shared.value.decode(data[begin:end].tobytes(), starts, block_sizes, table).astype("<u4")
                columns = [*(batch.column(name)[some] for name in ("doc_id", "start", "n_tokens"))]
                columns.append(binary_array(ids, np.concatenate(([0], 4 * np.cumsum(own)))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    documents = spark.read.schema(DOCUMENTS).parquet(f"{path}/documents")
    placed = documents.join(spark.read.schema("part int, start long").parquet(f"{path}/parts"), "part")
    placed = placed.select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "blocks", "bits")
    return placed.mapInArrow(batches, "doc_id long, start long, n_tokens long, ids binary")
