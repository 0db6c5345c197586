"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a SparkSession and the folder holding ``documents``,
``labels``, ``conversations`` and ``embeddings`` as Parquet tables, works on the
whole table and returns a lazy DataFrame. Texts and token ids are replaced by
counts and digests, so that results stay small next to the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.fill_in_middle import fill_in_middle, restore_texts
from shelfwatch.llm.hard_negatives import mine_hard_negatives
from shelfwatch.llm.language import predict_language
from shelfwatch.llm.mixing import mix_repeats
from shelfwatch.llm.near_duplicates import near_duplicate_groups
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.personal_data import PATTERNS, find_personal_data, spans_text
from shelfwatch.llm.quality import judge_quality
from shelfwatch.llm.sharding import shard_documents, write_shards
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.llm.toxicity import score_toxicity
from shelfwatch.llm.vector_search import top_k_inner_product
from shelfwatch.operators.materialize import intermediate_path

TOKENIZER = "word_bpe_49k.json"
SHARD_BYTES = 64 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(of: int, doc_id: str = "doc_id") -> Column:
    """One of ``of`` folds, by the CRC-32 of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def tokenizer_path() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names on the driver and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources, weighted 1, 2, 3 in turn, takes from each document."""
    mix = mix_repeats(table(spark, folder, "documents"), max_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out from learning."""
    docs = table(spark, folder, "documents")
    predicted = predict_language(docs.select("doc_id", "text"), docs.filter(fold(4) != 2))
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    return judge_quality(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector, in units of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table(spark, folder, "embeddings").filter(finite).select("vec_id", scaled.alias("vector"))
    return top_k_inner_product(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of power-of-two length, with a checksum of their token ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path(), longest=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and a checksum of its text, from written shards of at most 64 MiB of text."""
    written = write_shards(shard_documents(table(spark, folder, "documents"), SHARD_BYTES), intermediate_path(spark))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    text_crc32 = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    return written.select("doc_id", n_bytes, "shard", "shard_bytes", "shard_docs", text_crc32)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(fold(5) != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the definite kinds, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("definite", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(spans_text(F.col("definite")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(table(spark, folder, "documents"))
    restored = restore_texts(examples.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256")
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of a table like ``embeddings``."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from written token files."""
    path = intermediate_path(spark)
    write_token_files(table(spark, folder, "documents"), path, tokenizer_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
