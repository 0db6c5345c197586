"""Preparing a corpus for training: from raw documents to packed token sequences.

``STAGES`` run in order. Each takes what the last one kept, as a table with the
columns of ``documents``, and the last returns token sequences:

1. ``language``: documents in no language that can be told go.
2. ``near_duplicates``: of each group of near copies, the one with the smallest id stays.
3. ``personal_data``: personal data and keys in the texts are masked.
4. ``source_mix``: sources are repeated or cut to their target weights.
5. ``packing``: texts become token sequences of power-of-two length.

Empty tables pass through every stage. Further columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.language import predict_language
from shelfwatch.llm.mixing import mix_repeats
from shelfwatch.llm.near_duplicates import near_duplicate_groups
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.personal_data import mask_personal_data
from shelfwatch.llm.runs import fold, tokenizer_path
from shelfwatch.operators.materialize import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is unclear: no letters, or several languages equally likely."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return predict_language(rows, docs.filter(fold(4) != 2)).filter("not rejected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id of each group, one without an id only if none has any.

    Ids can be missing or repeated, so rows are told apart by a key of their own.
    It is written with them, because it may differ when the input is read again.
    """
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")))
    groups = near_duplicate_groups(rows, shingle_words=4, max_bits=4, id_col="key", text_col="row.text")
    # Of equal ids, the text decides before the key does, so that reruns agree.
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "key").alias("place")
    places = rows.select("key", order).join(groups.withColumnRenamed("doc_id", "key"), "key")
    first = places.groupBy("component_id").agg(F.min("place").alias("place")).select("place.key")
    return rows.join(first, "key", "left_semi").select("row.*")


def mask_private_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data and keys; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; one row per repetition.

    Ids can be missing or repeated, so a document goes by its id and text.
    """
    own = F.xxhash64("doc_id", "text")
    repeats = mix_repeats(docs.withColumn("doc_id", own), max_epochs=3).groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    taken = docs.alias("d").join(repeats.filter("repeats > 0").alias("r"), F.expr("xxhash64(d.doc_id, d.text) = r.doc_id"))
    row = F.array_repeat(F.struct("d.*"), F.col("r.repeats").cast("int"))
    return taken.select(F.inline(row))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each from one document."""
    return pack_documents(docs, tokenizer_path(), longest=2048)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private_strings),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written once to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
