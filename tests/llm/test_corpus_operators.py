"""Mixing, sharding, vector search and the pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.llm import mixing, sharding, vector_search


def plain_targets(sizes, weights, epochs):
    """Clamp and redistribute until no source is above its limit."""
    total, clamped = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in clamped and weights[s] > 0]
        rest = total - sum(clamped.values())
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if share[s] > epochs * sizes[s]]
        if not above:
            return clamped | share
        clamped |= {s: epochs * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [(900, 10, 50, 40), (5, 5, 5), (0, 10), (7,), (1000, 1, 1, 1, 1, 300)])
def test_targets_match_repeated_redistribution(spark, sizes):
    named = {f"s{i}": size for i, size in enumerate(sizes)}
    weights = {s: float(i % 3 + 1) for i, s in enumerate(named)}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in named.items()], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(rows, 3).collect()}
    assert found == pytest.approx(plain_targets(named, weights, 3))


def test_mix_comes_near_its_targets(documents):
    rows = [(i, "w " * (i % 7 + 1), None, ["a", "a", "a", "a", "b", None][i % 6]) for i in range(600)] + [(900, None, None, "b"), (901, "", None, "z")]
    mixed = mixing.mix_repeats(documents(*rows))
    again = mixing.mix_repeats(documents(*reversed(rows)).repartition(3))
    assert sorted(mixed.collect(), key=str) == sorted(again.collect(), key=str)
    assert mixed.count() == len(rows) and mixed.agg(F.max("repeats")).first()[0] <= 3
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken")).collect():
        assert abs(r.target - r.taken) <= 7


def test_shards_fit_and_hold_everything(documents):
    rows = [(i, "x" * (i % 50)) for i in range(400)] + [(7, "y" * 30)] * 100 + [(None, None), (1000, "z" * 5000)]
    found = sharding.shard_documents(documents(*rows), 1000).collect()
    assert sorted(r.n_bytes for r in found) == sorted(len(text or "") for _, text in rows)
    sizes = {}
    for r in found:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(own) <= 1000 or len(own) == 1 for own in sizes.values())
    assert all(sum(sizes[r.shard]) == r.shard_bytes and len(sizes[r.shard]) == r.shard_docs for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert {r.shard for r in sharding.shard_documents(documents(*rows), 1 << 20).collect()} == {""}
    assert sharding.shard_documents(documents(*rows).limit(0), 10).count() == 0


def test_written_shards_hold_the_documents(spark, documents, scratch_dir):
    rows = [(i % 40 or None, f"text {i} " * (i % 9), "en", f"s{i}") for i in range(300)] + [(7, None, None, None)]
    docs = documents(*rows)
    written = sharding.write_shards(sharding.shard_documents(docs, 2000), f"{scratch_dir}/shards")
    assert sorted(written.select(*docs.columns).collect(), key=str) == sorted(docs.collect(), key=str)
    files = written.withColumn("file", F.input_file_name()).groupBy("shard")
    files = files.agg(F.count_distinct("file").alias("files"), F.sum("n_bytes").alias("bytes")).collect()
    assert len(files) > 5 and all(r.files == 1 and r.bytes <= 2000 for r in files)
    assert sharding.write_shards(sharding.shard_documents(docs.limit(0), 10), f"{scratch_dir}/none").count() == 0


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.integers(-300, 300, (700, 12))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (800, None), (801, [1, None]), (None, [1])], "vec_id long, vector array<int>")
    found = vector_search.top_k_inner_product(table, table.filter("vec_id % 50 = 0"), 10).collect()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best
    assert vector_search.top_k_inner_product(table.limit(0), table, 10).count() == 0


def test_search_of_very_large_values_is_exact():
    draw = np.random.default_rng(3)
    for _ in range(20):
        vectors = draw.integers(2**24 - 40, 2**24, (60, 256)) * draw.choice([-1, 1], 256)
        _, ids, scores = vector_search.best_in_block(np.arange(60), vectors.astype(float), np.array([99]), vectors[:1].astype(float), 10)
        exact = vectors @ vectors[0]
        order = np.lexsort((np.arange(60), -exact))[:10]
        assert ids.tolist() == order.tolist() and scores.tolist() == exact[order].tolist()


def test_one_row_of_each_near_duplicate_group_stays(spark, documents):
    texts = [" ".join(f"{word}{n}" for word in "abcdefghijklmnop") for n in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]), (None, texts[5]), (None, texts[5])]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(*rows), "")
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[5])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    mixed = corpus_pipeline.mix_sources(spark, documents((None, texts[0], "en", "a"), (None, texts[1], "en", "b")), "")
    assert {(r.source, r.text) for r in mixed.collect()} == {("a", texts[0]), ("b", texts[1])}


def test_stages_keep_columns_and_odd_rows(spark, documents, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(150)
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 10**6)
    more = docs.unionByName(odd).unionByName(docs.limit(5)).withColumn("score", F.lit(1)).withColumn("repeats", F.lit(2))
    for table in (more, more.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, data_dir)
            assert kept.columns == table.columns, name
            table = kept.cache()
        assert corpus_pipeline.STAGES[-1][1](spark, table, data_dir).count() >= table.count()
