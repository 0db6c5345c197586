"""Token files: the code against plain Huffman coding, and exact round trips."""

import heapq
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import runs, token_files
from shelfwatch.llm.tokens import WordIds


def plain_huffman_bits(counts):
    """Total bits of an unlimited Huffman code: the sum of all merged weights."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize("n", [2, 3, 17, 1000])
def test_code_lengths_are_optimal_and_limited(n):
    counts = np.random.default_rng(n).zipf(1.3, n).clip(max=10**9)
    free = token_files.code_lengths(counts, 40)
    assert (free * counts).sum() == plain_huffman_bits(counts.tolist())
    limit = max(2, (n - 1).bit_length())
    for most in (limit, limit + 1):
        lengths = token_files.code_lengths(counts, most)
        assert lengths.max() <= most and (0.5**lengths).sum() == 1


def test_no_code_of_limited_length_is_shorter():
    """All sets of lengths for five ids, tried out."""
    counts = np.array([1, 2, 4, 9, 30])
    sets = [c for c in itertools.product(range(1, 4), repeat=5) if sum(0.5**b for b in c) <= 1]
    assert (token_files.code_lengths(counts, 3) * counts).sum() == min(int(np.dot(c, counts)) for c in sets)
    with pytest.raises(ValueError, match="longer than 2 bits"):
        token_files.code_lengths(counts, 2)


@pytest.mark.parametrize("sizes", [[], [1], [511, 512, 513], [30_000, 1, 1, 1025]])
@pytest.mark.parametrize("different", [1, 2, 5000])
def test_blocks_give_back_their_ids(sizes, different):
    sizes = np.array(sizes, np.int64)
    ids = np.random.default_rng(1).zipf(1.2, sizes.sum()).clip(max=different).astype(np.uint32) * 7
    values, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(values.astype(np.int64), token_files.code_lengths(counts))
    data, bounds, blocks, n_blocks = code.encode(ids, sizes)
    starts = blocks + np.repeat(8 * bounds[:-1], n_blocks)
    lengths = np.array([min(512, n - at) for n in sizes for at in range(0, n, 512)], np.int64)
    table = code.decoding_table()
    assert (code.decode(data.tobytes(), starts, lengths, table) == ids).all()
    if len(starts) > 1:  # any block on its own
        expected = ids[lengths[:-1].sum() :]
        assert (code.decode(data.tobytes(), starts[-1:], lengths[-1:], table) == expected).all()


@pytest.mark.parametrize("batch_bytes", [8 << 20, 3000])
def test_files_give_back_every_token_in_order(spark, documents, scratch_dir, monkeypatch, batch_bytes):
    monkeypatch.setattr(token_files, "BATCH_BYTES", batch_bytes)
    path = os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER)
    draw = random.Random(2)
    texts = [None, "", " \n", "😀 é ß", "a" * 3000, "word " * 4000, "ALİ. and ALİ, again"]
    texts += [" ".join(draw.choices("some words, repeated often. or Not!".split(), k=draw.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts), (5, "twice"), (5, "twice"), (None, "no id")]
    draw.shuffle(rows)
    docs = documents(*rows).withColumn("ids", F.lit("mine")).repartition(3)
    token_files.write_token_files(docs, f"{scratch_dir}/files", path)
    found = sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    expected = [(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in rows]
    got = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert [r.doc_id for r in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:n]) for n in range(len(found))]


def test_files_of_an_empty_table(spark, documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER)
    token_files.write_token_files(documents((1, "a")).limit(0), f"{scratch_dir}/none", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_words_with_every_letter_are_tokenized_like_whole_texts():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER))
    letters = [c for c in map(chr, range(0x3400)) if c.isalpha()] + list("ﬁﬃＡ가힣豈𝐀")
    assert [c for c in letters if any(words.of_text(t) != words.encoded(t) for t in (f"a{c}.", f"{c},x", f"{c}a"))] == []


def test_distinct_words_are_tokenized_like_whole_texts():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER))
    letters = [c for c in map(chr, range(0x3400)) if c.isalpha() or c.isspace()] + list("ﬁﬃＡ가힣豈𝐀\u0331\u0307")
    texts = [f"{form} {form}" for c in letters for form in (f"A{c}.", f"{c},x", f"H{c}a?!")] + ["", " ", "don't <|endoftext|> <|ENDOFTEXT|>"]
    found = words.of_texts(pa.array(texts), b"end.").to_pylist()
    assert [text for text, ids in zip(texts, found, strict=True) if ids != words.encoded(text) + b"end."] == []


def test_words_are_tokenized_once_whatever_their_case_and_marks(monkeypatch):
    words, asked = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER)), []
    monkeypatch.setattr(WordIds, "of_word", lambda self, word: asked.append(word) or b"")
    words.of_texts(pa.array(["Été, word", "WORD. Word! Été", "word, été."]), b"")
    assert sorted(asked) == sorted([b"", b",", b".", b"!", b"word", "Été".encode(), "été".encode()])


def test_each_document_is_coded_once(spark, documents, scratch_dir, monkeypatch):
    coded = spark.sparkContext.accumulator(0)
    encoded_documents = token_files.encoded_documents

    def counted(tokens, code):
        def batches(found):
            for batch in found:
                coded.add(batch.num_rows)
                yield batch

        encoded = encoded_documents(tokens, code)
        return encoded.mapInArrow(batches, encoded.schema)

    monkeypatch.setattr(token_files, "encoded_documents", counted)
    path = os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER)
    token_files.write_token_files(documents(*((i, f"text {i}") for i in range(50))).repartition(3), f"{scratch_dir}/once", path)
    assert coded.value == 50


def test_long_words_are_not_remembered():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], runs.TOKENIZER))
    words.of_text(" ".join(chr(0x4E00 + i) * 100 for i in range(200)))
    assert not len(words)
