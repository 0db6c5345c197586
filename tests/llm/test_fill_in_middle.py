"""Fill-in-the-middle examples against a plain version, and back."""

import hashlib
import random
import re

import pytest

from shelfwatch.llm import fill_in_middle as fim


def plain_example(doc_id, text, fim_percent, spm_percent):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, cut, form = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or cut % 100 >= fim_percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(h % (len(lines) + 1) for h in (one, two))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if form % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("chunk_bytes, fim_percent", [(4 << 20, 100), (50, 60)])
def test_examples_match_a_plain_version_and_restore(documents, monkeypatch, chunk_bytes, fim_percent):
    monkeypatch.setattr(fim, "CHUNK_BYTES", chunk_bytes)
    draw = random.Random(1)
    parts = ["a", "é", "😀", "\n", "\n", "\r\n", "<", "<P", ">", "S>", " ", "\x85", "word"]
    texts = [None, "", "\n", "\n\n", "x", "<P>", "a\n<M>\nb", "<", "P>", "end <", "no end", "long line\n" * 5000]
    texts += ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "a\nb\nc"), (3, "again\n\nagain"), (3, "again\n\nagain")]
    docs = documents(*rows)
    found = fim.fill_in_middle(docs, fim_percent=fim_percent, spm_percent=50)
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted(((i, *plain_example(i, text, fim_percent, 50)) for i, text in rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}
    restored = fim.restore_texts(found.withColumn("text", found.n))
    assert sorted(((r.doc_id, r.text) for r in restored.collect()), key=str) == sorted(((i, t or "") for i, t in rows), key=str)


def test_empty_table_and_rows_that_cannot_be_restored(spark, documents):
    assert fim.restore_texts(fim.fill_in_middle(documents((1, "a")).limit(0))).count() == 0
    broken = spark.createDataFrame([("psm", "<P>a<S>b")], "form string, output string")
    with pytest.raises(Exception, match="three markers"):
        fim.restore_texts(broken).collect()
