"""Quality rules judged per document and per host.

Simple rules catch documents that are too short or repeat themselves. A host (the
``source`` of a document) on which most documents fail is not worth keeping
either: its remaining documents are mostly failures that the rules just miss.
Hosts with few documents say little about themselves, so each host's failure
rate is shrunk towards the average of all hosts. The strength of this beta prior
comes from the hosts' own spread (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a row that count as repeated when found twice in a text.
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of five words found twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    one = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    # Number the distinct pairs, then fours, then fives; each number stands for its exact words.
    two = _ranks(one[:-1] * len(words) + one[1:])
    four = _ranks(two[:-2] * len(words) + two[2:])
    _, five, times = np.unique(four[:-1] * len(words) + one[4:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[five] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(inside)[:-1]))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS``; all 0 for NULL. Words lie between ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def document_counts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([text_counts(text.as_py()) for text in batch.column(2)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, found.T)], ["doc_id", "host", *COUNTS]
            )

    rows = docs.select(F.col(id_col).cast("long"), F.col(host_col).cast("string"), F.col(text_col).cast("string"))
    return rows.mapInArrow(batches, "doc_id long, host string, " + ", ".join(f"{name} long" for name in COUNTS))


def host_verdicts(judged: DataFrame, max_failure_rate: float) -> DataFrame:
    """``(host, host_failure_rate, host_kept)`` from rows of ``host, failed``."""
    hosts = materialize(
        judged.filter("host is not null").groupBy("host").agg(
            F.count("*").alias("n"), F.sum(F.col("failed").cast("double")).alias("failures")
        )
    )
    rate = F.col("failures") / F.col("n")
    mean, observed, by_chance = hosts.agg(F.sum("failures") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean = mean or 0.0
    # Rates of small hosts differ by chance alone: by ``mean (1 - mean) / n`` for n documents. Only the rest is real.
    spread = (observed - mean * (1 - mean) * by_chance) / (1 - by_chance) if by_chance and by_chance < 1 else 0.0
    # A beta distribution of this mean and variance; at least one document's worth, at most a thousand.
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0
    shrunk = (F.col("failures") + F.lit(strength * mean)) / (F.col("n") + F.lit(strength))
    return hosts.select("host", shrunk.alias("host_failure_rate"), (shrunk <= max_failure_rate).alias("host_kept"))


def judge_quality(
    docs: DataFrame,
    *,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_failure_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Counts, ``base_failed``, the host's shrunk failure rate and ``kept`` for every document.

    A document fails with fewer than ``min_words`` words (so NULL and empty texts do)
    or more than ``max_repeated_percent`` of its words in repeated windows. It is
    kept if it passes and its host's shrunk failure rate is at most
    ``max_failure_rate``. Documents without a host are judged on their own. Rows that share
    an id are each judged and counted. An empty table gives an empty result; other
    columns are not read.
    """
    counts = materialize(document_counts(docs, id_col, text_col, host_col))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    verdicts = host_verdicts(counts.select("host", failed.alias("failed")), max_failure_rate)
    return counts.join(verdicts, "host", "left").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        "host",
        "host_failure_rate",
    )
