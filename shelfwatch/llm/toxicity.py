"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two stretches of text by the three-letter subsequences they
share. The letters need not touch: a subsequence counts less the wider it is
spread, so an insult with characters inserted or dropped stays close to the plain one.

Labels say that a document is toxic, not where. Training therefore looks for the
stretch that gives each toxic document away: it begins with letter runs found far
more often in toxic documents, trains a machine that separates those stretches from
clean text, moves to the stretch that this machine finds worst, and repeats, each time
adding the clean stretches that looked most toxic.

The machine works on the kernel values of a few landmark stretches (Nyström). Its
decision is linear in the subsequences, so all landmarks fold into one table with
a weight for each subsequence, and scoring a text means adding up table entries. A
document's score is that of its worst stretch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sampling import chosen

#: Symbols: 0 between words, 1-26 for a-z without accents, 27 for other letters, 28 beyond the text.
SYMBOLS, BEYOND = 29, 28
#: A stretch is this many positions at which subsequences start.
STRETCH = 8
#: Widest spread of a subsequence, and what each further position costs it.
SPREAD, DECAY = 6, 0.7
OFFSETS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPREAD) for a in range(1, b)]
WIDTH = STRETCH + SPREAD - 1
#: Labelled documents of either class that are learned from, and characters of each, from a hashed position.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2500, 20_000
LANDMARKS, ROUNDS = 160, 5
#: Letters in the runs that training begins with, and deviations that make one telling.
RUN, TELLING = 5, 2.0
#: Most stretches that a toxic document gives as examples.
STRETCHES = 6
#: Texts are scored in pieces of this many characters, which bounds memory.
PIECE = 1 << 19


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each character of the Basic Multilingual Plane."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        letter = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = ord(letter) - 96 if "a" <= letter <= "z" else 27 * chr(code).isalpha()
    return table


def symbols(text: str) -> np.ndarray:
    """A text's symbols, with one 0 for everything between two words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    found = symbol_table()[np.minimum(codes, 0xFFFF)]
    kept = found[(found != 0) | np.concatenate(([True], found[:-1] != 0))]
    return np.concatenate(([0], kept, [0], np.full(WIDTH, BEYOND))).astype(np.uint8)


def _subsequences(found: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pair of offsets, the subsequence that starts at every position, as a number, and its weight."""
    found, n = found.astype(np.int32), found.shape[-1] - SPREAD + 1
    first = found[..., :n] * (SYMBOLS * SYMBOLS)
    for a, b, weight in OFFSETS:
        yield first + found[..., a : a + n] * SYMBOLS + found[..., b : b + n], weight


@dataclass
class Model:
    """Weights of subsequences, and the logistic curve that turns the worst stretch into a score."""

    weights: np.ndarray
    middle: float
    slope: float

    def stretches(self, found: np.ndarray) -> np.ndarray:
        """The decision value of the stretch that starts at each position."""
        each = sum(self.weights[index] * weight for index, weight in _subsequences(found))
        total = np.concatenate(([0.0], np.cumsum(each, dtype=np.float64)))
        return total[STRETCH:] - total[:-STRETCH]

    def worst(self, text: str | None) -> float:
        pieces = range(0, max(len(text or ""), 1), PIECE)
        return max(self.stretches(symbols((text or "")[at : at + PIECE + 4 * WIDTH])).max() for at in pieces)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(np.clip(self.slope * (self.middle - self.worst(text)), -500, 500))))


NOTHING_LEARNED = Model(np.zeros(SYMBOLS**3, np.float32), 1.0, 1.0)


def _features(stretches: np.ndarray) -> np.ndarray:
    """Each stretch's subsequence weights as a row over all subsequences."""
    made = np.zeros((len(stretches), SYMBOLS**3), np.float32)
    rows = np.arange(len(stretches))[:, None]
    for index, weight in _subsequences(stretches):
        np.add.at(made, (rows, index), weight)
    cube = made.reshape(-1, SYMBOLS, SYMBOLS, SYMBOLS)
    cube[:, BEYOND], cube[:, :, BEYOND], cube[:, :, :, BEYOND] = 0, 0, 0
    return made


def _kernel(stretches: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of stretches (symbols) with landmarks (features)."""
    columns = np.ascontiguousarray(landmarks.T)
    return sum(columns[index].sum(axis=1) * weight for index, weight in _subsequences(stretches))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.eye(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a, b = x[inside] * weight[inside, None], y[inside]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ b)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> list[np.ndarray]:
    """For each position of each toxic document, by how many deviations its run of letters is more frequent there."""
    powers = SYMBOLS ** np.arange(RUN)[::-1]
    runs = lambda found: np.lib.stride_tricks.sliding_window_view(found, RUN) @ powers
    seen, times = np.unique(np.concatenate([np.unique(runs(found)) for found in toxic]), return_counts=True)
    others, other_times = np.unique(np.concatenate([np.unique(runs(found)) for found in clean]), return_counts=True)
    at = np.minimum(np.searchsorted(others, seen), len(others) - 1)
    expected = np.where(others[at] == seen, other_times[at], 0) * len(toxic) / len(clean)
    telling = (times - expected) / np.sqrt(times + expected + 1)
    return [telling[np.searchsorted(seen, runs(found))] for found in toxic]


def _peaks(values: np.ndarray, least: float) -> list[int]:
    """Positions of the highest values of at least ``least``, none within a stretch of another."""
    found: list[int] = []
    values = values.copy()
    while len(found) < STRETCHES and values.max() >= least:
        found.append(int(values.argmax()))
        values[max(0, found[-1] - STRETCH) : found[-1] + STRETCH] = -np.inf
    return found


def train(toxic_texts: list[str], clean_texts: list[str], seed: int = 5) -> Model:
    """Learn from whole labelled texts; without texts of both kinds every score is below 1/2."""
    if not toxic_texts or not clean_texts:
        return NOTHING_LEARNED
    draw = np.random.default_rng(seed)
    toxic, clean = ([symbols(text) for text in texts] for texts in (toxic_texts, clean_texts))
    cut = lambda found, at: np.pad(found[at : at + WIDTH], (0, WIDTH), constant_values=BEYOND)[:WIDTH]
    telling = _telling(toxic, clean)
    least = min(TELLING, max(values.max() for values in telling))
    # Begin a little before the telling run, so that the stretch covers the word it lies in.
    worst = np.stack([cut(f, max(at - 1, 0)) for f, values in zip(toxic, telling) for at in _peaks(values, least)])
    harmless = np.stack([cut(found, draw.integers(len(found))) for found in clean for _ in range(3)])
    marks = np.concatenate([np.unique(worst, axis=0), np.unique(harmless, axis=0)[: LANDMARKS // 4]])
    landmarks = _features(marks[draw.permutation(len(marks))[:LANDMARKS]])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])

    for _ in range(ROUNDS):
        x = _kernel(np.concatenate([worst, harmless]), landmarks) @ whiten
        y = np.repeat([1.0, -1.0], [len(worst), len(harmless)])
        share = np.repeat([len(harmless) / len(worst), 1.0], [len(worst), len(harmless)])
        w = _machine(x, y, share)
        model = Model((whiten @ w[:-1] @ landmarks).astype(np.float32), 0.0, 1.0)
        marked = [model.stretches(found) for found in toxic]
        passed = [model.stretches(found) for found in clean]
        least = min(w[-1] * -1, max(value.max() for value in marked))  # the machine's own border
        worst = np.stack([cut(found, at) for found, value in zip(toxic, marked) for at in _peaks(value, least)])
        harder = np.stack([cut(found, int(value.argmax())) for found, value in zip(clean, passed)])
        harmless = np.unique(np.concatenate([harmless, harder]), axis=0)

    high, low = np.array([v.max() for v in marked]), np.array([v.max() for v in passed])
    return Model(model.weights, *_curve(high, low))


def _curve(high: np.ndarray, low: np.ndarray) -> tuple[float, float]:
    """Middle and slope: the cut with the fewest errors, centred in its gap."""
    values = np.sort(np.concatenate([high, low]))
    cuts = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values
    missed = np.searchsorted(np.sort(high), cuts) / len(high)
    alarms = 1 - np.searchsorted(np.sort(low), cuts) / len(low)
    errors = missed + 10 * alarms  # most documents are clean
    best = np.flatnonzero(errors == errors.min())
    middle = float(cuts[best].mean()) if len(best) else 0.0
    return middle, float(4 / max(np.median(high) - np.median(low), 1e-3))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str) -> tuple[list[str], list[str]]:
    """Texts labelled 1 and 0, about ``SAMPLE_DOCUMENTS`` of each at most, chosen by a hash of their ids.

    The choice is made among the labels, so that only chosen texts are moved.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("label"))
    counts = {0: 1, 1: 1} | dict(known.groupBy("label").count().collect())
    place = F.xxhash64(key, F.lit("toxicity"))
    share = F.when(F.col("label") == 1, SAMPLE_DOCUMENTS / counts[1]).otherwise(SAMPLE_DOCUMENTS / counts[0])
    sample = known.filter(chosen(place, share))
    start = F.pmod(place, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))) + 1
    rows = docs.select(key, text).filter(F.col(text).isNotNull()).join(F.broadcast(sample), key)
    found = sorted(rows.select("label", place, F.substring(text, start.cast("int"), F.lit(SAMPLE_CHARS))).collect())
    return [text_ for label_, _, text_ in found if label_ == 1], [text_ for label_, _, text_ in found if label_ == 0]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """``doc_id, score, predicted`` for every document.

    The machine learns from the documents whose ids ``labels`` marks 1 (toxic) or 0;
    other labels and NULL texts are left out, and a document labelled twice counts once
    for each label. Without labels of both kinds nothing is toxic. Empty tables give
    empty results; rows that share an id are each scored. Scores lie between 0
    and 1; ``predicted`` is 1 from 1/2 on. A NULL or empty text scores like one
    without letters.
    """
    texts = labelled_sample(docs, labels, text_col, label_col, id_col)
    model = docs.sparkSession.sparkContext.broadcast(train(*texts))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scores = np.array([model.value.score(text.as_py()) for text in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(batches, "doc_id long, score double, predicted int")
