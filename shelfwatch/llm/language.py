"""Language identification by compression.

A compressor primed with text of the right language needs fewer bytes. For each
language, letters of labelled documents form a zstandard raw-content dictionary;
a document is compressed with every dictionary in turn, and the language of the
smallest result wins. If the runner-up is nearly as small, the document is
rejected.

Only letters count: texts are lower-cased and everything between letters becomes
one space, so that numbers, markup and capitals do not decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sampling import chosen

UNKNOWN = "und"
#: A language's dictionaries, each filled from other labelled documents.
DICTIONARIES = 4
#: Size of each dictionary in bytes.
DICTIONARY_BYTES = 48 * 1024
#: Labelled documents read per language. This bounds what the driver receives.
SAMPLE_DOCUMENTS = 400
#: Characters taken from each of them, in one piece from a hashed position.
SAMPLE_CHARS = 2_000
#: Texts are compressed in blocks this small, so that the dictionary counts for more than the text itself.
BLOCK_BYTES = 512
#: Spaces after each block: zstandard stores data raw if it saves too little, and short texts would all tie.
PADDING = b" " * 64
#: Bytes by which the winner must be smaller for a score of about 0.73.
SCORE_BYTES = 2.0

NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str | None) -> bytes:
    """A text's words in lower case with one space between; empty without letters."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode() if text else b""


def labelled_sample(docs: DataFrame, text: Column, lang: Column, key: Column) -> dict[str, list[str]]:
    """Pieces of at most ``SAMPLE_DOCUMENTS`` documents per language, chosen by a hash of ``key``."""
    place = F.xxhash64(key, F.lit("language"))
    rows = docs.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    known = rows.groupBy(lang.alias("lang")).count().collect()
    if not known:
        return {}
    share = F.create_map(*(F.lit(x) for lang_, n in known for x in (lang_, min(1.0, SAMPLE_DOCUMENTS / n))))
    sample = rows.filter(chosen(place, share[lang]))
    start = F.pmod(place, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))) + 1
    piece = F.substring(text, start.cast("int"), F.lit(SAMPLE_CHARS))
    found: dict[str, list[str]] = {lang_: [] for lang_, _ in known}
    for lang_, _, text_ in sorted(sample.select(lang, place, piece).collect()):
        found[lang_].append(text_)
    return found


def dictionaries(sample: dict[str, list[str]]) -> dict[str, list[bytes]]:
    """Each language's dictionaries; documents are dealt to them in turn."""
    return {
        lang: [b" ".join(map(letters, texts[n::DICTIONARIES]))[-DICTIONARY_BYTES:] for n in range(DICTIONARIES)]
        for lang, texts in sorted(sample.items())
    }


class Classifier:
    """Compresses texts with every language's dictionaries."""

    def __init__(self, contents: dict[str, list[bytes]]) -> None:
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            window_log=17,
            hash_log=17,
            chain_log=17,
            search_log=3,
            target_length=32,
            write_content_size=False,
        )

        def primed(content: bytes) -> zstandard.ZstdCompressor:
            primer = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primer.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=primer, compression_params=settings)

        self.languages = list(contents)
        self.compressors = [[primed(content) for content in parts] for parts in contents.values()]

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """The language, a score up to 1 (lower the closer the others come) and the margin; or ``und``, 0 and 0.

        The margin is what the second-best language needs more, as a share of the best one's size.

        The blocks of a text take a language's dictionaries in turn; a text of fewer
        blocks goes round until every dictionary was used.
        """
        data = letters(text)
        if not data or not self.languages:
            return UNKNOWN, 0.0, 0.0
        blocks = [data[at : at + BLOCK_BYTES] + PADDING for at in range(0, len(data), BLOCK_BYTES)]
        rounds = range(max(len(blocks), DICTIONARIES))
        sizes = [
            sum(len(primed[r % DICTIONARIES].compress(blocks[r % len(blocks)])) for r in rounds)
            for primed in self.compressors
        ]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        total = sum(math.exp(max(-700.0, (sizes[best] - size) / SCORE_BYTES)) for size in sizes)
        second = min((size for n, size in enumerate(sizes) if n != best), default=math.inf)
        return self.languages[best], 1 / total, second / sizes[best] - 1


def predict_language(
    docs: DataFrame,
    labelled: DataFrame,
    *,
    min_margin: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``.

    The dictionaries are learned from ``labelled``, which has the same three
    columns; NULL languages are left out. ``lang_pred`` is a learned language, or
    ``und`` if the text is NULL or has no letter or nothing was learned; such rows
    are rejected, and so are those that the second-best language compresses to less
    than ``min_margin`` more than the best one's size. Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    sample = labelled_sample(labelled, F.col(text_col), F.col(lang_col), F.col(id_col))
    contents = docs.sparkSession.sparkContext.broadcast(dictionaries(sample))
    added = ["lang_pred", "score", "rejected"]
    rows = docs.drop(*added)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(contents.value)
        for batch in found:
            texts = batch.column(batch.schema.get_field_index(text_col))
            predicted = [classifier.classify(text.as_py()) for text in texts]
            langs, scores = [p[0] for p in predicted], [p[1] for p in predicted]
            rejected = [lang == UNKNOWN or margin < min_margin for lang, _, margin in predicted]
            new = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    return rows.mapInArrow(batches, f"{_ddl(rows)}, lang_pred string, score double, rejected boolean")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
