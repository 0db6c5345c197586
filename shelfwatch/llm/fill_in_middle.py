"""Fill-in-the-middle examples: documents cut into prefix, middle and suffix, the middle last.

A model trained on such texts learns to write what stands between two given parts.
A document is cut at two drawn line ends, and its parts are written in one of two
orders, each after its marker:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Whole batches are rearranged at once. Every part moves by some number of bytes; the
changes from part to part form a difference array, whose running sum is the
displacement of each byte, and one scatter writes all outputs. A text is restored from
its output and form alone: the markers tell the displacements, and one gather undoes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Letters of the markers ``<P>``, ``<S>`` and ``<M>``.
LETTERS = np.frombuffer(b"PSM", np.uint8)
MARKER_BYTES = 3
#: Bytes of text rearranged at once; a longer text goes alone.
CHUNK_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column and where each text starts, with the end as last entry; NULL is empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.zeros(1, np.int64)
    if len(filled):
        bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_bytes`."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``CHUNK_BYTES`` together."""
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        yield at, min(end, n)
        at = end


def marker_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers start, and the number of the text that each lies in."""
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], LETTERS))
    text = np.searchsorted(bounds, found, "right") - 1
    inside = found + MARKER_BYTES <= bounds[text + 1]
    return found[inside], text[inside]


def moved_places(starts: np.ndarray, moves: np.ndarray, total: int) -> np.ndarray:
    """For each of ``total`` bytes its place plus the move of the part it lies in.

    ``starts`` are the parts' first bytes in ascending order, one row per text. Of
    parts with equal starts all but the last are empty.
    """
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(moves.ravel(), prepend=0))
    return np.cumsum(change[:-1]) + np.arange(total)


def rearrange(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, fim_percent: int, spm_percent: int) -> dict[str, np.ndarray]:
    """The outputs of a chunk of texts, with their forms, line counts and parts' lengths.

    ``draws`` has four numbers per text: two choose the cuts, one whether it is cut, one the form.
    """
    start, end = bounds[:-1], bounds[1:]
    line_ends = np.append(np.flatnonzero(data == ord("\n")) + 1, 0)  # the last entry stands for "none"
    first, last = (np.searchsorted(line_ends[:-1], at, "right") for at in (start, end))
    complete = last - first
    unfinished = (end > start) & (line_ends[last - 1] != end)
    units = complete + unfinished
    drawn = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)
    place = lambda unit: np.where(unit == 0, start, np.where(unit > complete, end, line_ends[first + unit - 1]))
    one, two = place(drawn[:, 0]), place(drawn[:, 1])

    plain = (end == start) | (draws[:, 2] % 100 >= fim_percent)
    plain[marker_places(data, bounds)[1]] = True
    suffix_first = ~plain & (draws[:, 3] % 100 < spm_percent)
    prefix, middle, suffix = one - start, two - one, end - two

    out_bounds = np.concatenate(([0], np.cumsum(end - start + np.where(plain, 0, 3 * MARKER_BYTES))))
    begin = out_bounds[:-1]
    # Where the first and second part after a marker begin; the middle is always last.
    leading = begin + MARKER_BYTES
    following = leading + np.where(suffix_first, suffix, prefix) + MARKER_BYTES
    middle_at = out_bounds[1:] - middle
    prefix_at, suffix_at = np.where(suffix_first, following, leading), np.where(suffix_first, leading, following)
    moves = np.stack([prefix_at - start, middle_at - one, suffix_at - two], axis=1)
    moves[plain] = (begin - start)[plain, None]

    output = np.empty(out_bounds[-1], np.uint8)
    output[moved_places(np.stack([start, one, two], axis=1), moves, len(data))] = data
    for letter, at in zip(LETTERS, (prefix_at, suffix_at, middle_at)):
        marker = np.frombuffer(bytes((ord("<"), letter, ord(">"))), np.uint8)
        output[(at[~plain] - MARKER_BYTES)[:, None] + np.arange(MARKER_BYTES)] = marker

    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return {
        "units": units,
        "form": np.where(plain, PLAIN, np.where(suffix_first, SPM, PSM)),
        "plain": plain,
        "prefix": characters[one] - characters[start],
        "middle": characters[two] - characters[one],
        "output": output,
        "bounds": out_bounds,
    }


def restore(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts behind outputs, as bytes and bounds."""
    cut = forms != PLAIN
    places, text = marker_places(data, bounds)
    places = places[cut[text]]
    if len(places) != 3 * cut.sum():
        raise ValueError("a text that is not plain has other than three markers")
    start, end = bounds[:-1], bounds[1:]
    new_bounds = np.concatenate(([0], np.cumsum(end - start - np.where(cut, 3 * MARKER_BYTES, 0))))
    one, two, three = places.reshape(-1, 3).T
    leading, following = (one + MARKER_BYTES, two - one - MARKER_BYTES), (two + MARKER_BYTES, three - two - MARKER_BYTES)
    suffix_first = forms[cut] == SPM
    prefix_from, prefix = (np.where(suffix_first, f, l) for l, f in zip(leading, following))
    suffix_from = np.where(suffix_first, leading[0], following[0])
    middle_from, middle = three + MARKER_BYTES, end[cut] - three - MARKER_BYTES

    starts, sources = np.stack([new_bounds[:-1]] * 3, axis=1), np.stack([start] * 3, axis=1)
    starts[cut, 1] += prefix
    starts[cut, 2] += prefix + middle
    sources[cut] = np.stack([prefix_from, middle_from, suffix_from], axis=1)
    return data[moved_places(starts, sources - starts, new_bounds[-1])], new_bounds


def fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 7,
    fim_percent: int = 100,
    spm_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``n`` counts the text's lines, the units between which it is cut. The draws depend
    on ``seed`` and the id alone, so reruns agree and rows that share an id share their
    draws; a NULL id draws like an empty one. ``fim_percent`` of the documents are cut,
    ``spm_percent`` of those in the form ``spm``. Empty and NULL texts, and texts that
    contain a marker, stay ``plain``: the output is the text, and the lengths are NULL.
    Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *draws)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            data, bounds = text_bytes(batch.column(1))
            drawn = np.stack([column.to_numpy() for column in batch.columns[2:]], axis=1)
            for a, b in chunks(bounds):
                own = bounds[a : b + 1]
                made = rearrange(data[own[0] : own[-1]], own - own[0], drawn[a:b], fim_percent, spm_percent)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(made["units"], pa.int64()),
                        pa.array(made["form"], pa.string()),
                        pa.array(made["prefix"], pa.int64(), mask=made["plain"]),
                        pa.array(made["middle"], pa.int64(), mask=made["plain"]),
                        text_array(made["output"], made["bounds"]),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rows.mapInArrow(batches, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Rows of :func:`fill_in_middle` with the column ``output`` replaced by the text behind it, ``text``."""
    rows = examples.select(*(c for c in examples.columns if c not in ("form", "output", "text")), "form", "output")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            data, bounds = text_bytes(batch.column(batch.num_columns - 1))
            forms = np.array(batch.column(batch.num_columns - 2).to_pylist(), "U5")
            for a, b in chunks(bounds):
                own = bounds[a : b + 1]
                texts = text_array(*restore(data[own[0] : own[-1]], own - own[0], forms[a:b]))
                columns = [column[a:b] for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, texts], [*batch.schema.names[:-1], "text"])

    return rows.mapInArrow(batches, f"{schema}, text string")
