"""Token ids of texts, each distinct word tokenized once per worker."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes that a worker keeps of words and their ids before it starts anew, with what Python adds to each entry.
REMEMBERED_BYTES, ENTRY_BYTES = 128 << 20, 200
#: Longer words are hardly ever repeated, and are tokenized each time.
LONGEST_REMEMBERED = 64
#: Marks that tokenizers split from the letters before them.
MARKS = b".,!?*$%&#"
#: Byte-level tokenizers write a byte without a visible Latin-1 character as one from 256 on, in order.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = [chr(256 + HIDDEN_BYTES.index(byte) if byte in HIDDEN_BYTES else byte) for byte in range(256)]
#: Words of Latin letters, and the marks after them. Left out is İ, which in lower case has an accent of its own.
LETTERS_AND_MARKS = rf"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[{MARKS.decode()}]*)$"


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit numbers.

    Words can be taken one by one for byte-level BPE with word ends in lower case, which never
    joins characters across white space. Other tokenizers get whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = _keeps_words_apart(self.tokenizer)
        self.size = 0

    def of_text(self, text: str) -> bytes:
        if not self.by_word:
            return self.encoded(text)
        return b"".join(map(self.__getitem__, text.encode().split()))

    def of_texts(self, texts: pa.StringArray, end: bytes) -> pa.BinaryArray:
        """The ids of every text with ``end`` after them. Words that several texts share are looked up once."""
        if not self.by_word:
            return pa.array([self.encoded(text) + end for text in texts.to_pylist()], pa.binary())
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        # Most words differ from others only by a capital or a mark.
        parts = pc.extract_regex(found.dictionary, LETTERS_AND_MARKS)
        letters = pc.coalesce(pc.ascii_lower(pc.struct_field(parts, "letters")), found.dictionary)
        marks = pc.fill_null(pc.struct_field(parts, "marks"), "")
        ids = pc.binary_join_element_wise(self.of_words(letters), self.of_words(marks), b"")
        by_text = pa.ListArray.from_arrays(words.offsets, ids.take(found.indices))
        return pc.binary_join_element_wise(pc.binary_join(by_text, b""), end, b"")

    def of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        found = words.dictionary_encode()
        distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array([self[word] for word in distinct], pa.binary()).take(found.indices)

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        found = self.of_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            self.size += len(word) + len(found) + ENTRY_BYTES
            if self.size > REMEMBERED_BYTES:
                self.clear()
                self.size = 0
            self[word] = found
        return found

    def of_word(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        if core.isascii():
            letters = as_bytes = core.decode().lower()
        elif is_normalized("NFC", letters := core.decode()):
            letters = letters.replace("Σ", "σ").lower()  # the tokenizer has no other sigma for the end of a word
            as_bytes = "".join([BYTE_LETTERS[byte] for byte in letters.encode()])
        else:
            return self.encoded(word.decode())
        if not letters.isalpha():  # an accent of its own belongs to the marks after it
            return self.encoded(word.decode())
        if core != word:
            return self[core] + self[word[len(core) :]]
        return array("I", [token.id for token in self.model.tokenize(as_bytes)]).tobytes()


def _keeps_words_apart(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer lower-cases, splits at white space and marks, and ends words with a suffix."""
    settings = json.loads(tokenizer.to_str())
    steps = lambda part, name: [step["type"] for step in (settings[part] or {}).get(name, [])]
    return (
        steps("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"]
        and steps("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        and bool(settings["model"].get("end_of_word_suffix"))
    )


@lru_cache(maxsize=1)
def word_ids_at(path: str) -> WordIds:
    """One per worker process, kept from task to task."""
    return WordIds(path)
