"""Tokenize a batch of texts without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import lengths_to_offsets, concat_ranges

SPACE = ord(" ")

_WHITE_SPACE = string.whitespace.encode()
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Each tokenization rule is a byte translation table that maps every separator to a space.
CASE_SENSITIVE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
# Also lower-cases A to Z.
LOWER_CASED = CASE_SENSITIVE.lower()
# Also splits on ASCII punctuation and control characters.
ALPHANUMERIC = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)).lower()


class Words(NamedTuple):
    """The words of a batch of texts, in input order."""

    joined: bytes  # All words concatenated, each followed by one space.
    bounds: (
        np.ndarray
    )  # Byte offset of each word in ``joined``, followed by the total length.
    offsets: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and vocabulary. Entries keep their trailing space."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.joined)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``size``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split binary ``texts`` into words using ``translation_table``. Null texts are treated as empty."""
    text_values = texts.fill_null(b"").to_pylist()
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in text_values], np.int64)
    )
    raw = np.frombuffer(
        b" ".join([*text_values, b""]).translate(translation_table), np.uint8
    )
    in_word = raw != SPACE
    prev_in_word = np.roll(in_word, 1)
    joined = raw[in_word | prev_in_word]
    bounds = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return Words(
        joined.tobytes(),
        bounds,
        np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), text_starts),
    )


def find_word_offsets(text: bytes, translation_table: bytes) -> np.ndarray:
    """Return the byte offset of each word in ``text``, followed by the length of the text."""
    in_word = np.frombuffer(b" " + text.translate(translation_table), np.uint8) != SPACE
    return np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
