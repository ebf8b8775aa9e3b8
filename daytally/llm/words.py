"""Splitting texts into words: as a column expression, and for a batch of texts inside a task."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffers,
    hash_spans,
    mix64,
    lengths_to_offsets,
    ragged_indices,
)

# The two sets of separators in use. Characters beyond ASCII always belong to a word.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# A split holds an empty piece for every extra separator, so it is kept to texts of so many bytes.
_SPLIT_UP_TO = 65_536


def ascii_lower(text: Column, blanked: str = "") -> Column:
    """Lower-case A to Z only, so that no result depends on a version of Unicode.

    The same pass turns each of the ``blanked`` characters into a space.
    """
    spaces = " " * len(blanked)
    return translate(
        text, string.ascii_uppercase + blanked, string.ascii_lowercase + spaces
    )


def split_alphanumeric_words(text: Column) -> Column:
    """The lower-cased words between ``NOT_ALPHANUMERIC`` characters; none for null.

    All separators become spaces first, since a split at one character needs no regular expression.
    """
    spaced = ascii_lower(coalesce(text, lit("")), blanked=NOT_ALPHANUMERIC.decode())
    split = array_remove(F.split(spaced, " "), "")
    matched = regexp_extract_all(spaced, lit("[^ ]+"), 0)
    return when(octet_length(text) > _SPLIT_UP_TO, matched).otherwise(split)


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts: their bytes end to end, their offsets, and the count per text."""

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    def as_arrow(self) -> pa.Array:
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.offsets[:-1], np.diff(self.offsets))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and 64-bit hash of every ``width`` consecutive words of a text.

        A text with fewer words, but some, is one window. Words are numbered across the texts.
        """
        text, place = ragged_indices(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        first = lengths_to_offsets(self.counts)[text] + place
        available = self.counts[text]
        word_hashes = self.hashes()
        hashes = word_hashes[first]
        for step in range(1, width):
            following = word_hashes.take(first + step, mode="clip")
            hashes = hashes * GOLDEN_GAMMA + following * (step < available)
        return text, first, mix64(hashes)


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> WordBatch:
    """Split at runs of the ASCII ``separators``, and lower-case A to Z unless told not to."""
    data, offsets = to_byte_buffers(texts)
    raw = data.tobytes()
    inside = np.frombuffer(
        raw.translate(bytes(c not in separators for c in range(256))), bool
    )
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[offsets < len(raw)]
    begins[text_starts] = inside[text_starts]
    letters = raw.translate(None, separators)
    return WordBatch(
        np.frombuffer(letters.lower() if lower else letters, np.uint8),
        np.append(np.flatnonzero(begins[inside]), len(letters)),
        np.diff(np.searchsorted(np.flatnonzero(begins), offsets)),
    )
