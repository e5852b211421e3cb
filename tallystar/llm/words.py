"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.llm import ragged

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text `i` has `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes, with one column per vocabulary word."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


@dataclass(frozen=True)
class Splitter:
    """Splits text into non-empty words on a set of ASCII separators.

    Attributes:
        fold_case: Whether to lowercase ASCII letters in the words.
    """

    separators: bytes = ASCII_WHITESPACE
    fold_case: bool = False

    @property
    def pattern(self) -> str:
        """A regular expression that matches one word."""
        edges = np.diff(
            np.isin(np.arange(128), list(self.separators)), prepend=0, append=0
        )
        ranges = np.flatnonzero(edges).reshape(-1, 2)
        return (
            "[^"
            + "".join(rf"\x{start:02X}-\x{end - 1:02X}" for start, end in ranges)
            + "]+"
        )

    def column(self, text: Column) -> Column:
        """Split a text column into words with native Spark functions. Null gives an empty array."""
        text = F.coalesce(lower_ascii(text) if self.fold_case else text, F.lit(""))
        return F.regexp_extract_all(text, F.lit(self.pattern), 0)

    def split(self, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split a batch of texts into words. Nulls are treated as empty."""
        data, text_offsets = ragged.from_blobs(texts, np.uint8)
        raw = data.tobytes()
        word_byte_table = bytes(byte not in self.separators for byte in range(256))
        in_word = np.frombuffer(raw.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1

        lowercase_table = bytes(range(256)).lower() if self.fold_case else None
        word_bytes = np.frombuffer(
            raw.translate(lowercase_table, self.separators), np.uint8
        )
        words = ragged.to_blobs(
            word_bytes, ragged.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return Words(
            words.dictionary.view(pa.string()),
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` consecutive hashes.

    Each iteration combines two windows into one of up to twice their width.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _GOLDEN_RATIO_64
        combined += hashes[step:]
        combined ^= combined >> np.uint64(29)
        hashes = combined
        current_width = current_width + step
    return hashes
