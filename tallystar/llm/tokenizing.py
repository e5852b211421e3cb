"""Encode batches of texts as token ids using a Hugging Face `tokenizers` tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm import ragged
from tallystar.llm.words import Splitter, Words

# Per-worker limit on the word cache. The cache is reset once the limit is exceeded.
MAX_CACHED_WORDS = 1_000_000

# Normalizer and pre-tokenizer config of tokenizers that lowercase, drop whitespace and then encode
# each run of letters, each digit and each run of other characters independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDS_PER_CALL = 200
# The smallest UTF-8 lead byte of any combining mark.
_FIRST_ACCENT_BYTE = 0xCC


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without truncating or adding special tokens.

    If the config guarantees that words are tokenized independently, each worker encodes a word
    once and caches its ids, which is many times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.is_wordwise = _is_wordwise(config)
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self.is_wordwise:
            return self._encode_whole(texts.to_pylist())
        # Added tokens are matched before lowercasing, so texts containing one are encoded as is.
        added_pattern = "|".join(map(re.escape, self._added))
        has_added = pc.match_substring_regex(texts, added_pattern, ignore_case=True)
        ids, offsets = self._encode_by_word(pc.if_else(has_added, "", texts))
        if has_added.true_count:
            fallback = ragged.to_blobs(
                *self._encode_whole(texts.filter(has_added).to_pylist())
            )
            merged = pc.replace_with_mask(
                ragged.to_blobs(ids, offsets), has_added, fallback
            )
            return ragged.from_blobs(merged, np.uint32)
        return ids, offsets

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time to limit memory: an `Encoding` is much larger than its ids.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        arrays = [np.array(encode([text])[0].ids, np.uint32) for text in texts]
        lengths = np.array([len(ids) for ids in arrays], np.int64)
        return np.concatenate(
            [np.empty(0, np.uint32), *arrays]
        ), ragged.lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Splitter().split(texts)
        segments = Splitter().split(_normalize_words(words.vocabulary))
        starts, lengths = self._look_up(segments)
        ids, offsets = _concatenate(self._cache.ids, starts, lengths, segments)
        return _concatenate(ids, offsets, np.diff(offsets), words)

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each vocabulary word's cache offset and token count, encoding cache misses."""
        if self._cache.is_full:
            self._cache = _WordCache()
        hashes = words.hashes()
        order = np.argsort(hashes[0])
        hashes = hashes[:, order]
        spans = self._cache.find(hashes)
        misses = np.flatnonzero(spans[0] < 0)
        encoded = self._encode_words(words.vocabulary.take(order[misses]))
        spans[:, misses] = self._cache.add(hashes[:, misses], *encoded)
        starts, lengths = np.empty_like(spans)
        starts[order], lengths[order] = spans
        return starts, lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, using an added token as a separator to split the ids by word."""
        sep_token, sep_id = next(iter(self._added.items()))
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words), sep_token
        ).to_pylist()
        ids, _ = self._encode_whole([batch + sep_token for batch in batches])
        sep_indices = np.flatnonzero(ids == sep_id)
        return np.delete(ids, sep_indices), np.append(
            0, sep_indices - np.arange(len(sep_indices))
        )


class _WordCache:
    """Token ids keyed by 128-bit word hash. Sorted arrays use a quarter of the memory of a dict.

    Hashes are passed as two rows, sorted by the first. A span is an offset into `ids` and a length.
    """

    def __init__(self):
        self.ids = np.empty(0, np.uint32)
        # A trailing sentinel keeps every binary search result in bounds.
        self._hashes = [np.array([np.iinfo(np.uint64).max], np.uint64)] * 2
        self._places = [np.array([-1], np.int32)] * 2

    @property
    def is_full(self) -> bool:
        return (
            len(self._hashes[0]) > MAX_CACHED_WORDS
            or len(self.ids) > 8 * MAX_CACHED_WORDS
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the spans as two rows (offsets and lengths), with -1 for cache misses."""
        idx = np.searchsorted(self._hashes[0], hashes[0])
        is_hit = (self._hashes[0][idx] == hashes[0]) & (
            self._hashes[1][idx] == hashes[1]
        )
        return np.where(is_hit, [row[idx] for row in self._places], -1)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Insert new words into the cache and return their spans."""
        spans = np.stack([len(self.ids) + offsets[:-1], np.diff(offsets)])
        idx = np.searchsorted(self._hashes[0], hashes[0])
        for row in range(2):
            self._hashes[row] = np.insert(self._hashes[row], idx, hashes[row])
            self._places[row] = np.insert(self._places[row], idx, spans[row])
        self.ids = np.append(self.ids, ids)
        return spans


def _is_wordwise(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    first_step, *other_steps = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
        None
    ]
    added_tokens = config["added_tokens"]
    return (
        (normalizers, first_step) == (_WORDWISE_NORMALIZERS, _WORDWISE_SPLIT)
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not config["model"].get("dropout")
        and not config["model"].get("unk_token")
        and bool(added_tokens)
        and all(re.fullmatch(r"<\|\w+\|>", token["content"]) for token in added_tokens)
        and not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
    )


def _normalize_words(words: pa.Array) -> pa.BinaryArray:
    """Normalize "Word," to "word ,", which tokenizes identically but needs no extra cache entry."""
    data, offsets = ragged.from_blobs(words, np.uint8)
    # Keep uppercase if a combining mark may follow, since the two cases can compose differently.
    should_fold = (
        (data >= ord("A"))
        & (data <= ord("Z"))
        & (np.roll(data, -1) < _FIRST_ACCENT_BYTE)
    )
    data = np.where(should_fold, data | 0x20, data)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    splits = (
        np.flatnonzero(is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord("@")))
        + 1
    )
    spaced = np.insert(data, splits, ord(" "))
    return ragged.to_blobs(spaced, offsets + np.searchsorted(splits, offsets))


def _concatenate(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the token ids and offsets of texts from each vocabulary word's span in `ids`."""
    lengths = lengths[words.codes]
    offsets = ragged.lengths_to_offsets(lengths)[words.offsets]
    return ids[ragged.concat_ranges(starts[words.codes], lengths)], offsets
