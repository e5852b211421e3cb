"""Set similarity join over one or two bounded blocks, using dual traversal of signature trees.

Each leaf is a set's bitmap, with a dedicated bit for each token that the two sides share. A parent
holds the OR of its children and their size range. The bits common to two nodes bound the overlap of
any sets below them, so most pairs are pruned near the root. At the leaves the bound is exact.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tallystar.llm import ragged

FAN_OUT = 4
# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_BATCH = 1 << 19


class Block(NamedTuple):
    """A batch of sets. `sizes` counts all tokens per set, `counts` only those stored in `tokens`.

    Tokens that occur in only one set may be omitted.
    """

    tokens: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


class Level(NamedTuple):
    """One tree level. Node `n` has up to `FAN_OUT` children, starting at index `n * FAN_OUT`."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


class Pairs(NamedTuple):
    """Pairs of set indices into the left and right blocks, with their shared token counts."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def find_similar_pairs(left: Block, right: Block | None, threshold: Fraction) -> Pairs:
    """Return all pairs that meet the Jaccard threshold. Self-join `left` if `right` is None."""
    levels = [_build_leaves(left, right)]
    while any(len(side.bitmaps) > 1 for side in levels[-1]):
        levels.append([side.parents() for side in levels[-1]])

    a = b = np.zeros(1, np.int32)
    for height, sides in reversed(list(enumerate(levels))):
        left_level, right_level = sides[0], sides[-1]
        is_valid = (a < len(left_level.bitmaps)) & (b < len(right_level.bitmaps))
        if right is None:
            is_valid &= a <= b if height else a < b
        pairs = _promising(left_level, right_level, a[is_valid], b[is_valid], threshold)
        if height:
            a, b = _child_pairs(pairs)
    return pairs


def _build_leaves(left: Block, right: Block | None) -> list[Level]:
    if right is None:
        return [_build_bitmaps(left, _repeated_tokens(left.tokens))]
    shared = _repeated_tokens(
        np.append(_distinct_tokens(left.tokens), _distinct_tokens(right.tokens))
    )
    return [_build_bitmaps(left, shared), _build_bitmaps(right, shared)]


def _distinct_tokens(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return tokens[ragged.run_starts(tokens)]


def _repeated_tokens(tokens: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(tokens, return_counts=True)
    return distinct[counts > 1]


def _build_bitmaps(block: Block, shared: np.ndarray) -> Level:
    width = len(shared) // 64 + 1
    bitmaps = np.zeros(len(block.sizes) * width, np.uint64)
    if len(shared):
        bits = np.minimum(np.searchsorted(shared, block.tokens), len(shared) - 1)
        offsets = (ragged.parent_indices(block.counts) * (64 * width) + bits)[
            shared[bits] == block.tokens
        ]
        np.add.at(
            bitmaps, offsets >> 6, np.uint64(1) << (offsets & 63).astype(np.uint64)
        )
    return Level(bitmaps.reshape(-1, width), block.sizes, block.sizes)


def _promising(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> Pairs:
    """Return the node pairs whose upper bound on Jaccard similarity meets the threshold."""
    overlap = np.minimum(left.largest[a], right.largest[b])
    batch_size = max(_WORDS_PER_BATCH // left.bitmaps.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        popcounts = np.bitwise_count(left.bitmaps[a[batch]] & right.bitmaps[b[batch]])
        overlap[batch] = np.minimum(
            overlap[batch], popcounts.sum(axis=1, dtype=np.int64)
        )
    sizes = np.maximum(left.smallest[a], overlap) + np.maximum(
        right.smallest[b], overlap
    )
    keep = overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
    return Pairs(a[keep], b[keep], overlap[keep])


def _child_pairs(pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2, dtype=np.int32), FAN_OUT)
    left = pairs.left[:, None] * FAN_OUT + left_child
    right = pairs.right[:, None] * FAN_OUT + right_child
    return left.ravel(), right.ravel()
