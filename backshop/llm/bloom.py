"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A key whose count falls in the q-th log2 bucket is inserted as the members (key, 1) to (key, q). Its count
is read by probing successive levels until a member is absent. Errors can only overestimate a count, and
the false positive rate is about 0.5% per probe. All bits of a member are in one 64-bit block, so each
probe is a single memory read.
"""

import numpy as np

from backshop.llm.hashing import GOLDEN_GAMMA, mix64

_MEMBERS_PER_CELL, _BITS_PER_MEMBER = 4, 6


def build_filter(keys: np.ndarray, counts: np.ndarray, min_count: int) -> np.ndarray:
    """Build the blocks of a filter sized for the given distinct keys, omitting keys with counts below `min_count`."""
    levels = np.frexp(counts // min_count)[1]
    blocks = np.zeros(1 + levels.sum() // _MEMBERS_PER_CELL, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_locate(keys, level, len(blocks)))
    return blocks


def read_levels(
    blocks: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count the consecutive levels at which each key is found in its filter, `blocks[offset:offset + size]`."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(sizes)
    level = 1
    while len(active) and level < 64:
        block_indices, masks = _locate(keys[active], level, sizes[active])
        active = active[blocks[offsets[active] + block_indices] & masks == masks]
        levels[active], level = level, level + 1
    return levels


def estimate_counts(levels: np.ndarray, min_count: int) -> np.ndarray:
    """Estimate the count for each level: 0 for level 0, otherwise the geometric mean of its bucket's bounds."""
    lower_bounds = min_count * 2.0 ** np.arange(63)
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def _locate(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each (key, level) member."""
    hashes = mix64(keys + np.uint64(level * GOLDEN_GAMMA % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_MEMBER, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return ((hashes >> 36).view(np.int64) * sizes) >> 28, masks
