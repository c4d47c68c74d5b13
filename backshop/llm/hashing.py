"""Array routines on 64-bit hashes that the operators share inside their tasks."""

import numpy as np

# An odd constant (2^64 over the golden ratio) and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each `symbols[start:end]` that depends on its content and not on where it lies."""
    count = len(symbols)
    powers = np.full(count + 1, GOLDEN_GAMMA, np.uint64)
    np.cumprod(powers, out=powers)
    sums = np.zeros(count + 1, np.uint64)
    np.multiply(symbols, powers[:-1], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix64(
        (sums[ends] - sums[starts])
        * powers[count - starts]
        * pow(GOLDEN_GAMMA, -count, 2**64)
    )


def find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.searchsorted(ordered, values)
    return np.where(ordered.take(places, mode="clip") == values, places, -1)


def lookup_sorted(
    ordered: np.ndarray, entries: np.ndarray, values: np.ndarray, default: float = 0
) -> np.ndarray:
    """The entry that belongs to each value in a table of sorted keys, or the default."""
    places = find(ordered, values)
    return (
        np.where(places < 0, default, entries[places])
        if len(entries)
        else np.full(len(values), default)
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def bounds_of(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and size: which range each member belongs to, and the member itself."""
    ranges = np.repeat(np.arange(len(sizes)), sizes)
    return ranges, np.arange(len(ranges)) + (starts - bounds_of(sizes)[:-1])[ranges]
