"""NumPy helpers for ragged arrays and 64-bit hashes."""

import numpy as np

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


class RollingHash:
    """Rabin-Karp rolling hash with constant-time lookup for any span of a sequence.

    A span's hash is a polynomial in ``HASH_BASE``, modulo 2**64, with its symbols as
    coefficients. Appending a symbol to a span therefore gives ``hash * HASH_BASE + symbol``.
    """

    def __init__(self, symbols: np.ndarray):
        self._powers = np.ones(len(symbols) + 1, np.uint64)
        np.cumprod(np.full(len(symbols), HASH_BASE), out=self._powers[1:])
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), INVERSE_BASE)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open span ``[start, stop)``."""
        return (self._sums[stops] - self._sums[starts]) * self._powers[stops]
