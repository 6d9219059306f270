"""Sort keys for vectors, based on shifted Hilbert curves over random projections."""

from typing import NamedTuple

import numpy as np

_KEY_BITS = 63


class HilbertCurves(NamedTuple):
    """A set of Hilbert curves, each with its own projection axes and grid shift."""

    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each point (row) on each curve (column)."""
        curve_count, dimensions = self.shifts.shape
        bits = min(_KEY_BITS // dimensions, 16)
        projected = ((points - self.centre) @ self.axes).reshape(
            -1, curve_count, dimensions
        )
        # Map roughly Gaussian coordinates to a near-uniform distribution over half of the grid.
        scaled = (1 + np.tanh(0.85 * projected)) / 4 + self.shifts
        cells = np.minimum(scaled * 2**bits, 2**bits - 1).astype(np.uint16)
        return hilbert_keys(cells.reshape(-1, dimensions), bits).reshape(
            -1, curve_count
        )


def fit_curves(
    sample: np.ndarray, curve_count: int, dimensions: int, seed: int
) -> HilbertCurves:
    """Generate random orthogonal axes and a grid shift for each curve.

    The axes are scaled so that the projected sample has unit variance.
    """
    rng = np.random.default_rng(seed)
    dimensions = min(dimensions, sample.shape[1])
    bases, _ = np.linalg.qr(
        rng.standard_normal((curve_count, sample.shape[1], dimensions))
    )
    axes = np.concatenate(bases, axis=1)
    std_devs = np.maximum((sample @ axes).std(axis=0), 1e-9)
    shifts = rng.uniform(0, 0.5, (curve_count, dimensions))
    return HilbertCurves(sample.mean(axis=0), axes / std_devs, shifts)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_bits | low_mask * is_bit_set
            axis ^= swap_bits

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
