"""BagMinHash signatures (Ertl, 2018) for multisets of word shingles.

Weights are counts, discretised into the levels (0, 1], (1, 2], ... Each shingle has one rate-1
Poisson process per level, and each point is assigned to a random signature slot. A slot stores the
earliest point across the levels covered by the bag's weights. The probability that two bags match
in a slot therefore equals their weighted Jaccard similarity.

To avoid iterating over every level, a range of levels is modelled as one process with their
combined rate. It is bisected only while it overlaps the weight and its next point is before the
time limit. The root ranges are (0, 1], (1, 2], (2, 4], ..., so the common case of weight 1 needs no
split.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.arrays import (
    HASH_BASE,
    RollingHash,
    lengths_to_offsets,
    find_equal_runs,
    mix64,
    lengths_to_parent_indices,
    ranges,
)
from txrisk.llm.words import split_words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_POINTS_PER_STEP = 1 << 15
_BAGS_PER_PASS = 128


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted by text and shingle."""

    shingles: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


class _Processes(NamedTuple):
    """Poisson processes over the levels ``(low, low + width]``, with their next arrival times."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return self._make(field[indices] for field in self)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash and count lowercased ``width``-word shingles. A shorter text yields a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    sizes = np.maximum(np.diff(words.bounds) - width + 1, 1)
    text_indices = lengths_to_parent_indices(sizes)
    starts = ranges(words.bounds[:-1], sizes)
    stops = np.minimum(starts + width, words.bounds[1:][text_indices])
    shingles = RollingHash(words.hashes()).of(starts, stops)
    for bag in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
        bag.sort()
    run_starts, weights = find_equal_runs(text_indices, shingles)
    offsets = np.searchsorted(run_starts, lengths_to_offsets(sizes))
    return ShingleBags(
        shingles[run_starts], weights, text_indices[run_starts], offsets, sizes
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute one signature of ``num_slots`` 32-bit values per bag, independent of other bags.

    Points are sampled up to a time limit by which most bags have filled every slot. Bags with
    empty slots are retried with a higher limit, so the limit does not affect the result.
    """
    signatures = np.empty((len(bags.sizes), num_slots), np.uint64)
    pending = np.arange(len(bags.sizes))
    points_per_bag = num_slots * (np.log(num_slots) + 2.5)
    while len(pending):
        for start in range(0, len(pending), _BAGS_PER_PASS):
            bag_indices = pending[start : start + _BAGS_PER_PASS]
            time_limits = points_per_bag / bags.sizes[bag_indices]
            levels = _split_into_levels(
                _init_root_processes(bags, bag_indices), time_limits
            )
            signatures[bag_indices] = _earliest_points(levels, time_limits, num_slots)
        pending = pending[(signatures[pending] == _EMPTY_SLOT).any(axis=1)]
        points_per_bag *= 1.5
    return signatures.astype(np.uint32)


def _init_root_processes(bags: ShingleBags, bag_indices: np.ndarray) -> _Processes:
    lengths = np.diff(bags.bounds)[bag_indices]
    elements = ranges(bags.bounds[bag_indices], lengths)
    range_counts = np.frexp(bags.weights[elements] - 1)[1] + 1
    low = (1 << ranges(np.zeros_like(elements), range_counts)) >> 1
    width = np.maximum(low, 1)
    bag = np.repeat(lengths_to_parent_indices(lengths), range_counts)
    elements = np.repeat(elements, range_counts)
    seed = mix64(bags.shingles[elements] + (low.view(np.uint64) + 1) * HASH_BASE)
    return _Processes(
        bag,
        bags.weights[elements],
        low,
        width,
        _exponential_wait_times(seed) / width,
        seed,
    )


def _split_into_levels(processes: _Processes, time_limits: np.ndarray) -> _Processes:
    """Return the single-level processes within the weight that have a point before the time limit.

    On each split, a randomly chosen child inherits the parent's pending point. Its sibling samples
    a new waiting time starting from that point.
    """
    levels = []
    while len(processes.bag):
        is_active = (processes.time < time_limits[processes.bag]) & (
            processes.low < processes.weight
        )
        levels.append(processes.where(is_active & (processes.width == 1)))
        parent = processes.where(is_active & (processes.width > 1))
        half = parent.width // 2
        random_bits, child_seed, sibling_seed = (
            mix64(parent.seed + salt) for salt in (1, 2, 3)
        )
        offset = half * (random_bits & 1).view(np.int64)
        child = parent._replace(low=parent.low + offset, width=half, seed=child_seed)
        sibling_time = parent.time + _exponential_wait_times(sibling_seed) / half
        sibling = child._replace(
            low=parent.low + half - offset, time=sibling_time, seed=sibling_seed
        )
        processes = _Processes(*map(np.concatenate, zip(child, sibling)))
    return _Processes(*map(np.concatenate, zip(*levels)))


def _earliest_points(
    levels: _Processes, time_limits: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return the earliest point per bag and slot, packed as time (high 32 bits) and id (low 32)."""
    earliest = np.full(len(time_limits) * num_slots, _EMPTY_SLOT)
    bag = levels.bag
    time = levels.time
    seed = levels.seed
    while len(bag):
        steps = np.arange(
            1, min(_POINTS_PER_STEP // len(bag), num_slots) + 2, dtype=np.uint64
        )
        seeds = seed + steps[:, None] * HASH_BASE
        random_bits = mix64(seeds)
        times = np.cumsum(
            np.vstack([time, _exponential_wait_times(random_bits)]), axis=0
        )
        point_ids = random_bits & 0xFFFFFFFF
        points = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | point_ids
        )
        within_limit = times < time_limits[bag]
        points[~within_limit[:-1]] = _EMPTY_SLOT
        slot_indices = bag * num_slots + (point_ids * num_slots >> 32).view(np.int64)
        np.minimum.at(earliest, slot_indices.ravel(), points.ravel())
        active = np.flatnonzero(within_limit[-1])
        bag = bag[active]
        time = times[-1][active]
        seed = seeds[-1][active]
    return earliest.reshape(-1, num_slots)


def _exponential_wait_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of random integers to exponential waiting times with mean 1."""
    return -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
