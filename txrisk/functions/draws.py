"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand``, they are unaffected by partitioning, row order and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from txrisk.functions.values import as_column

DEFAULT_SEED = 42

_DRAW_BITS = 52


def hash_uniform(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Map the MD5 of ``seed:purpose:key`` to a uniform [0, 1) value reproducible in any engine."""
    digest = _digest(key, purpose, seed)
    leading_bits = conv(substring(digest, 1, _DRAW_BITS // 4), 16, 10).cast("long")
    return leading_bits / float(2**_DRAW_BITS)


def is_sampled(
    key: Column | str, purpose: str, rate: float, seed: int = DEFAULT_SEED
) -> Column:
    """Check ``hash_uniform < rate``, comparing the hex digest directly to avoid converting it."""
    threshold = math.ceil(rate * 2**_DRAW_BITS)
    if not 0 <= threshold < 2**_DRAW_BITS:
        return hash_uniform(key, purpose, seed) < rate
    return _digest(key, purpose, seed) < f"{threshold:0{_DRAW_BITS // 4}x}"


def draw(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) that is independent for each ``purpose``.

    Uses xxHash64, which is much cheaper than the MD5 in ``hash_uniform``.
    """
    hashed = xxhash64(lit(f"{seed}:{purpose}"), key)
    return shiftrightunsigned(hashed, 64 - _DRAW_BITS) / float(2**_DRAW_BITS)


def uniform_to_int(uniform: Column, bound: int) -> Column:
    """Map a uniform value to an integer in ``[0, bound)``."""
    return floor(uniform * bound)


def weighted_choice(uniform: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform value to a key of ``weights``, with probability proportional to its weight."""
    *cutoffs, total = accumulate(weights.values())
    index = sum(((uniform >= cutoff / total).cast("int") for cutoff in cutoffs), lit(0))
    return lit(list(weights))[index]


def _digest(key: Column | str, purpose: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:{purpose}:"), as_column(key).cast("string")))
