"""Tokenize texts by their distinct segments, so that a frequent word is encoded only once.

Text is split before whitespace that follows a visible character, after a lone line feed, and
between a letter and a full stop or comma. Tokenizers that use the usual byte-level pre-tokenization
patterns never merge across these boundaries, so concatenating the token ids of the segments gives
the token ids of the text.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.words import deduplicate_strings, is_space, text_bytes

TOKEN_DTYPE = np.dtype("<u4")

MAX_REMEMBERED_SEGMENTS = 600_000

_MAX_CACHED_SEGMENT_LENGTH = 32


def encode_by_segments(
    texts: pa.Array,
    encode: Callable[[list[str]], Sequence[bytes]],
    memo: dict[str, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    ``encode`` returns the ids of each segment as ``TOKEN_DTYPE`` bytes. It receives only the
    segments missing from the ``memo`` cache, and the short ones are then cached. When the cache is
    full, all entries not used by the current batch are evicted.
    """
    data, offsets = text_bytes(texts)
    boundaries = _find_segment_boundaries(data, offsets)
    distinct, codes = deduplicate_strings(data, boundaries)
    segments = distinct.to_numpy(zero_copy_only=False).tolist()

    encoded = list(map(memo.get, segments))
    miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
    if len(memo) + len(miss_indices) > MAX_REMEMBERED_SEGMENTS:
        memo.clear()
        memo.update(
            (segment, ids) for segment, ids in zip(segments, encoded) if ids is not None
        )
    for index, ids in zip(
        miss_indices, encode([segments[index] for index in miss_indices])
    ):
        encoded[index] = ids
        if len(segments[index]) <= _MAX_CACHED_SEGMENT_LENGTH:
            memo[segments[index]] = ids

    lengths = (
        np.fromiter(map(len, encoded), np.int64, len(encoded)) // TOKEN_DTYPE.itemsize
    )
    ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)
    ordered_ids = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        codes
    )
    return (
        ordered_ids.values.to_numpy(),
        ordered_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def token_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive bounds as one binary value of ``TOKEN_DTYPE`` items."""
    offsets = bounds.astype(np.int64) * TOKEN_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_visible = (data > 0x20) & (data < 0x7F)
    ends_visible = is_visible.copy()
    # These lead bytes start the two-byte UTF-8 characters from U+00C0 on. None is whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    ends_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible[:-1] & is_space(data[1:])) | (
        ends_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
