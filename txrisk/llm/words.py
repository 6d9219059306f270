"""Vectorised word splitting that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from txrisk.llm.arrays import HASH_BASE, lengths_to_offsets, mix64

# Words of up to this many bytes use vectorised hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 64


class Words(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_stops: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""
    data, offsets = text_bytes(texts)
    word_mask = ~is_space(data)
    starts, stops = _word_spans(word_mask, offsets)
    distinct, codes = deduplicate_strings(
        data[word_mask], lengths_to_offsets(stops - starts)
    )
    return Words(distinct, codes, np.searchsorted(starts, offsets), starts, stops)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, split as in ``split_words``, and per-text word offsets.

    This skips dictionary encoding, and its hashes differ from those of ``Words.hashes``.
    """
    data, offsets = text_bytes(texts)
    starts, stops = _word_spans(~is_space(data), offsets)
    lengths = (stops - starts).view(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_view[starts[indices] + offset] << 64 - 8 * np.minimum(
            lengths[indices] - offset, 8
        )

    hashes = mix64(lengths * HASH_BASE ^ read_block(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] ^ read_block(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    hashes[remaining] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]]) for i in remaining
    ]
    return hashes, np.searchsorted(starts, offsets)


def _word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def deduplicate_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 bytes at the offsets; return the distinct strings and the dictionary indices."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
