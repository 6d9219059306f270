"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.llm import shards
from txrisk.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    find_equal_runs,
    mix64,
    lengths_to_parent_indices,
    ranges,
)
from txrisk.llm.corpus import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    scratch_work,
)
from txrisk.llm.words import Words, split_words, text_bytes
from txrisk.sources.tables import overwrite_table

WINDOW_WORDS = 13

# Sentinel that replaces the hash of a window already known to be a repeat.
_KNOWN_REPEAT = 0

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns the ``carry`` columns, the remaining ``text`` with its whitespace preserved, ``n_words``
    before removal, ``n_removed``, and the maximal ``removed`` intervals of word positions (end
    exclusive). All windows are evaluated on the original input. Each has two hashes: one selects
    its shard, and the other is compared within that shard. Shard size does not grow with the
    corpus, so the false positive rate per window stays near 1e-13 at any scale.

    Null text is treated as empty. Texts shorter than a window are kept, as are passages that repeat
    only within their first document. Rows with a null id are dropped, and duplicate ids are reduced
    to one document with the maximum text. Other columns are ignored unless listed in ``carry``.
    """
    documents = deduplicate_by_id(documents)
    with scratch_work(documents.sparkSession, "repeated-windows") as path:
        repeats = overwrite_table(
            _find_repeated_windows(select_id_and_text(documents), window_words), path
        )
    starts_col = "_" * max(map(len, documents.columns)) + "starts"
    joined = documents.join(
        repeats.withColumnRenamed("starts", starts_col), "doc_id", "left"
    )
    remove_windows = partial(_remove_windows, width=window_words)
    return map_texts(
        joined, remove_windows, _RESULT_SCHEMA, carry, extra_inputs=[col(starts_col)]
    )


def _find_repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, starts)`` with at least one start position for each repeated window."""
    exchange = shards.Exchange.sized_for(documents)
    packets_by_hash = exchange.send(
        documents,
        partial(_window_entries, width=width, exchange=exchange),
        combine=lambda entries: _route_known_repeats(
            entries, _is_repeat(entries), exchange
        ),
        addressed=True,
    )
    packets_by_doc = exchange.resend(packets_by_hash, _repeats_by_document)
    return shards.reduce_shards(
        packets_by_doc, _starts_per_document, "doc_id long, starts array<int>"
    )


def _window_entries(
    chunk: pa.RecordBatch, width: int, exchange: shards.Exchange
) -> np.ndarray:
    """Build ``(hash, doc_id, start, shard)`` entries for the windows in a chunk.

    Each hash is emitted once per chunk, for the first document that contains it. Occurrences in the
    chunk's later documents are emitted as known repeats.
    """
    words = split_words(chunk["text"])
    window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    starts = ranges(words.bounds[:-1], window_counts)
    word_hashes = words.hashes()
    hashes = RollingHash(word_hashes).of(starts, starts + width)
    shard_ids = exchange.shard_of(
        RollingHash(mix64(word_hashes)).of(starts, starts + width)
    )
    doc_indices = lengths_to_parent_indices(window_counts)

    order = np.argsort(hashes)
    run_starts, run_lengths = find_equal_runs(hashes[order])
    first_indices = np.minimum.reduceat(order, run_starts)
    is_repeat = np.empty(len(hashes), bool)
    is_repeat[order] = doc_indices[order] > np.repeat(
        doc_indices[first_indices], run_lengths
    )
    should_emit = is_repeat.copy()
    should_emit[first_indices] = True

    fields = (
        hashes,
        chunk["doc_id"].to_numpy()[doc_indices],
        starts - words.bounds[doc_indices],
        shard_ids,
    )
    entries = shards.as_entries(*(field[should_emit] for field in fields))
    return _route_known_repeats(entries, is_repeat[should_emit], exchange)


def _route_known_repeats(
    entries: np.ndarray, is_repeat: np.ndarray, exchange: shards.Exchange
) -> np.ndarray:
    """Shard known repeats by document id, so that a common passage does not become a hot key."""
    hashes, doc_ids, _, shard_ids = entries
    hashes[is_repeat] = _KNOWN_REPEAT
    shard_ids[is_repeat] = exchange.shard_of(doc_ids[is_repeat])
    return entries


def _is_repeat(entries: np.ndarray) -> np.ndarray:
    """Flag known repeats and entries whose hash also occurs in a document with a smaller id."""
    hashes, doc_ids, _, _ = entries.view(np.int64)
    order = np.argsort(hashes)
    run_starts, run_lengths = find_equal_runs(hashes[order])
    duplicate_indices = order[
        ranges(run_starts[run_lengths > 1], run_lengths[run_lengths > 1])
    ]
    run_lengths = run_lengths[run_lengths > 1]
    min_doc_ids = np.minimum.reduceat(
        doc_ids[duplicate_indices], lengths_to_offsets(run_lengths)[:-1]
    )
    is_repeat = hashes == _KNOWN_REPEAT
    is_repeat[duplicate_indices] |= doc_ids[duplicate_indices] > np.repeat(
        min_doc_ids, run_lengths
    )
    return is_repeat


def _repeats_by_document(entries: np.ndarray) -> np.ndarray:
    """Return ``(doc_id, start)`` entries for the repeated windows in a shard."""
    _, doc_ids, starts, _ = entries
    is_repeat = _is_repeat(entries)
    return shards.as_entries(doc_ids[is_repeat], starts[is_repeat])


def _starts_per_document(entries: np.ndarray) -> pa.Table:
    doc_ids, starts = entries.view(np.int64).take(np.argsort(entries[0]), axis=1)
    run_starts, run_lengths = find_equal_runs(doc_ids)
    starts_by_doc = pa.ListArray.from_arrays(
        lengths_to_offsets(run_lengths), starts.astype(np.int32)
    )
    return pa.table({"doc_id": doc_ids[run_starts], "starts": starts_by_doc})


def _remove_windows(texts: pa.Array, repeat_starts: pa.ListArray, width: int) -> list:
    words = split_words(texts)
    rolling_hash = RollingHash(words.hashes())
    data, offsets = text_bytes(texts)
    cleaned_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    removed_intervals = [[] for _ in cleaned_texts]
    for row in np.flatnonzero(pc.is_valid(repeat_starts)):
        starts = np.arange(words.bounds[row], words.bounds[row + 1] - width + 1)
        hashes = rolling_hash.of(starts, starts + width)
        is_repeat = np.isin(hashes, hashes[repeat_starts[row].values.to_numpy()])
        removed_intervals[row] = _merge_windows(np.flatnonzero(is_repeat), width)
        bounds = [
            offsets[row],
            *_byte_offsets(words, row, removed_intervals[row]),
            offsets[row + 1],
        ]
        cleaned_texts[row] = b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    removed_counts = [
        sum(end - start for start, end in intervals) for intervals in removed_intervals
    ]
    return [cleaned_texts, np.diff(words.bounds), removed_counts, removed_intervals]


def _merge_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be ascending."""
    gaps = np.flatnonzero(np.diff(starts) > width)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(zip(first_starts.tolist(), (last_starts + width).tolist()))


def _byte_offsets(
    words: Words, row: int, intervals: list[tuple[int, int]]
) -> list[int]:
    """Return the start and end byte offsets of each word interval.

    An interval includes its trailing whitespace, or its leading whitespace if it ends the text.
    """
    doc_start = words.bounds[row]
    doc_end = words.bounds[row + 1]
    offsets = []
    for start, end in intervals:
        if doc_start + end < doc_end:
            offsets += [
                words.byte_starts[doc_start + start],
                words.byte_starts[doc_start + end],
            ]
        else:
            start_byte = (
                words.byte_stops[doc_start + start - 1]
                if start
                else words.byte_starts[doc_start]
            )
            offsets += [start_byte, words.byte_stops[doc_end - 1]]
    return offsets
