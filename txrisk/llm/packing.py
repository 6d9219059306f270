"""Pack examples into training sequences subject to multiple limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each sequence is
filled greedily: among the pieces that fit, pick the one whose demand vector has the largest dot
product with the remaining capacity. Pieces are hash-partitioned into pools that are packed
independently, so a task handles one pool at a time and the result does not depend on the input
partitioning.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from txrisk.llm.corpus import iter_chunks, corpus_size, deduplicate_by_id, whole_text
from txrisk.llm.segments import TOKEN_DTYPE, token_bytes
from txrisk.llm.tokenizing import DocumentEncoder
from txrisk.llm.words import text_bytes

PIECES_PER_POOL = 2_048

# Used only to estimate the number of pools before the texts are encoded.
_BYTES_PER_TOKEN = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, tokens binary"


class SequenceLimits(NamedTuple):
    """Per-sequence limits on tokens, pieces, and tokens that contribute to the loss."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize the documents and assign every token to exactly one piece of one sequence.

    For instruction data, ``prompt`` names a column that is prepended to the text and excluded from
    the loss; ``text`` and the EOS token always contribute to the loss. An example is split only if
    it exceeds a limit on its own.

    Returns one row per piece with ``doc_id``, ``start`` within the example, ``length``,
    ``loss_tokens`` (counted from the end of the piece), ``doc_tokens``, ``tokens`` as little-endian
    unsigned 32-bit integers, ``sequence_id`` and ``offset`` within the sequence. Sequence ids are
    unique but not consecutive.

    Null texts and prompts are treated as empty, and an empty example is just the EOS token. Ties
    are broken by the smaller id. Rows with a null id are dropped, and rows are deduplicated by id,
    keeping the text that sorts last. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit of a sequence must be at least 1")
    examples = documents.select(
        col("doc_id").cast("long"),
        whole_text().alias("text"),
        (whole_text(prompt) if prompt else lit("")).alias("prompt"),
    )
    examples = deduplicate_by_id(examples)
    num_examples, total_bytes = corpus_size(
        examples.select(concat("prompt", "text").alias("text"))
    )
    expected_pieces = num_examples + total_bytes / _BYTES_PER_TOKEN / min(
        limits.tokens, limits.loss_tokens
    )
    num_pools = max(1, math.ceil(expected_pieces / pieces_per_pool))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(iter_chunks(batches, "prompt")):
            yield _encode_pieces(chunk, encoder, limits)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        demands = np.stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bins, offsets = bin_pack_by_dot_product(demands, np.array(limits))
        sequence_ids = bins * num_pools + pool["pool"].to_numpy()
        packed = pool.drop_columns("pool").append_column("sequence_id", [sequence_ids])
        return packed.append_column("offset", [offsets])

    pieces = examples.mapInArrow(encode_batches, _PIECES_SCHEMA)
    pooled = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "start"), lit(num_pools))
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def build_padded_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into ``(sequence_id, tokens, segments)``.

    Each sequence is padded to the token limit unless its length is a power of two. ``segments``
    lists the pieces in order and can be used to build attention and loss masks.
    """
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    sorted_pieces = sort_array(collect_list(struct(segment, "tokens"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    num_bytes = (
        when(bit_count("used") == 1, col("used")).otherwise(limits.tokens)
        * TOKEN_DTYPE.itemsize
    )
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(
        concatenated,
        num_bytes.cast("int"),
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    segments = col("pieces.segment").alias("segments")
    return sequences.select("sequence_id", padded.alias("tokens"), segments)


def bin_pack_by_dot_product(
    demands: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin, in units of the first resource.

    ``demands`` has one row per resource and one column per item. Every item must fit in an empty
    bin. Resources are normalized by their limits and weighted by their mean demand, so the scarcest
    resource has the highest weight.
    """
    normalized_demands = demands / limits[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / limits)[:, None]
    )
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)

    is_unassigned = demands[0] < limits[0]
    bin_count = np.count_nonzero(~is_unassigned)
    bins[~is_unassigned] = np.arange(bin_count)
    while is_unassigned.any():
        free_capacity = limits.copy()
        fits = is_unassigned.copy()
        while fits.any():
            item = np.where(fits, free_capacity @ weighted_demands, -1).argmax()
            bins[item], offsets[item] = bin_count, limits[0] - free_capacity[0]
            free_capacity -= demands[:, item]
            is_unassigned[item] = fits[item] = False
            fits &= (demands <= free_capacity[:, None]).all(axis=0)
        bin_count += 1
    return bins, offsets


def _encode_pieces(
    chunk: pa.RecordBatch, encoder: DocumentEncoder, limits: SequenceLimits
):
    prompt_ids, prompt_offsets = encoder.encode_open(chunk["prompt"])
    parts = token_bytes(prompt_ids, prompt_offsets), token_bytes(
        *encoder.encode(chunk["text"])
    )
    data, byte_offsets = text_bytes(
        pc.binary_join_element_wise(*parts, pa.scalar(b"", parts[0].type))
    )
    doc_lengths = np.diff(byte_offsets) // TOKEN_DTYPE.itemsize
    prompt_lengths = np.diff(prompt_offsets)

    within_loss_limit = doc_lengths - prompt_lengths <= limits.loss_tokens
    max_lengths = np.where(
        within_loss_limit, limits.tokens, min(limits.tokens, limits.loss_tokens)
    )
    piece_counts = -(-doc_lengths // max_lengths)
    doc_indices = lengths_to_parent_indices(piece_counts)
    starts = ranges(np.zeros_like(doc_lengths), piece_counts) * max_lengths[doc_indices]
    lengths = np.minimum(max_lengths[doc_indices], doc_lengths[doc_indices] - starts)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": np.clip(
                starts + lengths - prompt_lengths[doc_indices], 0, lengths
            ),
            "doc_tokens": doc_lengths[doc_indices],
            "tokens": token_bytes(
                data.view(TOKEN_DTYPE), lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )
