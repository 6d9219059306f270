"""Document fingerprints based on Lempel-Ziv phrase sets (Raff and Nicholas, 2017).

Texts that compress well together share many phrases, so the Jaccard similarity of their phrase
sets behaves like a compression distance. It can be estimated from a bottom-k sketch (the k
smallest hashes) of each set.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from txrisk.llm.arrays import (
    HASH_BASE,
    INVERSE_BASE,
    lengths_to_offsets,
    find_equal_runs,
    mix64,
)
from txrisk.llm.corpus import map_texts, whole_text

SIGNATURE_SIZE = 128


def fingerprint_documents(
    documents: DataFrame,
    compare_with: Sequence[str] = (),
    size: int = SIGNATURE_SIZE,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns and ``fingerprint``, its smallest 32-bit phrase hashes.

    For each text column in ``compare_with``, also add ``<name>_fingerprint`` and its similarity to
    the main text as ``near_<name>``. Prefixes shared within a chunk, as is common for copies and
    revisions, are parsed only once.

    Null text is treated as empty and produces an empty fingerprint. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored unless listed in ``carry``.
    """
    output_names = ["fingerprint", *(f"{name}_fingerprint" for name in compare_with)]

    def compute_fingerprints(*columns: pa.Array) -> list[pa.Array]:
        texts = pa.chunked_array(columns).unique().sort()
        sketches = [
            _bottom_k_hashes(hashes, size)
            for hashes in phrase_hashes(texts.to_pylist())
        ]
        sketch_array = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sketches))), np.concatenate(sketches)
        )
        text_indices = pc.index_in(pa.chunked_array(columns), texts).to_numpy()
        return [
            sketch_array.take(indices)
            for indices in np.split(text_indices, len(columns))
        ]

    schema = ", ".join(f"`{name}` array<int>" for name in output_names)
    fingerprints = map_texts(
        documents, compute_fingerprints, schema, carry, [*map(whole_text, compare_with)]
    )
    base_col, *other_cols = map(col, output_names)
    return fingerprints.withColumns(
        {
            f"near_{name}": fingerprint_similarity(base_col, other, size)
            for name, other in zip(compare_with, other_cols)
        }
    )


def fingerprint_similarity(
    first: Column, second: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, from two fingerprints.

    The smallest hashes of the union are a uniform sample of it, and the estimate is the fraction
    present in both fingerprints. Returns 1 if both are empty and null if either is null.
    """
    sample = F.slice(sort_array(array_union(first, second)), 1, size)
    shared_count = F.size(array_intersect(array_intersect(first, second), sample))
    sample_size = least(F.size(array_union(first, second)), lit(size))
    return when(first == second, 1.0).otherwise(try_divide(shared_count, sample_size))


def phrase_hashes(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield an array of 32-bit phrase hashes for each text, in phrase order.

    Uses LZ78 parsing: each phrase is the shortest prefix of the remaining text that is not yet in
    the dictionary. Phrases within the prefix shared with the previous text are reused.
    """
    max_length = max(map(len, texts), default=0)
    powers, inverses = (
        np.cumprod(np.full(max_length, base)) for base in (HASH_BASE, INVERSE_BASE)
    )
    dictionary = {}
    offsets = lengths_to_offsets([])
    prev_symbols = np.empty(0, np.uint32)
    for text in texts:
        symbols = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        num_reused = (
            offsets.searchsorted(_common_prefix_length(prev_symbols, symbols), "right")
            - 1
        )
        dictionary = _extend_dictionary(
            dict.fromkeys(islice(dictionary, num_reused)), text[offsets[num_reused] :]
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, dictionary), np.int64, len(dictionary))
        )
        starts, end = offsets[:-1], offsets[-1]
        polynomials = (
            np.add.reduceat(symbols[:end] * powers[:end], starts) * inverses[starts]
        )
        yield mix64(polynomials).astype(np.int32)
        prev_symbols = symbols


def _extend_dictionary(dictionary: dict[str, None], text: str) -> dict[str, None]:
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return dictionary


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    mismatches = first[: len(second)] != second[: len(first)]
    return mismatches.argmax() if mismatches.any() else len(mismatches)


def _bottom_k_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = np.sort(hashes)
    run_starts, _ = find_equal_runs(hashes)
    return hashes[run_starts[:size]]
