"""Word-based language identification with backoff to progressively shorter character n-grams.

A word is a lowercased run of letters and combining marks. A word in any language's vocabulary is
scored by its log frequency in each language. An out-of-vocabulary word is padded with a space on
both sides and scored by the mean over its known n-grams at the highest order that has a match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    log10,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from txrisk.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    ranges,
)
from txrisk.llm.corpus import iter_chunks, map_texts, whole_text
from txrisk.llm.words import hash_strings, split_words
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import cached

UNDETERMINED = "und"

MAX_LANGUAGES = 1_000

# Sentinel order for whole-word features. An n-gram's order is its length.
_WORD_ORDER = 0

# A feature unseen in a language gets the minimum log10 frequency for its order, minus this penalty.
_UNSEEN_PENALTY = 0.5


class FeatureFrequencies(NamedTuple):
    """Sorted ids and log10 frequencies of the features observed in each language."""

    known: list[tuple[np.ndarray, np.ndarray]]
    unseen: float

    def of(self, feature_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the log10 frequencies of the given features, one array per language."""
        unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
        for known_ids, frequencies in self.known:
            row = np.full(len(unique_ids), self.unseen, np.float32)
            if len(known_ids):
                positions = np.minimum(
                    np.searchsorted(known_ids, unique_ids), len(known_ids) - 1
                )
                row = np.where(
                    known_ids[positions] == unique_ids, frequencies[positions], row
                )
            yield row[inverse]


class LanguageModel(NamedTuple):
    """Language labels (most common first), with feature hashes and log10 frequencies per order."""

    languages: list[str]
    features: dict[int, tuple[pd.Index, FeatureFrequencies]]


def fit_language_model(
    documents: DataFrame, documents_per_language: int = 5_000, max_order: int = 4
) -> LanguageModel:
    """Fit feature frequencies on ``(doc_id, text, lang)`` rows with a non-null text and language.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing the id. The model keeps every sampled feature, stored only for the languages it occurs
    in. Duplicate rows are counted each time, and other columns are ignored. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = documents.where(col("lang").isNotNull() & col("text").isNotNull())
    labelled = labelled.select(
        "doc_id", whole_text().alias("text"), col("lang").cast("string")
    )
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(doc_counts.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageModel([], {})

    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("lang")
    ]
    sample = labelled.where(
        pmod(xxhash64("doc_id"), doc_count) < documents_per_language
    )
    with cached(_count_features(sample, max_order)) as counts:
        totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        frequency = log10(col("count") / col("total")).alias("frequency")
        features = join_lookup(counts, totals, ["lang", "order"])
        features = features.select("order", "feature", "lang", frequency).toArrow()
    return LanguageModel(
        list(doc_counts), _build_feature_tables(features, list(doc_counts))
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns with ``lang_pred`` and a ``score`` from 0 to 1.

    Predictions use only the text. The score is the predicted language's normalised likelihood, with
    the square root of the word count as temperature. Text that is null or has no letters gets
    ``und`` with score 0, as does all text if the model is empty. Ties, such as for an unseen
    script, resolve to the most common language. Duplicate rows and rows with a null id are scored
    normally.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> list:
        return _predict(texts, LanguageModel(*broadcast_model.value))

    return map_texts(documents, predict, "lang_pred string, score double", carry)


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    tokens = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(parts.flatten(), r"\pL")
    words = parts.flatten().filter(has_letter).dictionary_encode()
    parent_indices = parts.value_parent_indices().filter(has_letter).to_numpy()
    counts = np.bincount(parent_indices, minlength=len(parts))
    positions = ranges(lengths_to_offsets(counts)[tokens.codes], counts[tokens.codes])
    text_indices = np.repeat(
        lengths_to_parent_indices(np.diff(tokens.bounds)), counts[tokens.codes]
    )
    return words.dictionary, words.indices.to_numpy()[positions], text_indices


def _count_features(sample: DataFrame, max_order: int) -> DataFrame:
    """Count words and their character n-grams, returning ``(lang, order, feature, count)``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, codes, text_indices = _extract_words(chunk["text"])
            labels = chunk["lang"].dictionary_encode()
            packed_keys = (
                labels.indices.to_numpy().astype(np.int64)[text_indices] << 32 | codes
            )
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            word_column = words.take(packed_keys & 0xFFFFFFFF).cast(pa.string())
            columns = [labels.dictionary.take(packed_keys >> 32), word_column, counts]
            yield pa.record_batch(columns, names=["lang", "word", "count"])

    total = F.sum("count").alias("count")
    word_counts = sample.mapInArrow(count_words, "lang string, word string, count long")
    word_counts = word_counts.groupBy("lang", "word").agg(total)

    order = col("order")
    padded = concat(lit(" "), "word", lit(" "))
    last_start = when(order == _WORD_ORDER, 1).otherwise(length(padded) - order + 1)
    feature = when(order == _WORD_ORDER, col("word")).otherwise(
        substring(padded, "start", order)
    )
    return (
        word_counts.withColumn(
            "order", explode(sequence(lit(_WORD_ORDER), lit(max_order)))
        )
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy("lang", "order", feature.alias("feature"))
        .agg(total)
        .where(col("feature") != " ")
    )


def _build_feature_tables(features: pa.Table, languages: list[str]) -> dict:
    tables = {}
    for order in features["order"].unique().to_pylist():
        rows = features.filter(pc.field("order") == order)
        terms = rows["feature"].combine_chunks()
        if order == _WORD_ORDER:
            hashes = hash_strings(terms)
        else:
            starts = np.arange(len(terms)) * order
            hashes = _character_hashes("".join(terms.to_pylist())).of(
                starts, starts + order
            )
        unique_hashes, feature_ids = np.unique(hashes, return_inverse=True)
        frequencies = rows["frequency"].to_numpy()
        language_indices = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        offsets = lengths_to_offsets(
            np.bincount(language_indices, minlength=len(languages))
        )
        groups = np.split(np.lexsort((feature_ids, language_indices)), offsets[1:-1])
        known = [
            (feature_ids[group], frequencies[group].astype(np.float32))
            for group in groups
        ]
        tables[order] = pd.Index(unique_hashes), FeatureFrequencies(
            known, frequencies.min() - _UNSEEN_PENALTY
        )
    return tables


def _character_hashes(text: str) -> RollingHash:
    return RollingHash(
        mix64(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))
    )


def _predict(texts: pa.Array, model: LanguageModel) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    words, codes, text_indices = _extract_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    log_probs = np.array(
        [
            np.bincount(text_indices, row[codes], len(texts))
            for row in _score_words(words, model)
        ]
    )
    odds = 10 ** (
        (log_probs - log_probs.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
    )
    label_indices = np.where(
        word_counts > 0, log_probs.argmax(axis=0), len(model.languages)
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return [labels, np.where(word_counts > 0, 1 / odds.sum(axis=0), 0.0)]


def _score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a language-by-word score matrix. Words with no known features score 0 in every row."""
    scores = np.zeros((len(model.languages), len(words)), np.float32)
    unscored = np.arange(len(words))
    if _WORD_ORDER in model.features:
        index, table = model.features[_WORD_ORDER]
        feature_ids = index.get_indexer(hash_strings(words))
        for language, frequencies in enumerate(table.of(feature_ids[feature_ids >= 0])):
            scores[language, feature_ids >= 0] = frequencies
        unscored = unscored[feature_ids < 0]

    oov_words = words.take(unscored)
    hasher = _character_hashes(
        " " + "  ".join(oov_words.to_numpy(zero_copy_only=False)) + " "
    )
    lengths = pc.utf8_length(oov_words).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)[:-1]
    for order in sorted(model.features.keys() - {_WORD_ORDER}, reverse=True):
        index, table = model.features[order]
        ngram_counts = np.maximum(lengths - order + 1, 0)
        starts = ranges(offsets, ngram_counts)
        feature_ids = index.get_indexer(hasher.of(starts, starts + order))
        word_indices = lengths_to_parent_indices(ngram_counts)[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        hits = np.bincount(word_indices, minlength=len(unscored))
        for language, frequencies in enumerate(table.of(feature_ids)):
            sums = np.bincount(word_indices, frequencies, len(unscored))
            scores[language, unscored] = sums / np.maximum(hits, 1)
        unscored = unscored[hits == 0]
        offsets = offsets[hits == 0]
        lengths = lengths[hits == 0]
    return scores
