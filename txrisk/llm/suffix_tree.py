"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996), for scoring texts.

Tokens are the ASCII-lowercased words followed by one end token, which also serves as the context of
a text's first word. Words and n-grams are identified by their 64-bit hashes.

All counts are exact and cover the full training text. Levels have no size limit, so each stays a
DataFrame. Bloom filters only avoid shuffling n-grams that cannot be in the tree, and do not affect
the results.
"""

import math
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    log10,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from txrisk.functions.values import zero_if_null
from txrisk.llm import shards
from txrisk.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    find_equal_runs,
    lengths_to_parent_indices,
    ranges,
)
from txrisk.llm.corpus import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    scratch_work,
)
from txrisk.llm.sieve import broadcast_sieve
from txrisk.llm.words import hash_words
from txrisk.sources.tables import materialize, overwrite_table

# A space can never be a word, so it represents the end token.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))

# The terms that each n-gram occurrence contributes to its document's sums.
_SCORE_TERMS = ("known", "base", "lift", "depth")

# To limit disk usage, levels share a scoring pass only up to this many shuffled n-grams per token.
_GRAMS_PER_TOKEN = 0.6


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree.

    A token gets its own probability in a context if it follows that context at least ``min_count``
    times, regardless of corpus size.

    ``discount`` is subtracted from each such count, and the remaining probability mass backs off to
    the parent context. A context is retained if its count times its divergence from its parent is
    at least ``min_gain`` nats per stored probability, or if it is a suffix of a retained context.
    """

    max_depth: int = 3
    min_count: int = 3
    discount: float = 0.75
    min_gain: float = 1.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. At the root, a token with count c has probability (c + 1) / ``root_mass``.

    ``levels[d]`` holds each ``gram`` of a token and the d preceding tokens, with its ``count``. If
    those d tokens are a retained context, the row has the token's conditional ``probability`` and
    its ``ratio`` to the back-off probability. If the n-gram is itself a retained context, the row
    has a ``back_off`` factor.
    """

    train_tokens: int
    root_mass: int
    levels: list[DataFrame]


def fit_suffix_tree(
    documents: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a tree level by level, with one counting pass over the documents per level.

    Null text is treated as empty and adds one end token. With no documents, every token has
    probability 1. Rows with a null id are dropped, and duplicate ids are reduced to one document
    with the maximum text. Other columns are ignored.
    """
    documents = deduplicate_by_id(select_id_and_text(documents))
    exchange = shards.Exchange.sized_for(documents)
    with scratch_work(documents.sparkSession, "suffix-tree") as path:
        unigrams = _count_grams(documents, 0, 1, exchange)
        total_tokens, vocab_size = unigrams.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        root_mass = total_tokens + vocab_size + 1
        probability = (col("count") + 1) / root_mass
        root_columns = {
            "suffix": lit(0).cast("long"),
            "probability": probability,
            "ratio": lit(1.0),
        }

        grams = [unigrams.withColumns(root_columns)]
        for depth in range(1, config.max_depth + 1):
            frequent_grams = grams[-1].where(col("count") >= config.min_count)
            # Nearly all tokens are frequent words, so a Bloom filter is not worthwhile for bigrams.
            with (
                broadcast_sieve(frequent_grams, "gram") if depth > 1 else nullcontext()
            ) as bloom_filter:
                gram_counts = _count_grams(
                    documents, depth, config.min_count, exchange, bloom_filter
                )
            if gram_counts.isEmpty():
                break
            grams.append(
                materialize(
                    _smooth_probabilities(gram_counts, grams[-1], config), "smoothed"
                )
            )
        return SuffixTree(
            total_tokens, root_mass, _prune_and_store_levels(grams, config, path)
        )


def score_documents(
    documents: DataFrame, tree: SuffixTree, broadcast_grams: int = 500_000
) -> DataFrame:
    """Score documents, conditioning each token on its longest retained context.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under the root alone), ``score`` (log10 probability under the tree) and the
    ``mean_depth`` of the contexts used. Null texts, null or duplicate ids and other columns are
    handled as in ``fit_suffix_tree``.

    The most frequent n-grams would be hot join keys, so up to ``broadcast_grams`` per level are
    broadcast. The rest are joined to the tree. The scores do not depend on this setting.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(select_id_and_text(documents))
    levels = [
        _compute_score_terms(level, depth) for depth, level in enumerate(tree.levels)
    ]
    terms = reduce(DataFrame.union, levels)
    is_hot = col("count") * broadcast_grams >= tree.train_tokens
    hot_terms = spark.sparkContext.broadcast(
        [_collect_score_terms(level.where(is_hot)) for level in levels]
    )
    rare_terms = terms.where(~is_hot)

    with scratch_work(spark, "text-scores") as path, broadcast_sieve(
        terms, "gram"
    ) as bloom_filter:
        partial_sums = [
            materialize(
                _level_sums(documents, hot_terms, rare_terms, bloom_filter, depths),
                "sums",
            )
            for depths in _plan_scoring_passes(
                tree, rare_terms, bloom_filter.value.error_rate()
            )
        ]
        base_score = col("base") - col("n_tokens") * math.log10(tree.root_mass)
        scored = _sum_by_document(
            reduce(DataFrame.union, partial_sums), "n_tokens", *_SCORE_TERMS
        ).select(
            "doc_id",
            "n_tokens",
            col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
            (col("depth") / col("n_tokens")).alias("mean_depth"),
        )
        return overwrite_table(scored, path)


class _Tokens:
    """The token hashes of a chunk of texts."""

    def __init__(self, texts: pa.Array):
        hashes, bounds = hash_words(pc.ascii_lower(texts))
        self.counts = np.diff(bounds) + 1
        self._hashes = np.insert(hashes, bounds[1:], _END_TOKEN_HASH)

    def grams(self, max_depth: int) -> Iterator[tuple]:
        """Yield per depth a mask of tokens with enough context, context hashes and n-gram hashes."""
        longest_context = ranges(np.ones_like(self.counts), self.counts)
        contexts = np.zeros_like(self._hashes)
        for depth in range(max_depth + 1):
            grams = contexts * HASH_BASE + self._hashes
            yield longest_context >= depth, contexts, grams
            contexts = np.roll(grams, 1)


def _count_grams(
    documents: DataFrame,
    depth: int,
    min_count: int,
    exchange: shards.Exchange,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Materialize ``(gram, context, count)`` for each n-gram seen at least ``min_count`` times.

    The context and suffix of such an n-gram occur at least as often, so both pass ``bloom_filter``,
    which holds the frequent n-grams of the previous level.
    """

    def count_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        *_, (is_candidate, contexts, grams) = _Tokens(chunk["text"]).grams(depth)
        if bloom_filter is not None:
            # An n-gram's suffix is the context of the next n-gram.
            may_be_frequent = bloom_filter.value.may_hold(contexts)
            is_candidate &= may_be_frequent & np.roll(may_be_frequent, -1)
        indices = np.flatnonzero(is_candidate)
        return shards.as_entries(
            *_sum_gram_counts(grams[indices], contexts[indices], np.ones_like(indices))
        )

    def combine(entries: np.ndarray) -> np.ndarray:
        return shards.as_entries(*_sum_gram_counts(*entries))

    def select_frequent(entries: np.ndarray) -> pa.Table:
        grams, contexts, counts = _sum_gram_counts(*entries.view(np.int64))
        gram_counts = pa.table({"gram": grams, "context": contexts, "count": counts})
        return gram_counts.filter(counts >= min_count)

    schema = "gram long, context long, count long"
    packets = exchange.send(documents, count_chunk, combine)
    return materialize(shards.reduce_shards(packets, select_frequent, schema), "grams")


def _sum_gram_counts(
    grams: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> tuple:
    order = np.argsort(grams)
    starts, _ = find_equal_runs(grams[order])
    return (
        grams[order[starts]],
        contexts[order[starts]],
        np.add.reduceat(counts[order], starts),
    )


def _smooth_probabilities(
    grams: DataFrame, prev_level: DataFrame, config: SuffixTreeConfig
) -> DataFrame:
    """Add each n-gram's discounted ``probability``, ``suffix`` and ``inherited`` suffix probability.

    An n-gram's context and suffix occur at least as often as it does, so both are in ``prev_level``.
    """

    @arrow_udf("long")
    def compute_suffix_hash(
        gram: pa.Array, context: pa.Array, parent: pa.Array
    ) -> pa.Array:
        shift = pc.multiply(pc.subtract(parent, context), HASH_BASE.view(np.int64))
        return pc.add(gram, shift)

    contexts = prev_level.selectExpr(
        "gram AS context", "count AS context_count", "suffix AS parent"
    )
    return (
        grams.join(contexts, "context")
        .withColumn(
            "probability", (col("count") - config.discount) / col("context_count")
        )
        .withColumn("suffix", compute_suffix_hash("gram", "context", "parent"))
        .join(
            prev_level.selectExpr("gram AS suffix", "probability AS inherited"),
            "suffix",
            "left",
        )
    )


def _evaluate_contexts(grams: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Return ``(context, parent, back_off, diverges)`` for every context in ``grams``."""
    context_stats = grams.groupBy("context", "parent", "context_count").agg(
        ((1 - F.sum("probability")) / (1 - F.sum("inherited"))).alias("back_off"),
        F.sum(col("count") * log(col("probability") / col("inherited"))).alias("gain"),
        F.sum("count").alias("count"),
        count("*").alias("stored"),
    )
    gain = col("gain") + (col("context_count") - col("count")) * log("back_off")
    diverges = gain >= config.min_gain * (col("stored") + 1)
    return context_stats.select(
        "context", "parent", "back_off", diverges.alias("diverges")
    )


def _prune_and_store_levels(
    grams: list[DataFrame], config: SuffixTreeConfig, path: str
) -> list[DataFrame]:
    """Retain the contexts with enough gain and all their suffixes, then write each level."""
    levels = []
    retained_contexts = (
        grams[0].selectExpr("context", "suffix AS parent", "1D AS back_off").limit(0)
    )
    for depth, level in reversed(list(enumerate(grams))):
        level = level.join(
            retained_contexts.selectExpr("context AS gram", "back_off"), "gram", "left"
        )
        if depth:
            required_parents = retained_contexts.selectExpr(
                "parent AS context", "true AS needed"
            ).distinct()
            candidates = _evaluate_contexts(grams[depth], config).join(
                required_parents, "context", "left"
            )
            retained_contexts = materialize(
                candidates.where("diverges OR needed"), "contexts"
            )
            factors = retained_contexts.selectExpr("context", "back_off AS factor")
            level = (
                level.join(factors, "context", "left")
                .withColumn(
                    "probability", when(isnotnull("factor"), col("probability"))
                )
                .withColumn(
                    "ratio", col("probability") / (col("factor") * col("inherited"))
                )
            )
        level = level.select("gram", "count", "probability", "ratio", "back_off")
        levels.insert(0, overwrite_table(level, f"{path}/{depth}"))
    return levels


def _compute_score_terms(level: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``_SCORE_TERMS``, so that a text's score is a sum over its n-grams.

    A retained context adds its back-off factor for the next token. A stored n-gram replaces that
    factor and the inherited probability with its own probability. A text's end token serves as the
    context of its first word.
    """
    is_unigram = lit(depth == 0).cast("double")
    log_ratio = coalesce(log10("ratio"), lit(0.0))
    log_back_off = coalesce(log10("back_off"), lit(0.0))
    return level.select(
        lit(depth).alias("level"),
        "gram",
        "count",
        is_unigram.alias("known"),
        (is_unigram * log10(col("count") + 1)).alias("base"),
        (log_ratio + log_back_off).alias("lift"),
        isnotnull("back_off").cast("double").alias("depth"),
    ).where("known > 0 OR lift != 0 OR depth > 0")


def _collect_score_terms(terms: DataFrame) -> pd.DataFrame:
    table = terms.select("gram", *_SCORE_TERMS).toArrow().to_pandas()
    return table.astype({"gram": np.uint64}).set_index("gram")


def _plan_scoring_passes(
    tree: SuffixTree, rare_terms: DataFrame, false_positive_rate: float
) -> Iterator[range]:
    """Group consecutive levels into passes, estimating shuffle volume from rare n-gram counts."""
    occurrences = dict(rare_terms.groupBy("level").sum("count").collect())
    start, pass_volume = 0, 0.0
    for depth in range(len(tree.levels)):
        level_volume = occurrences.get(depth, 0) / tree.root_mass + (
            false_positive_rate if depth else 0.0
        )
        if depth > start and pass_volume + level_volume > _GRAMS_PER_TOKEN:
            yield range(start, depth)
            start, pass_volume = depth, 0.0
        pass_volume += level_volume
    yield range(start, len(tree.levels))


def _level_sums(
    documents: DataFrame,
    hot_terms: Broadcast,
    rare_terms: DataFrame,
    bloom_filter: Broadcast,
    depths: range,
) -> DataFrame:
    """Sum the score terms per document over ``depths``. Only the root level adds ``n_tokens``."""

    def sum_hot_terms(texts: pa.Array) -> list:
        tokens = _Tokens(texts)
        unmatched_docs = []
        unmatched_grams = []
        doc_indices = lengths_to_parent_indices(tokens.counts)
        sums = np.zeros((len(_SCORE_TERMS), len(texts)))
        levels = islice(
            zip(hot_terms.value, tokens.grams(depths.stop - 1)), depths.start, None
        )
        for lookup, (has_context, _, grams) in levels:
            indices = np.flatnonzero(has_context & bloom_filter.value.may_hold(grams))
            lookup_rows = lookup.index.get_indexer(grams[indices])
            hits = np.flatnonzero(lookup_rows >= 0)
            misses = indices[lookup_rows < 0]
            hit_docs = doc_indices[indices[hits]]
            lookup_rows = lookup_rows[hits]
            for total, name in zip(sums, _SCORE_TERMS):
                total += np.bincount(
                    hit_docs, lookup[name].to_numpy()[lookup_rows], len(texts)
                )
            unmatched_docs.append(doc_indices[misses])
            unmatched_grams.append(grams[misses])
        unmatched_docs = np.concatenate(unmatched_docs)
        unmatched_grams = np.concatenate(unmatched_grams).view(np.int64)
        offsets = lengths_to_offsets(np.bincount(unmatched_docs, minlength=len(texts)))
        unmatched_grams = pa.ListArray.from_arrays(
            offsets, unmatched_grams[np.argsort(unmatched_docs, kind="stable")]
        )
        return [tokens.counts * (0 in depths), *sums, unmatched_grams]

    schema = ", ".join(["n_tokens long", *(f"{name} double" for name in _SCORE_TERMS)])
    partial_sums = map_texts(
        documents, sum_hot_terms, f"{schema}, rest array<long>", carry=["doc_id"]
    )
    # Attach the broadcast n-gram sums to each document's first row. If it has no other n-grams, use
    # the hash of its id as a non-matching join key, because null would be a hot key.
    grams = partial_sums.select(
        "*", posexplode_outer("rest").alias("place", "gram")
    ).select(
        "doc_id",
        coalesce("gram", xxhash64("doc_id")).alias("gram"),
        when(zero_if_null("place") == 0, struct("n_tokens", *_SCORE_TERMS)).alias(
            "hot"
        ),
    )
    terms = rare_terms.where(col("level").isin(*depths)).hint("shuffle_hash")
    combined_terms = (
        (zero_if_null(f"hot.{name}") + zero_if_null(name)).alias(name)
        for name in _SCORE_TERMS
    )
    joined = grams.join(terms, "gram", "left").select(
        "doc_id", "hot.n_tokens", *combined_terms
    )
    return _sum_by_document(joined, "n_tokens", *_SCORE_TERMS)


def _sum_by_document(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in columns))
