import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_long_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk import definitions
from txrisk.llm import shards, sieve
from txrisk.llm.queries import text_likelihoods
from txrisk.llm.shards import Exchange
from txrisk.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents

END_TOKEN = b" "


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, backed by dictionaries."""

    def __init__(self, texts, config):
        self.shape = config
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        divergent = [
            context
            for context in list(self.following)
            if context and self.diverges(context)
        ]
        self.retained = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def events(self, text):
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        for pos in range(1, len(tokens)):
            yield tuple(tokens[max(pos - self.shape.max_depth, 0) : pos]), tokens[pos]

    def stored(self, context):
        counts = self.following[context]
        frequent = (token for token in counts if counts[token] >= self.shape.min_count)
        return {
            token: (counts[token] - self.shape.discount) / counts.total()
            for token in frequent
        }

    def probability(self, context, token):
        if not context:
            root = self.following[()]
            return (root[token] + 1) / (root.total() + len(root) + 1)
        probs = self.stored(context)
        if token in probs:
            return probs[token]
        parent_mass = sum(
            self.probability(context[1:], stored_token) for stored_token in probs
        )
        return (
            (1 - sum(probs.values()))
            / (1 - parent_mass)
            * self.probability(context[1:], token)
        )

    def diverges(self, context):
        gain = 0
        for token, count in self.following[context].items():
            ratio = self.probability(context, token) / self.probability(
                context[1:], token
            )
            gain += count * math.log(ratio)
        return gain >= self.shape.min_gain * (len(self.stored(context)) + 1)

    def states(self, text):
        for context, token in self.events(text):
            while context and context not in self.retained:
                context = context[1:]
            yield context, token

    def score(self, text):
        return sum(math.log10(self.probability(*state)) for state in self.states(text))


def collect_non_null_values(df, column):
    return df.toArrow()[column].drop_null().to_pylist()


def make_patterned_text(seed):
    """Generate random words mixed with phrases whose last word depends on the previous three."""
    rng = random.Random(seed)
    parts = ["a", "B", "c", "d", "p a b x", "q a b y", f"rare{seed % 50}"]
    return " ".join(rng.choices(parts, [9, 9, 9, 9, 4, 4, 1], k=rng.randrange(40)))


def reference_unigram_scores(rows):
    conn = duckdb.connect().register("documents", pa.Table.from_pylist(rows))
    return conn.sql(definitions.sql("unigram_text_scores")).fetchall()


def test_scores_match_reference_tree(spark):
    train_texts = [make_patterned_text(seed) for seed in range(80)]
    test_texts = ["p a b y new", "", "q a b y"]
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    assert (b"p", b"a", b"b") in reference.retained and len(reference.retained) < len(
        reference.following
    )
    for context in reference.retained:
        tokens = [*reference.following[()], b"unseen"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)

    tree = fit_suffix_tree(create_documents_df(spark, train_texts))
    assert sum(
        len(collect_non_null_values(level, "back_off")) for level in tree.levels
    ) == len(reference.retained)
    scores = collect_by_id(
        score_documents(create_documents_df(spark, train_texts + test_texts), tree)
    )
    for doc_id, text in enumerate(train_texts + test_texts):
        assert scores[doc_id]["score"] == pytest.approx(reference.score(text))


def test_multi_stage_shuffle_matches_reference_tree(spark, monkeypatch):
    train_texts = [make_patterned_text(seed) for seed in range(80)]
    config = SuffixTreeConfig(max_depth=1)
    reference = ReferenceSuffixTree(train_texts, config)
    monkeypatch.setattr(Exchange, "sized_for", lambda documents: Exchange(9, fan_out=3))
    tree = fit_suffix_tree(
        create_documents_df(spark, train_texts, partitions=8), config
    )
    assert tree.train_tokens == reference.following[()].total()
    expected = [
        prob
        for context in reference.retained
        for prob in reference.stored(context).values()
    ]
    assert sorted(
        collect_non_null_values(tree.levels[1], "probability")
    ) == pytest.approx(sorted(expected))


def test_learns_phrase_seen_three_times_in_millions_of_tokens(spark):
    tree = fit_suffix_tree(
        create_documents_df(spark, ["a " * 100_000] * 70 + ["p q r s"] * 3)
    )
    (row,) = score_documents(create_documents_df(spark, ["p q r s"]), tree).collect()
    assert row["score"] == pytest.approx(math.log10(2.25 / 73 * (2.25 / 3) ** 4))


def test_scores_are_independent_of_broadcast_size(spark):
    train_texts = [make_patterned_text(seed) for seed in range(80)]
    texts = [*train_texts, "p a b y new", "", "q a b y"]
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    tree = fit_suffix_tree(create_documents_df(spark, train_texts))
    for broadcast_ngrams in (0, 50):
        scores = collect_by_id(
            score_documents(create_documents_df(spark, texts), tree, broadcast_ngrams)
        )
        for doc_id, text in enumerate(texts):
            depths = [len(context) for context, _ in reference.states(text)]
            assert scores[doc_id]["score"] == pytest.approx(reference.score(text))
            assert scores[doc_id]["mean_depth"] == pytest.approx(
                sum(depths) / len(depths)
            )


def test_unigram_baseline_matches_reference_sql_and_tree_outperforms_it(
    spark, sample_dir
):
    rows = [
        row | {"held_out": zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2}
        for row in read_table_rows(sample_dir)
    ]
    result = text_likelihoods(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "mean_depth"]), reference_unigram_scores(rows)
    )
    held_out = result.to_pandas().query("held_out")
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.85


def test_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, (3, "one"), (None, "nobody")])
    )
    tree = fit_suffix_tree(documents_df)
    scores = collect_by_id(score_documents(documents_df, tree))
    rows = [
        {"doc_id": doc_id, "text": text, "held_out": False}
        for doc_id, text in enumerate(texts)
    ]
    actual = [
        (
            doc_id,
            False,
            row["n_tokens"],
            row["n_known"],
            tree.train_tokens,
            row["base_score"],
        )
        for doc_id, row in scores.items()
    ]
    assert_same_rows(actual, reference_unigram_scores(rows))
    assert all(-math.inf < row["score"] < 0 for row in scores.values())


def test_fits_and_scores_empty_input(spark):
    tree = fit_suffix_tree(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), tree).collect() == []
    assert score_documents(create_documents_df(spark, ["a b"]), tree).collect() == [
        (0, 3, 0, 0, 0, 0)
    ]


def test_ngrams_with_rare_subgrams_are_pruned_before_shuffle(spark, monkeypatch):
    shuffle_sizes = []
    reduce_shards = shards.reduce_shards

    def spy_reduce_shards(packets, reduce_fn, schema):
        sizes_df = reduce_shards(
            packets, lambda entries: pa.table({"n": [len(entries[0])]}), "n long"
        )
        shuffle_sizes.append(sum(size for (size,) in sizes_df.collect()))
        return reduce_shards(packets, reduce_fn, schema)

    monkeypatch.setattr(shards, "reduce_shards", spy_reduce_shards)
    texts = [" ".join(map(str, range(5000))), *["p q r"] * 3]
    tree = fit_suffix_tree(
        create_documents_df(spark, texts), SuffixTreeConfig(max_depth=2)
    )
    assert collect_non_null_values(tree.levels[2], "count") == [3, 3, 3]
    assert shuffle_sizes[2] <= 9


def test_saturated_bloom_filter_does_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORD_BITS", 1)
    texts = [make_patterned_text(seed) for seed in range(80)]
    config = SuffixTreeConfig(max_depth=2)
    reference = ReferenceSuffixTree(texts, config)
    documents_df = create_documents_df(spark, texts)
    scores = collect_by_id(
        score_documents(documents_df, fit_suffix_tree(documents_df, config), 50)
    )
    for doc_id, text in enumerate(texts):
        assert scores[doc_id]["score"] == pytest.approx(reference.score(text))
