import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_long_text,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from txrisk.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from txrisk.llm.queries import duplicate_classes


def count_shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].add(doc_id)
    clusters = {doc_id: doc_id for doc_id in bags}
    for a, b in (
        (a, b)
        for a in bags
        for b in set().union(*map(inverted_index.get, bags[a]))
        if a < b
    ):
        low, high = sorted((clusters[a], clusters[b]))
        if (
            low < high
            and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
        ):
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 1, 9], [3, 2, 9]),
        ([700, 3], [1_000, 1]),
        ([1], [2]),
        ([17], [16]),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard(first, second):
    trials, slots = 400, 64
    weights = np.tile([first, second], (trials, 1))
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (trials, len(first)), np.uint64
    )
    hashes = hashes.repeat(2, axis=0)
    mask = weights > 0
    offsets = np.append(0, mask.sum(axis=1).cumsum())
    bags = ShingleBags(
        hashes[mask], weights[mask], np.nonzero(mask)[0], offsets, weights.sum(axis=1)
    )
    signatures = compute_signatures(bags, slots)

    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    true_jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    expected_std = (true_jaccard * (1 - true_jaccard) / slots) ** 0.5
    assert estimates.mean() == pytest.approx(
        true_jaccard, abs=4 * expected_std / trials**0.5
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(random_text(seed, 30 * seed, vocabulary=3) for seed in range(1, 20)),
    ]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    individual = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(batched, individual)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    )
    assert len(set(expected.values())) < len(expected)
    assert sorted(duplicate_classes(spark, sample_dir).collect()) == sorted(
        expected.items()
    )


def test_clusters_exceeding_block_size_match_brute_force(spark):
    base = random_text("base", 120)
    passage = random_text("passage", 100)
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(90)]
    texts += [f"{passage} {random_text(seed, 8 + seed // 2)}" for seed in range(70)]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [base] * 80
    random.Random(0).shuffle(texts)

    actual = cluster_near_duplicates(
        create_documents_df(spark, texts), Similarity(block_shingles=2_000)
    )
    assert sorted(actual.collect()) == sorted(
        brute_force_clusters(dict(enumerate(texts))).items()
    )


def test_large_cluster_includes_members_connected_by_single_edge(spark):
    base = random_text("base", 200)
    core_texts = [apply_random_edits(base, 2, seed) for seed in range(400)]
    border_texts = [
        apply_random_edits(text, 4, -1 - seed)
        for seed, text in enumerate(core_texts[:20])
    ]
    outlier_texts = [apply_random_edits(base, 9, 1_000 + seed) for seed in range(12)]
    texts = [*core_texts, *border_texts, *outlier_texts]
    random.Random(0).shuffle(texts)

    expected = brute_force_clusters(dict(enumerate(texts)))
    assert len(set(expected.values())) > 10
    actual = cluster_near_duplicates(create_documents_df(spark, texts))
    assert sorted(actual.collect()) == sorted(expected.items())


def test_similarity_uses_shingle_counts_and_inclusive_threshold(spark):
    words = random_text("edge", 104).split()
    texts = ["la " * 104, "la " * 84, "la " * 60, " ".join(words), " ".join(words[:83])]
    actual = dict(cluster_near_duplicates(create_documents_df(spark, texts)).collect())
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_deduplication_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (-5, "ONE"),
        (20, make_long_text()),
        (21, make_long_text() + " more"),
    ]
    rows += [(30, "twice"), (30, "twice"), (None, "one")]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    retained_ids = sorted(
        row["doc_id"] for row in deduplicated.select("doc_id").collect()
    )
    assert retained_ids == [-5, 0, *range(4, len(EDGE_CASE_TEXTS)), 20, 30]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
