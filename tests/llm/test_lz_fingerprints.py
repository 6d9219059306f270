import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_long_text,
    random_text,
    with_conflicting_columns,
)
from txrisk.llm.lz_fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_documents,
    phrase_hashes,
)


def compute_similarities(spark, pairs):
    df = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, other string")
    )
    return [
        row["near_other"]
        for row in fingerprint_documents(df, ["other"], carry=[]).collect()
    ]


def extract_phrases(text):
    phrases, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases.append(text[start:end])
            start = end
    return phrases


def jaccard(first, second):
    first = set(extract_phrases(first))
    second = set(extract_phrases(second))
    return len(first & second) / len(first | second)


def test_each_phrase_extends_previous_phrase():
    assert extract_phrases("aababcabcdab") == ["a", "ab", "abc", "abcd"]
    hashes, shifted_hashes = phrase_hashes(["aababcabcdab", "xaababc"])
    assert len(set(hashes)) == 4 and list(hashes[:3]) == list(shifted_hashes[1:])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text("ab\0😀", max_size=40), st.lists(st.text("ab\0😀", max_size=40), max_size=6)
)
def test_texts_with_shared_prefix_match_reference_parse(prefix, suffixes):
    texts = [*(prefix + suffix for suffix in suffixes), prefix, "", *sorted(suffixes)]
    pairs = {
        pair
        for text, hashes in zip(texts, phrase_hashes(texts), strict=True)
        for pair in zip(extract_phrases(text), hashes.tolist(), strict=True)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({phrase_hash for _, phrase_hash in pairs})
    )


def test_similarity_is_exact_for_small_phrase_sets(spark):
    pairs = [
        (first, second)
        for first in EDGE_CASE_TEXTS[2:10]
        for second in EDGE_CASE_TEXTS[2:10]
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )


def test_similarity_estimate_is_unbiased_for_large_phrase_sets(spark):
    pairs = [
        (
            random_text(n, 900),
            random_text(n, 15 * n) + random_text(-n, 900 - 15 * n, 90),
        )
        for n in range(1, 60)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(compute_similarities(spark, pairs), pairs)
    ]
    assert max(map(abs, errors)) < 2 / SIGNATURE_SIZE**0.5
    assert abs(sum(errors)) / len(errors) < 0.02


def test_similarity_handles_edge_case_texts(spark):
    text = make_long_text()
    pairs = [
        (None, None),
        (None, ""),
        ("", "a"),
        (text, text),
        (text, text + text.upper()),
    ]
    *exact_scores, partial_overlap_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 1, 0, 1] and 0.2 < partial_overlap_score < 0.8
    assert compute_similarities(spark, []) == []


def test_identical_texts_have_same_fingerprint_regardless_of_id(spark):
    text = random_text(0, 500)
    documents = create_documents_df(spark, [(1, text), (1, text), (None, text)])
    first, *others = (
        row["fingerprint"] for row in fingerprint_documents(documents).collect()
    )
    assert (
        others == [first, first]
        and first == sorted(first)
        and len(first) == SIGNATURE_SIZE
    )
