import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from txrisk.llm import shards
from txrisk.llm.arrays import HASH_BASE, RollingHash
from txrisk.llm.corpus import iter_chunks, select_id_and_text, deduplicate_by_id
from txrisk.llm.words import hash_words, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab é\t\n\x0b\x1c ", max_size=12) | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


def test_rolling_hash_matches_polynomial_hash_of_each_span():
    symbols = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    starts, stops = np.triu_indices(len(symbols) + 1)
    expected = [
        sum(
            int(s) * int(HASH_BASE) ** power
            for power, s in enumerate(symbols[start:stop][::-1])
        )
        % 2**64
        for start, stop in zip(starts, stops)
    ]
    assert RollingHash(symbols).of(starts, stops).tolist() == expected


def test_chunks_contain_each_row_once_without_splitting_texts():
    texts = ["", "aaaa", "b" * 25, "", "cc", "dddddd", "e"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=8)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 8 for chunk in chunks) and len(chunks) > 1


def test_deduplicate_keeps_one_row_per_id(spark):
    df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    )
    assert sorted(deduplicate_by_id(df).collect()) == [(1, "b"), (2, "c")]


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    assert select_id_and_text(df).first()["text"] == "a�b"


@pytest.mark.parametrize("fan_out", [3, 100])
def test_shuffle_routes_each_key_to_one_shard_for_any_fan_out(spark, fan_out):
    texts = [random_text(seed, 200, vocabulary=150) for seed in range(12)]

    def build_entries(chunk):
        numbers = np.array(
            re.findall(r"\d+", " ".join(chunk["text"].to_pylist())), np.int64
        )
        return shards.as_entries(-numbers, numbers)

    def reduce(entries):
        keys, negated = entries.view(np.int64)
        keys, counts = np.unique(keys[keys == -negated], return_counts=True)
        return pa.table({"key": keys, "count": counts})

    exchange = shards.Exchange(20, fan_out)
    by_negated = exchange.send(
        create_documents_df(spark, texts, partitions=4), build_entries
    )
    by_number = exchange.resend(by_negated, lambda entries: entries[::-1])
    counts_df = shards.reduce_shards(by_number, reduce, "key long, count long")
    numbers = [int(word[1:]) for text in texts for word in text.split()]
    assert sorted(counts_df.collect()) == [
        (key, numbers.count(key)) for key in sorted(set(numbers))
    ]


def test_hot_key_is_partially_aggregated_between_shuffle_stages(spark):
    def build_entries(chunk):
        return shards.as_entries(*np.array([[7], [len(chunk)], [1]]))

    def combine(entries):
        keys, counts, fan_ins = entries
        return shards.as_entries(
            keys[:1], [counts.sum()], [max(fan_ins.max(), len(keys))]
        )

    def reduce(entries):
        return pa.table(
            list(combine(entries).view(np.int64)), names=["key", "count", "crowd"]
        )

    duplicates_df = spark.range(27, numPartitions=27).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    packets = shards.Exchange(27, fan_out=3).send(duplicates_df, build_entries, combine)
    (row,) = shards.reduce_shards(
        packets, reduce, "key long, count long, crowd long"
    ).collect()
    assert (row["key"], row["count"]) == (7, 27) and row["crowd"] <= 9


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        "a" * pos + char + "a" * suffix_len
        for pos in range(70)
        for suffix_len in range(9)
        for char in "b\0é"
    ]
    hashes, offsets = hash_words(
        pa.array([" ".join(words), "", "\n".join(reversed(words))])
    )
    assert offsets.tolist() == [0, len(words), len(words), 2 * len(words)]
    assert (hashes == hashes[::-1]).all() and len(set(hashes)) == len(words)
    assert hash_words(pa.array([""]))[0].tolist() == []
