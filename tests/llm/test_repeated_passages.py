import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_long_text,
    random_text,
    with_conflicting_columns,
)
from txrisk import definitions
from txrisk.llm.arrays import HASH_BASE
from txrisk.llm.queries import words_left_after_repeats
from txrisk.llm.repeated_passages import remove_repeated_passages
from txrisk.llm.shards import Exchange


def assert_matches_reference(spark, data_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.sql(definitions.sql("words_left_after_repeats")).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(words_left_after_repeats(spark, str(data_dir)), expected)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


def test_edge_case_and_repetitive_texts_match_reference_sql(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 2, *[" ".join(filter(None, EDGE_CASE_TEXTS))] * 2]
    texts += [random_text(seed, seed, vocabulary=2) for seed in range(120)]
    doc_ids = random.Random(0).sample(range(-(10**15), 10**15), len(texts))
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )
    assert_matches_reference(spark, tmp_path)


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(spark):
    texts = [
        "a b c d | e f g | a b c",
        " x\ta b c d e f g\ny  a b c \n",
        "d e f y",
        "A b c a b",
        "a b c z a b c",
    ]
    for partitions in (1, 5):
        actual = collect_by_id(
            remove_repeated_passages(create_documents_df(spark, texts, partitions), 3)
        )
        assert [actual[i]["text"] for i in range(5)] == [
            texts[0],
            " x\ty \n",
            "y",
            texts[3],
            "z",
        ]
        assert actual[1]["removed"] == [{"start": 1, "end": 8}, {"start": 9, "end": 12}]


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    texts = [
        f"{random_text(seed, 30, vocabulary=4)} {random_text('common', 9)}"
        for seed in range(40)
    ]
    seen, expected = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        removed = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(5)
        }
        expected.append([word for pos, word in enumerate(words) if pos not in removed])
        seen.update(windows)

    monkeypatch.setattr(
        Exchange, "sized_for", lambda documents: Exchange(20, fan_out=3)
    )
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts, partitions=8), 5)
    )
    assert [actual[doc_id]["text"].split() for doc_id in range(len(texts))] == expected


def test_collision_on_one_hash_is_not_treated_as_duplicate(spark, monkeypatch):
    # Hash each word to its integer value so that both windows get the same polynomial hash.
    def identity_hash(words):
        return np.array(list(map(int, words.to_pylist())), np.uint64)

    monkeypatch.setattr("txrisk.llm.words.hash_strings", identity_hash)
    monkeypatch.setattr(Exchange, "sized_for", lambda documents: Exchange(1_000))
    text_expr = f"if(id = 0, '2 5', '1 {int(HASH_BASE) + 5}') AS text"
    documents_df = spark.range(3, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    actual = collect_by_id(remove_repeated_passages(documents_df, 2))
    assert [actual[doc_id]["n_removed"] for doc_id in range(3)] == [0, 0, 2]


def test_handles_edge_case_rows(spark):
    rows = [(1, make_long_text()), (2, f"new {make_long_text()} end")]
    rows += [(3, None), (4, "a"), (4, "b"), (None, "c")]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    result_df = result_df.selectExpr("doc_id", "n_words", "n_removed", "left(text, 7)")
    assert sorted(result_df.collect()) == [
        (1, 800_000, 0, make_long_text()[:7]),
        (2, 800_002, 800_000, "new end"),
        (3, 0, 0, ""),
        (4, 1, 0, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
