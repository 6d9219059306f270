import base64
import hashlib
import random

import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_long_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm.byte_bpe import MAX_SQL_WORD_LENGTH, SPLIT_PATTERN, ByteBpe
from txrisk.llm.queries import byte_pair_round_trip
from txrisk.llm.tokenizing import tokenizer_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteBpe(spark, tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(RANKS_FILE), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_corpus_token_ids_match_tiktoken(spark, sample_dir, library):
    actual = collect_by_id(byte_pair_round_trip(spark, sample_dir))
    for row in read_table_rows(sample_dir):
        ids = library.encode_ordinary(row["text"])
        assert actual.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
    assert not actual


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, library
):
    rng = random.Random(0)
    alphabet = "aaeehst'  \n\t.,é×ж1٣語😀 \u0085\x1ć"
    texts = [*EDGE_CASE_TEXTS, make_long_text(), "ab" * 50_000]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(1_000)]
    texts += [
        "".join(rng.choices("the", k=MAX_SQL_WORD_LENGTH + extra)) for extra in (0, 1)
    ]

    encoded = tokenizer.encode(
        with_conflicting_columns(create_documents_df(spark, texts))
    ).toArrow()
    ids = dict(zip(encoded["doc_id"].to_pylist(), encoded["ids"].to_pylist()))
    decoded = collect_by_id(tokenizer.decode(spark.createDataFrame(encoded)))
    for doc_id, text in enumerate(texts):
        assert ids[doc_id] == library.encode_ordinary(text or ""), text
        assert decoded[doc_id]["decoded"] == (text or "").encode()


def test_lists_with_unknown_ids_decode_to_null(spark, tokenizer, library):
    (valid_id,) = library.encode_ordinary("a")
    rows = [
        (1, None),
        (2, [valid_id, None]),
        (3, [valid_id, 10**12]),
        (4, []),
        (5, [valid_id, valid_id]),
    ]
    decoded = tokenizer.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>")
    )
    assert dict(decoded.collect()) == {1: None, 2: None, 3: None, 4: b"", 5: b"aa"}


def test_encode_handles_duplicate_ids_null_ids_and_empty_input(spark, tokenizer):
    assert (
        tokenizer.encode(
            create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
        ).count()
        == 3
    )
    assert (
        tokenizer.encode(create_documents_df(spark, []), round_trip=True).collect()
        == []
    )
