import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm.packing import (
    SequenceLimits,
    pack_documents,
    build_padded_sequences,
    bin_pack_by_dot_product,
)
from txrisk.llm.queries import packed_pieces
from txrisk.llm.tokenizing import DocumentEncoder, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, tokenizer_file(VOCABULARY), end_id=0)


def expected_token_ids(texts):
    return reference_token_ids(tokenizer_file(VOCABULARY), texts, 0)


def validate_and_measure_sequences(segments, expected_ids, limits):
    """Check that segments cover examples and sequences contiguously; return per-sequence totals."""
    for key, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = segments.sort_values([key, offset_col])
        assert (
            ordered.groupby(key)["length"].cumsum() - ordered["length"]
            == ordered[offset_col]
        ).all()
    doc_lengths = {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert segments.groupby("doc_id")["length"].sum().to_dict() == doc_lengths
    for segment in segments.itertuples():
        ids = np.array(
            expected_ids[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        checksum = (
            zlib.crc32(segment.tokens) if "tokens" in segments else segment.ids_crc32
        )
        assert (checksum, segment.doc_tokens) == (
            zlib.crc32(ids),
            doc_lengths[segment.doc_id],
        )
    per_sequence = segments.assign(segments=1).groupby("sequence_id")[
        ["length", "segments", "loss_tokens"]
    ]
    assert (per_sequence.sum() <= list(limits)).all(axis=None) and (
        segments["length"] > 0
    ).all()
    return per_sequence.sum()


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[7, 7, 3, 3], [1, 1, 1, 1], [1, 1, 3, 3]])
    bins, offsets = bin_pack_by_dot_product(demands, np.array([10, 4, 4]))
    assert bins.tolist() == [0, 1, 0, 1]
    assert offsets.tolist() == [3, 3, 0, 0]


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    expected = dict(
        zip(
            (row["doc_id"] for row in rows),
            expected_token_ids([row["text"] for row in rows]),
        )
    )
    segments = packed_pieces(spark, sample_dir).toPandas()
    assert (
        validate_and_measure_sequences(segments, expected, SequenceLimits())[
            "length"
        ].mean()
        > 0.985 * 1024
    )


def test_instruction_data_respects_token_segment_and_loss_limits(spark, encoder):
    # Synthetic prompts and answers: long prompts, long answers, tiny examples and oversized ones.
    word_counts = [(22, 1)] * 40 + [(1, 9)] * 40 + [(0, 0)] * 60 + [(70, 2), (3, 60)]
    rows = [
        (n, random_text(n, a) or None, random_text(-n, b))
        for n, (a, b) in enumerate(word_counts)
    ]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=40)
    segments = pack_documents(examples, encoder, limits, prompt="question").toPandas()

    prompts = expected_token_ids([row[1] for row in rows])
    answers = expected_token_ids([row[2] for row in rows])
    expected = {
        n: prompt[:-1] + answer
        for n, (prompt, answer) in enumerate(zip(prompts, answers))
    }
    assert validate_and_measure_sequences(
        segments, expected, limits
    ).max().tolist() == list(limits)
    per_example = segments.groupby("doc_id")["loss_tokens"]
    assert per_example.sum().tolist() == list(map(len, answers))
    assert (per_example.count() > 1).tolist() == [False] * 140 + [True] * 2


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        " a" * 1_023,
        " a" * 1_024,
        *["tied"] * 30,
    ]
    results = [
        pack_documents(with_conflicting_columns(documents), encoder, pieces_per_pool=50)
        .orderBy("doc_id", "start")
        .toPandas()
        for documents in (
            create_documents_df(spark, texts, partitions=1),
            create_documents_df(
                spark, [*texts, (3, "one"), (None, "nobody")], partitions=5
            ),
        )
    ]
    validate_and_measure_sequences(
        results[0], dict(enumerate(expected_token_ids(texts))), SequenceLimits()
    )
    assert results[0].equals(results[1])


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    limits, ((token_id, _),) = SequenceLimits(tokens=12), expected_token_ids([" a"])
    segments = pack_documents(
        create_documents_df(spark, [" a" * 7, " a" * 8, " a"]), encoder, limits
    )
    sequences = (
        build_padded_sequences(segments, limits, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    tokens = [np.frombuffer(row["tokens"], "<u4").tolist() for row in sequences]
    assert tokens == [[token_id] * 8 + [0, token_id, 0, 9], [token_id] * 7 + [0]]
    assert sequences[0]["segments"] == [(0, 9, 9, 1, 0), (9, 2, 2, 2, 0)]


def test_empty_input_produces_no_segments(spark, encoder):
    assert pack_documents(create_documents_df(spark, []), encoder).collect() == []
