import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm import segments
from txrisk.llm.queries import stored_token_ids
from txrisk.llm.token_files import read_token_files, write_token_files
from txrisk.llm.tokenizing import DocumentEncoder, tokenizer_file
from txrisk.session import overridden

VOCABULARY = "word_bpe_49k.json"


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_segmented_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(segments, "MAX_REMEMBERED_SEGMENTS", 500)
    rng = random.Random(0)
    alphabet = "İßµÿÀaAeehst'  \n\t.,é×Σж1語😀 \u0085\x1ć<|>"
    encoder = DocumentEncoder(spark, tokenizer_file(name), end_id=7)
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(alphabet, k=30)) for _ in range(500)),
        ]
        assert encode_per_text(encoder, texts) == reference_token_ids(
            tokenizer_file(name), texts, 7
        )


def test_boundary_sensitive_tokenizer_falls_back_to_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    path = f"{tmp_path}/t.json"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_per_text(
        DocumentEncoder(spark, path, end_id=0), texts
    ) == reference_token_ids(path, texts, 0)


def test_sample_corpus_round_trips_in_order(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    ids = reference_token_ids(
        tokenizer_file(VOCABULARY), [row["text"] for row in rows], 1
    )
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]


@pytest.mark.parametrize(("end_id", "token_type"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_shards_are_readable_with_numpy_memmap(
    spark, tmp_path, end_id, token_type
):
    output_dir = tmp_path / "token files"
    rows = [
        (-(2**62), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, random_text(0, 300_000)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (3, "one"), (None, "nobody")])
    )
    encoder = DocumentEncoder(spark, tokenizer_file(VOCABULARY), end_id)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = (
            write_token_files(documents_df, encoder, str(output_dir))
            .orderBy("base")
            .collect()
        )
    assert len(manifest) > 2 and {entry["token_type"] for entry in manifest} == {
        token_type
    }

    ids = reference_token_ids(
        tokenizer_file(VOCABULARY), [text for _, text in rows], end_id
    )
    expected = list(zip(dict(rows), accumulate(map(len, ids), initial=0), ids))
    memmap_rows = []
    dtypes = {"tokens": token_type, "offsets": "<u8", "documents": "<i8"}
    for entry in manifest:
        tokens, offsets, doc_ids = (
            np.memmap(output_dir / f"{entry['shard']}.{suffix}", dtype, "r").tolist()
            for suffix, dtype in dtypes.items()
        )
        for doc_id, start, stop in zip(doc_ids, offsets, offsets[1:]):
            memmap_rows.append((doc_id, entry["base"] + start, tokens[start:stop]))
    assert memmap_rows == expected

    (output_dir / "shard-0-of-a-lost-attempt.tokens").write_bytes(b"\x01")
    actual = sorted(read_token_files(spark, str(output_dir)).collect())
    assert [
        (doc_id, start, np.frombuffer(buf, "<u4").tolist())
        for doc_id, start, _, buf in actual
    ] == expected


def test_truncated_token_file_raises(spark, tmp_path):
    encoder = DocumentEncoder(spark, tokenizer_file(VOCABULARY), end_id=1)
    (entry,) = write_token_files(
        create_documents_df(spark, ["a b c"]), encoder, str(tmp_path)
    ).collect()
    (tmp_path / f"{entry['shard']}.tokens").write_bytes(b"\x01\x00")
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    encoder = DocumentEncoder(spark, tokenizer_file(VOCABULARY), end_id=1)
    assert (
        write_token_files(
            create_documents_df(spark, []), encoder, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
