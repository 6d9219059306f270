import shlex

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import reference_token_ids, random_text
from txrisk.llm.__main__ import main
from txrisk.llm.near_duplicates import Similarity
from txrisk.llm.tokenizing import tokenizer_file

FIRST = random_text("first", 100)
OTHER = random_text("other", 100)

# Synthetic documents. The second is 62% similar to the first; the third shares a prefix with it.
TEXTS = [
    FIRST,
    f"{FIRST} {random_text('tail', 60)}",
    f"{random_text('first', 20)} {OTHER} jane [at] example.org",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that applies a command to the documents or a prior output, returning rows."""
    documents = pa.table({"doc_id": range(3), "text": TEXTS, "lang": ["en"] * 3})
    pq.write_table(documents, tmp_path / "documents")

    def run_command(name, options="", source="documents"):
        path_args = f"--input-path {tmp_path / source} --output-path {tmp_path / name}"
        main(shlex.split(f"{name} {path_args} {options}"))
        return pq.read_table(tmp_path / name).to_pylist()

    return run_command


def test_chained_commands_turn_raw_documents_into_sequences(run):
    deduplicated = run("run-near-dedup", "--threshold 0.6")
    assert sorted(row["doc_id"] for row in deduplicated) == [0, 2]
    run("run-substring-dedup", source="run-near-dedup")
    texts = sorted(
        row["text"] for row in run("run-masking", source="run-substring-dedup")
    )
    assert texts == sorted([FIRST, f"{OTHER} <EMAIL>"])

    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    options = f"--tokenizer-path {tokenizer_path} --end-id 0 --pad-id 9 --tokens 900 --segments 1"
    sequences = run("run-packing", options, source="run-masking")
    expected = [
        ids + [9] * (900 - len(ids))
        for ids in reference_token_ids(tokenizer_path, texts, 0)
    ]
    actual = [np.frombuffer(row["tokens"], "<u4").tolist() for row in sequences]
    assert sorted(actual) == sorted(expected)


def test_annotation_commands_return_one_row_per_document(run):
    assert [row["lang_pred"] for row in run("run-language-id")] == ["en"] * 3
    assert [
        len(row["fingerprint"]) for row in run("run-fingerprinting", "--size 8")
    ] == [8] * 3
    scores = run("run-text-scoring", "--max-depth 1")
    assert sorted(row["n_tokens"] for row in scores) == [101, 124, 161]

    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = run("run-byte-pair-encoding", f"--ranks-path {ranks_path}")
    expected = reference_token_ids(tokenizer_file("byte_bpe_50k.json"), TEXTS, 0)
    assert {row["doc_id"]: [*row["ids"], 0] for row in encoded} == dict(
        enumerate(expected)
    )


@pytest.mark.usefixtures("run")
def test_exported_files_contain_all_token_ids(tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    path_args = f"--input-path {tmp_path}/documents --output-dir {tmp_path}/tokens"
    main(
        shlex.split(
            f"run-token-export {path_args} --tokenizer-path {tokenizer_path} --end-id 0"
        )
    )
    exported = [
        np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("tokens/*.tokens"))
    ]
    assert np.concatenate(exported).tolist() == sum(
        reference_token_ids(tokenizer_path, TEXTS, 0), []
    )


def test_neighbour_search_queries_all_vectors_by_default(run, tmp_path):
    vectors = pa.table(
        {"vec_id": range(3), "embedding": [[1.0, 0.0], [1.0, 1.0], [0.0, 2.0]]}
    )
    pq.write_table(vectors, tmp_path / "vectors")
    neighbours = run("run-neighbour-search", "--neighbours 1", source="vectors")
    assert {row["query_id"]: row["vec_id"] for row in neighbours} == {0: 1, 1: 2, 2: 1}


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.7, 0.8, 0.9, 0.99])
def test_lsh_banding_has_low_false_negative_rate(threshold):
    similarity = Similarity.at(threshold)
    assert (1 - threshold**similarity.band_slots) ** similarity.bands < 4e-6
    assert similarity.bands * similarity.band_slots <= 256
    assert (similarity == Similarity()) == (threshold == 0.8)
