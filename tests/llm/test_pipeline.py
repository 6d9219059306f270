import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import random_text, with_conflicting_columns
from txrisk.llm.corpus import DOCUMENTS_SCHEMA
from txrisk.llm.tokenizing import tokenizer_file
from txrisk.sources.tables import materialize

CLEAN = random_text("clean", 200)
PASSAGE = random_text("passage", 60)

# Synthetic documents: doc_id -> (input text, expected output text or None if dropped).
CASES = {
    1: (CLEAN, CLEAN),
    2: (None, None),
    3: ("123 456 !!!", None),
    4: (CLEAN, None),
    5: (f"{CLEAN} with a new end", None),
    6: (f"{random_text(6, 90)}\n{PASSAGE}", f"{random_text(6, 90)}\n{PASSAGE}"),
    7: (f"{PASSAGE}\n{random_text(7, 90)}", random_text(7, 90)),
    8: ("write to jane [at] example.org now", "write to <EMAIL> now"),
    9: (PASSAGE, None),
}
EXPECTED = {
    doc_id: cleaned_text for doc_id, (_, cleaned_text) in CASES.items() if cleaned_text
}


def documents(spark):
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, (text, _) in CASES.items()
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
    )


def test_packed_sequences_decode_to_cleaned_documents(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["tokens"], "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == EXPECTED


def test_cleaning_stages_preserve_schema_and_extra_columns(spark):
    docs = input_docs = with_conflicting_columns(documents(spark))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.dtypes == input_docs.dtypes
    assert sorted(
        docs.select("doc_id", "text", "n_chars", "score", "spans").collect()
    ) == [
        (doc_id, text, len(text), "extra", "extra") for doc_id, text in EXPECTED.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
