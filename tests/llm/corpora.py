"""Small test corpora and related helpers. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  \n",
    "It's we'll I'M don't, isn't... (so) 'tis 1234567 3.14, ok.",
    "no break em\u0085next\x1cfile \x1f unit 　wide line",
    "Ünïcödé ÉCOLE ΟΔΟΣ ΟΔΟΣ. İstanbul straße é ́x привет, мир",
    "日本語のテキスト、改行\nあり。 😀👍🏽 \U0001d400",
    "nul\x00inside and <|endoftext|> spelled out",
    "a" * 3_000 + " " + "-" * 700 + " " * 600 + "z",
    " ".join(["again"] * 400),
]


def random_text(seed, num_words, vocabulary=5_000):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_long_text():
    """Generate a text that spans multiple chunks."""
    return random_text("long", 800_000)


def create_documents_df(spark, texts, partitions=3):
    """Create a ``(doc_id, text)`` DataFrame from texts (indexed from 0) or ``(id, text)`` pairs."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators create."""
    names = """
        score lang_pred class_id bucket load home root node shard starts n_words n_removed removed
        spans start length tokens pool prompt offset ids n_tokens gram count others chosen input_0
        query_id rank curve place key
    """
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names.split(), "a.b"])
    )


def read_table_rows(data_dir, table="documents"):
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def collect_by_id(df, key="doc_id"):
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_token_ids(tokenizer_path, texts, end_id):
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
