"""Pipeline stages from a raw corpus to training sequences, each taking ``(spark, docs, sf_dir)``.

Each stage reads only ``docs``. All but the last preserve the input columns, whatever their names,
and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from txrisk.functions.values import quoted
from txrisk.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from txrisk.llm.near_duplicates import drop_near_duplicates
from txrisk.llm.personal_data import mask_personal_data
from txrisk.llm.queries import training_pieces
from txrisk.llm.repeated_passages import remove_repeated_passages
from txrisk.sources.tables import ensure_min_partitions

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is more likely than all others combined.

    The model is trained on the labelled documents, and the labels are left unchanged. Null texts
    and texts with no letters are dropped. If no document has a label, all rows are dropped.
    """
    docs = ensure_min_partitions(docs)
    predictions = identify_languages(
        _nest_metadata(docs), fit_language_model(docs), carry=["text", "others"]
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") > MIN_LANGUAGE_SCORE)
    return _unnest_metadata(predictions.where(is_known), docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents with no words left."""

    def remove_passages(nested_docs: DataFrame) -> DataFrame:
        cleaned = remove_repeated_passages(nested_docs, carry=["others"])
        return cleaned.where(col("n_removed") < col("n_words"))

    return _rewrite_text(docs, remove_passages)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plain and obfuscated PII. All rows are kept, and null text becomes an empty string."""
    return _rewrite_text(
        docs, lambda nested_docs: mask_personal_data(nested_docs, carry=["others"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens, with one row per piece."""
    return training_pieces(ensure_min_partitions(docs))


def _rewrite_text(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    result = _unnest_metadata(
        rewrite(_nest_metadata(ensure_min_partitions(docs))), docs
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in one struct to avoid column name collisions."""
    metadata = struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unnest_metadata(nested_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_docs.select("text", "others.*").select(*map(quoted, docs.columns))
