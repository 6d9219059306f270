"""Queries that apply the operators to the ``documents`` and ``embeddings`` tables of a data folder.

Where an operator returns text or token ids, these queries return digests instead, so that two runs
or two implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from txrisk.llm.byte_bpe import ByteBpe
from txrisk.llm.corpus import read_documents
from txrisk.llm.language_id import fit_language_model, identify_languages
from txrisk.llm.near_duplicates import cluster_near_duplicates
from txrisk.llm.neighbours import nearest_neighbours
from txrisk.llm.packing import pack_documents
from txrisk.llm.personal_data import PII_KINDS, mask_personal_data
from txrisk.llm.repeated_passages import remove_repeated_passages
from txrisk.llm.suffix_tree import fit_suffix_tree, score_documents
from txrisk.llm.token_files import read_token_files, write_token_files
from txrisk.llm.tokenizing import DocumentEncoder, tokenizer_file
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import get_table_path


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(7) == 2
    tree = fit_suffix_tree(documents.where(~is_held_out))
    return score_documents(documents, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the labels of four of five folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    tokenizer = ByteBpe(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return tokenizer.encode(read_documents(spark, data_dir), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, then read them back and checksum the token ids."""
    output_dir = new_work_folder(spark, "token-files")
    encoder = DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(read_documents(spark, data_dir), encoder, output_dir)
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def words_left_after_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    single_spaced = regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
    )
    digest = sha2(trim(single_spaced), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans. The counts and the digest exclude obfuscated spans."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return mask_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1024-token sequences."""
    return training_pieces(read_documents(spark, data_dir)).drop("tokens")


def training_pieces(documents: DataFrame) -> DataFrame:
    """Encode with byte-level BPE and pack, returning each piece's position, checksum and tokens."""
    encoder = DocumentEncoder(
        documents.sparkSession, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(documents, encoder).select(
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "tokens",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
