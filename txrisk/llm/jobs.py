"""Parquet-to-Parquet jobs that run the operators from a scheduler or the command line.

Each job overwrites its output and returns a DataFrame that reads it back. See the operators'
docstrings for how null, duplicate and malformed rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import stages
from txrisk.llm.byte_bpe import ByteBpe
from txrisk.llm.language_id import fit_language_model, identify_languages
from txrisk.llm.lz_fingerprints import SIGNATURE_SIZE, fingerprint_documents
from txrisk.llm.near_duplicates import Similarity, drop_near_duplicates
from txrisk.llm.neighbours import CurveSearchConfig, nearest_neighbours
from txrisk.llm.packing import SequenceLimits, pack_documents, build_padded_sequences
from txrisk.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents
from txrisk.llm.token_files import write_token_files
from txrisk.llm.tokenizing import DocumentEncoder
from txrisk.sources.folders import cleans_up
from txrisk.sources.tables import overwrite_table, ensure_min_partitions

_DEFAULT_LIMITS = SequenceLimits()


@cleans_up
def run_language_id(
    spark: SparkSession, input_path: str, output_path: str, training_path: str = ""
) -> DataFrame:
    """Write each document's predicted language, training on ``training_path`` or else the input."""
    model = fit_language_model(_read(spark, training_path or input_path))
    return overwrite_table(
        identify_languages(_read(spark, input_path), model), output_path
    )


@cleans_up
def run_near_dedup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = Similarity.threshold,
    shingle_words: int = Similarity.shingle_words,
) -> DataFrame:
    """Write one document per cluster of exact and near duplicates, keeping all columns."""
    deduplicated = drop_near_duplicates(
        _read(spark, input_path), Similarity.at(threshold, shingle_words)
    )
    return overwrite_table(deduplicated, output_path)


@cleans_up
def run_substring_dedup(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the documents without passages seen in an earlier document, dropping any left empty."""
    deduplicated = stages.cut_repeated_passages(
        spark, spark.read.parquet(input_path), input_path
    )
    return overwrite_table(deduplicated, output_path)


@cleans_up
def run_masking(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the documents with plain and obfuscated PII masked."""
    masked = stages.mask_identifiers(spark, spark.read.parquet(input_path), input_path)
    return overwrite_table(masked, output_path)


@cleans_up
def run_text_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    training_path: str = "",
    max_depth: int = SuffixTreeConfig.max_depth,
) -> DataFrame:
    """Write text likelihoods under a suffix tree fitted on ``training_path`` or else the input."""
    tree = fit_suffix_tree(
        _read(spark, training_path or input_path), SuffixTreeConfig(max_depth)
    )
    return overwrite_table(score_documents(_read(spark, input_path), tree), output_path)


@cleans_up
def run_fingerprinting(
    spark: SparkSession, input_path: str, output_path: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Write each document's Lempel-Ziv fingerprint, used to match later versions of it."""
    return overwrite_table(
        fingerprint_documents(_read(spark, input_path), size=size), output_path
    )


@cleans_up
def run_byte_pair_encoding(
    spark: SparkSession, input_path: str, output_path: str, ranks_path: str
) -> DataFrame:
    """Tokenize each document with a byte-level BPE rank file and write the token ids."""
    return overwrite_table(
        ByteBpe(spark, ranks_path).encode(_read(spark, input_path)), output_path
    )


@cleans_up
def run_token_export(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
) -> DataFrame:
    """Write flat token files that a training job can memory-map, and return their manifest."""
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    return write_token_files(spark.read.parquet(input_path), encoder, output_dir)


@cleans_up
def run_packing(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    tokens: int = _DEFAULT_LIMITS.tokens,
    segments: int = _DEFAULT_LIMITS.segments,
    loss_tokens: int = 0,
    prompt_column: str = "",
) -> DataFrame:
    """Pack the documents into padded training sequences and write each with its segment list.

    Text in ``prompt_column`` is prepended to the document and masked from the loss. ``loss_tokens``
    caps the tokens per sequence that contribute to the loss, and defaults to the sequence length.
    """
    limits = SequenceLimits(tokens, segments, loss_tokens or tokens)
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    packed = pack_documents(
        _read(spark, input_path), encoder, limits, prompt_column or None
    )
    return overwrite_table(build_padded_sequences(packed, limits, pad_id), output_path)


@cleans_up
def run_neighbour_search(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    queries_path: str = "",
    neighbours: int = 20,
    recall: float = CurveSearchConfig.recall,
) -> DataFrame:
    """Write each query's nearest neighbours by inner product. Queries default to the input."""
    vectors, queries = map(spark.read.parquet, (input_path, queries_path or input_path))
    matches = nearest_neighbours(
        vectors, queries, neighbours, CurveSearchConfig(recall=recall)
    )
    return overwrite_table(matches, output_path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(spark.read.parquet(path))
