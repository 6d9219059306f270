"""Read and write a tokenised corpus as flat binary files that a training job can memory-map.

Each shard stores a range of document ids in three headerless little-endian files:

- ``<shard>.tokens``: the concatenated token ids, as unsigned 16- or 32-bit integers;
- ``<shard>.offsets``: the start offset of each document plus the final end offset, as unsigned
  64-bit integers;
- ``<shard>.documents``: the document ids in ascending order, as signed 64-bit integers.

The Parquet table ``manifest`` lists each shard with its global token offset, ``base``. Every task
attempt writes to unique file names, and only the attempt that Spark commits is recorded in the
manifest, so a lost executor leaves at worst orphaned files.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from txrisk.llm.corpus import (
    chunk_ranges,
    iter_chunks,
    select_id_and_text,
    deduplicate_by_id,
)
from txrisk.llm.segments import token_bytes
from txrisk.llm.tokenizing import DocumentEncoder
from txrisk.sources import folders
from txrisk.sources.tables import overwrite_table

_MANIFEST_SCHEMA = "shard string, first_doc_id long, n_documents long, n_tokens long, token_type string"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, encoder: DocumentEncoder, folder: str
) -> DataFrame:
    """Write the token ids of all documents in ascending ``doc_id`` order and return the manifest.

    The folder must be on a file system that PyArrow can open from every executor. Null text is
    treated as empty and produces only the end id; an empty table produces an empty manifest. Rows
    with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text. Other
    columns are ignored. Writing again overwrites the manifest and leaves the old shards orphaned.
    """
    spark = documents.sparkSession
    folders.make_folder(spark, folder)
    partitioned = deduplicate_by_id(select_id_and_text(documents)).repartitionByRange(
        "doc_id"
    )
    write_shard = partial(
        _write_shard, encoder=encoder, folder=folders.to_absolute_uri(spark, folder)
    )
    shards = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )

    # An unpartitioned window is safe here because its input is only one row per task.
    preceding_shards = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.withColumn(
        "base", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )
    return overwrite_table(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, tokens)`` for each stored document.

    ``start`` is the document's global token offset. ``tokens`` holds its token ids as little-endian
    unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    read_shards = partial(_read_shards, folder=folders.to_absolute_uri(spark, folder))
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "base")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, tokens binary"
    )


def load_shard(folder: str, shard: str, token_type: str) -> tuple[np.ndarray, ...]:
    """Load a shard's document ids, offsets and tokens: memory-mapped if local, else downloaded."""
    file_system, path = _resolve_filesystem(folder)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file

    def read_array(suffix: str, dtype: str) -> np.ndarray:
        with open_file(f"{path}/{shard}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return (
        read_array("documents", "<i8"),
        read_array("offsets", "<u8"),
        read_array("tokens", token_type),
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path. Only Hadoop's ``s3a`` scheme is mapped, to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    file_system, path = _resolve_filesystem(folder)
    first_doc_id = first_chunk["doc_id"][0].as_py()
    shard = f"shard-{first_doc_id}-{uuid.uuid4().hex}"
    token_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    n_documents = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}/{shard}.tokens") as token_file,
        file_system.open_output_stream(f"{path}/{shard}.offsets") as offset_file,
        file_system.open_output_stream(f"{path}/{shard}.documents") as document_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_file.write(token_ids.astype(token_type))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            document_file.write(chunk["doc_id"].to_numpy().astype("<i8"))
            n_documents += len(chunk)
            n_tokens += len(token_ids)
    entry = {"shard": shard, "first_doc_id": first_doc_id, "n_documents": n_documents}
    yield pa.RecordBatch.from_pylist(
        [entry | {"n_tokens": n_tokens, "token_type": token_type}]
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        doc_ids, offsets, tokens = load_shard(
            folder, entry["shard"], entry["token_type"]
        )
        if len(doc_ids) != entry["n_documents"] or len(tokens) != entry["n_tokens"]:
            raise ValueError(f"the files of {entry['shard']} do not match the manifest")
        offsets = offsets.astype(np.int64)
        for start, stop in chunk_ranges(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[start : stop + 1]
            token_ids = token_bytes(
                tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
            ).cast(pa.binary())
            columns = [
                doc_ids[start:stop],
                entry["base"] + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "tokens"]
            )
