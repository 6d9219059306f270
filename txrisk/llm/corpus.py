"""Helpers for reading documents and applying vectorised functions to size-bounded text chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.functions.values import quoted
from txrisk.session import overridden
from txrisk.sources import folders
from txrisk.sources.tables import ensure_min_partitions, get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CHUNK_BYTES = 4 << 20

_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` with enough partitions to use all cores."""
    return ensure_min_partitions(
        spark.read.parquet(get_table_path(data_dir, "documents"))
    )


def whole_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return documents.select(col("doc_id").cast("long"), whole_text().alias("text"))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``order_by`` value per id.

    Checks the id column for duplicates first, to avoid shuffling full rows when ids are unique.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where(col("count") > 1).isEmpty():
        return df
    row = struct(*map(quoted, df.columns))
    max_row = max_by(row, struct(order_by, to_json(row)))
    return df.groupBy(id_column).agg(max_row.alias("chosen")).select("chosen.*")


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the document count and the total text size in bytes."""
    count, total_bytes = documents.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    return count, total_bytes or 0


@contextmanager
def scratch_work(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared result directory and eagerly clean up the block's temporary files.

    Shuffle files are removed after each action, and intermediate tables on exit.
    """
    result_path = folders.new_work_folder(spark, purpose)
    with folders.temporary_work(spark), overridden(spark, _EARLY_SHUFFLE_CLEANUP):
        yield result_path


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``size`` text bytes, at most one row over."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch.column(column)).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges(lengths: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Return ``(start, stop)`` ranges with total length about ``size``, at most one item over."""
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(lengths)]))


def map_texts(
    documents: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    carry: Sequence[str],
    extra_inputs: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``func`` to the texts and return the ``carry`` columns followed by those in ``schema``.

    ``func`` receives a chunk of texts followed by a chunk of each extra input, and returns one
    array per column in ``schema``. A derived column replaces a passthrough column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    derived_names = {name.lower() for name in derived_schema.names}
    passthrough = [
        documents.schema[name] for name in carry if name.lower() not in derived_names
    ]
    output_schema = StructType([*passthrough, *derived_schema])
    arrow_types = to_arrow_schema(derived_schema).types
    text_index = len(passthrough)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, text_index):
            arrays = map(_as_array, func(*chunk.columns[text_index:]), arrow_types)
            yield pa.record_batch(
                [*chunk.columns[:text_index], *arrays], names=output_schema.names
            )

    inputs = [
        *(col(quoted(field.name)) for field in passthrough),
        whole_text(),
        *extra_inputs,
    ]
    aliased_inputs = [
        column.alias(f"input_{index}") for index, column in enumerate(inputs)
    ]
    return documents.select(*aliased_inputs).mapInArrow(map_batches, output_schema)


def _as_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
