"""Utilities for batched ingestion: deduplicate incoming rows and split a stored log into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from txrisk.operators.skew import broadcast_guard

_SIZE_TOLERANCE = 0.01


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``. Keys in ``df`` must be unique.

    ``existing_df`` is usually much larger. Semi-joining it to the keys of ``df`` first lets Spark
    scan it without a shuffle whenever ``df`` is small enough to broadcast. If ``df`` is a subset of
    a DataFrame that is cheaper to count, pass that as ``source_df`` for the size check.
    """
    guard = broadcast_guard(df if source_df is None else source_df)
    duplicate_keys = existing_df.select(key).join(
        guard(df.select(key)), key, "left_semi"
    )
    return df.join(guard(duplicate_keys), key, "left_anti").select(*df.columns)


def deduplicate_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate incoming rows by key and drop those already in ``existing_df``."""
    return drop_existing_keys(
        incoming_df.dropDuplicates([key]), existing_df, key, incoming_df
    )


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized ranges of a non-null numeric sort key.

    Rows with the same sort key go into the same batch.
    """
    if num_batches == 1:
        return [df]
    sort_key = sort_key.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("at")).approxQuantile(
        "at", probabilities, _SIZE_TOLERANCE
    )
    batch_index = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.where(batch_index == i) for i in range(num_batches)]
