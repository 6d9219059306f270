"""Approximate maximum inner product search (MIPS) using shifted Hilbert curves.

Vectors are augmented with one coordinate that equalizes their norms, so a larger inner product
means a smaller distance. Spark range-partitions vectors and queries together along each curve.
A query's candidates are the vectors within a window around it on any curve, and they are reranked
by exact inner product.

The required window size depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the window is sized to reach the target recall. For unclustered vectors, that
size would grow linearly with the table. New curves find more neighbours per candidate than a wider
window does, so in that case the search runs several sweeps, each with new curves.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    forall,
    greatest,
    hypot,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.corpus import deduplicate_by_id, scratch_work
from txrisk.llm.hilbert import fit_curves
from txrisk.operators.running import RunningAggregate, slice_evenly, with_running
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    create_single_partition_df,
)

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, found array<struct<vec_id: long, score: double>>"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for building and searching the Hilbert curve index.

    Curves are fitted to ``sample_vectors`` vectors, and the window is calibrated on
    ``sample_queries`` queries; nothing else is collected to the driver. The window spans at least
    ``min_window`` vectors on each side, and at most n times ``window_step`` in the n-th sweep.
    Sweeps continue until the target ``recall`` is reached. Each task compares ``block_vectors``
    vectors with about ``block_queries`` queries at a time.
    """

    curves: int = 16
    dimensions: int = 12
    recall: float = 0.96
    min_window: int = 32
    window_step: int = 4_096
    sample_vectors: int = 4_096
    sample_queries: int = 256
    block_vectors: int = 4_096
    block_queries: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall <= 1 or self.window_step < 1:
            raise ValueError(
                "the recall must lie in (0, 1] and the window step must be positive"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have columns ``(vec_id, embedding)``. A query never matches the vector with the same
    id. The score is the double-precision inner product. Ranks start at 1, and ties are broken by
    the smaller id.

    A row is dropped if its id is null, if its vector is null, empty, all zeros or has a null or
    non-finite component, or if its dimension is not the most common one. Rows are deduplicated by
    id, keeping the vector that sorts last. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim = F.size("embedding")
    stats_by_dim = vectors.groupBy(dim.alias("length"))
    stats_by_dim = stats_by_dim.agg(
        F.count("*").alias("rows"), F.max(_norm("embedding")).alias("norm")
    )
    stats = stats_by_dim.orderBy(desc("rows"), "length").first()
    if stats is None or queries.where(dim == stats["length"]).isEmpty():
        return create_single_partition_df(spark, [], _NEIGHBOURS_SCHEMA)
    vectors, queries = (df.where(dim == stats["length"]) for df in (vectors, queries))

    with scratch_work(spark, "neighbours") as path:
        missed = _exact_neighbours(vectors, _sample(queries, config.sample_queries), k)
        max_misses = int((1 - config.recall) * len(missed))
        top_k = create_single_partition_df(spark, [], _NEIGHBOURS_SCHEMA)
        for sweep in count():
            with scratch_work(spark, "sweep") as interim_path:
                positions = _compute_curve_positions(
                    vectors, queries, stats["norm"], config, config.seed + sweep
                )
                missed = _with_min_windows(missed, positions)
                required_window = (
                    missed["window"][max_misses].as_py() if len(missed) else 0
                )
                max_window = (sweep + 1) * config.window_step
                window = max(k + 1, config.min_window, min(required_window, max_window))
                logger.info(
                    "searching %d of %d vectors to either side", window, stats["rows"]
                )
                candidates = _search_windows(
                    vectors, queries, positions, stats["rows"], window, k, config
                )
                top_k = _rank_top_k(
                    _explode_candidates(candidates).unionByName(top_k.drop("rank")), k
                )
                if required_window <= window:
                    return overwrite_table(top_k, path)
                top_k = overwrite_table(top_k, interim_path)
                missed = missed.filter(pc.field("window") > window)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_zero = forall("embedding", lambda value: value == 0)
    return deduplicate_by_id(df, "vec_id", "embedding").where(is_finite & ~is_zero)


def _norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda norm, value: hypot(norm, value))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id")).limit(size).toArrow()


def _project_to_unit_sphere(points: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Divide points by ``max_norm`` and append a coordinate that gives each unit norm.

    For queries, ``max_norm`` is None and each point is divided by its own norm.
    """
    if max_norm is None:
        points = points / np.abs(points).max(axis=1, keepdims=True)
    scaled = points / (max_norm or np.linalg.norm(points, axis=1, keepdims=True))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_curve_positions(
    vectors: DataFrame,
    queries: DataFrame,
    max_norm: float,
    config: CurveSearchConfig,
    seed: int,
) -> DataFrame:
    """Return ``(curve, is_vector, vec_id, place)``, where ``place`` counts the preceding vectors."""
    sample = _project_to_unit_sphere(
        _to_matrix(_sample(vectors, config.sample_vectors)["embedding"]), max_norm
    )
    curves = fit_curves(sample, config.curves, config.dimensions, seed)

    def explode_curve_keys(df: DataFrame, is_vector: bool) -> DataFrame:
        @arrow_udf("array<long>")
        def curve_keys(embeddings: pa.Array) -> pa.Array:
            keys = curves.keys(
                _project_to_unit_sphere(
                    _to_matrix(embeddings), max_norm if is_vector else None
                )
            )
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * config.curves, keys.ravel()
            )

        keys = posexplode_outer(curve_keys("embedding")).alias("curve", "key")
        return df.select("vec_id", lit(is_vector).alias("is_vector"), keys)

    keys = materialize(
        explode_curve_keys(vectors, True).union(explode_curve_keys(queries, False)),
        "curve-keys",
    )
    order_cols = ["key", "is_vector", "vec_id"]
    vector_flag = col("is_vector").cast("long")
    partitioned = slice_evenly(keys, ["curve"], order_cols)
    running_counts = with_running(
        partitioned, ["curve"], order_cols, upto=RunningAggregate(vector_flag)
    )
    positions = running_counts.select(
        "curve", "is_vector", "vec_id", (col("upto") - vector_flag).alias("place")
    )
    return materialize(positions, "places")


def _select_query_positions(positions: DataFrame) -> DataFrame:
    query_positions = positions.where(~col("is_vector"))
    return query_positions.select(
        "curve", col("vec_id").alias("query_id"), col("place").alias("centre")
    )


def _exact_neighbours(vectors: DataFrame, query_sample: pa.Table, k: int) -> pa.Table:
    """Return the exact top ``k`` neighbours of each sampled query as ``(query_id, vec_id)``."""
    query_sample = query_sample.rename_columns(["query_id", "embedding"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_windows = [slice(None)] * len(query_sample)
            yield from _top_k_in_block(
                query_sample, pa.table(batch), full_windows, k
            ).to_batches()

    candidates = _explode_candidates(
        vectors.mapInArrow(brute_force_search, _CANDIDATES_SCHEMA)
    )
    return _rank_top_k(candidates, k).select("query_id", "vec_id").toArrow()


def _with_min_windows(neighbours: pa.Table, positions: DataFrame) -> pa.Table:
    """Add the smallest ``window`` that finds each sampled pair on any curve, sorted descending."""
    sampled_pairs = positions.sparkSession.createDataFrame(
        neighbours.select(["query_id", "vec_id"])
    )
    # At most sample_queries * k * curves rows are broadcast.
    neighbour_positions = positions.where("is_vector").join(
        broadcast(sampled_pairs), "vec_id"
    )
    pairs = _select_query_positions(positions).join(
        broadcast(neighbour_positions), ["query_id", "curve"]
    )
    offset = col("place") - col("centre")
    min_window = F.min(greatest(offset + 1, -offset)).alias("window")
    pair_windows = pairs.groupBy("query_id", "vec_id").agg(min_window)
    return pair_windows.toArrow().sort_by([("window", "descending")])


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    vector_count: int,
    window: int,
    k: int,
    config: CurveSearchConfig,
) -> DataFrame:
    """Search the blocks that overlap each query's windows, salting hot blocks to limit skew."""

    def get_block_id(position: Column) -> Column:
        clamped = greatest(lit(0), least(position, lit(vector_count - 1)))
        return floor(clamped / config.block_vectors)

    block_ids = sequence(
        get_block_id(col("centre") - window), get_block_id(col("centre") + window - 1)
    )
    query_blocks = _select_query_positions(positions).withColumn(
        "block", explode(block_ids)
    )
    num_replicas = ceil(F.count("*") / config.block_queries).alias("copies")
    replica_counts = query_blocks.groupBy("curve", "block").agg(num_replicas)
    salted_queries = (
        join_lookup(query_blocks, replica_counts, ["curve", "block"])
        .withColumn("copy", pmod(xxhash64("query_id"), "copies"))
        .join(queries.withColumnRenamed("vec_id", "query_id"), "query_id")
    )
    vector_blocks = positions.where("is_vector").withColumn(
        "block", get_block_id(col("place"))
    )
    vector_blocks = (
        join_lookup(vector_blocks, replica_counts, ["curve", "block"], "inner")
        .join(vectors, "vec_id")
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    )

    def rerank(group: pa.Table) -> pa.Table:
        query_rows = group.filter(group["query_id"].is_valid())
        block = group.filter(group["vec_id"].is_valid()).sort_by("place")
        centres = query_rows["centre"].to_numpy() - block["place"][0].as_py()
        windows = [
            slice(max(centre - window, 0), centre + window)
            for centre in centres.tolist()
        ]
        return _top_k_in_block(query_rows, block, windows, k)

    combined = salted_queries.unionByName(vector_blocks, allowMissingColumns=True).drop(
        "copies", "is_vector"
    )
    return combined.groupBy("curve", "block", "copy").applyInArrow(
        rerank, _CANDIDATES_SCHEMA
    )


def _top_k_in_block(
    queries: pa.Table, block: pa.Table, windows: list[slice], k: int
) -> pa.Table:
    """Return the top ``k`` vectors for each query within its window of the block.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates.
    Scores are then recomputed per pair so that identical vectors tie regardless of position.
    """
    query_matrix = _to_matrix(queries["embedding"])
    vector_matrix = _to_matrix(block["embedding"])
    query_ids = queries["query_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    tolerances = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vector_matrix).max()
    top_ids, top_scores = [], []
    for query_id, query, approx_scores, window, tolerance in zip(
        query_ids, query_matrix, query_matrix @ vector_matrix.T, windows, tolerances
    ):
        approx_scores = approx_scores[window]
        ids = vec_ids[window]
        cutoff_index = max(len(approx_scores) - k - 1, 0)
        shortlist = np.flatnonzero(
            approx_scores
            >= np.partition(approx_scores, cutoff_index)[cutoff_index] - tolerance
        )
        shortlist = shortlist[ids[shortlist] != query_id]
        scores = (vector_matrix[window][shortlist] * query).sum(axis=1)
        top_indices = np.lexsort((ids[shortlist], -scores))[:k]
        top_ids.append(ids[shortlist[top_indices]])
        top_scores.append(scores[top_indices])
    fields = map(np.concatenate, (top_ids, top_scores))
    candidates = pa.StructArray.from_arrays(list(fields), names=["vec_id", "score"])
    candidate_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, top_ids))), candidates
    )
    return pa.table({"query_id": query_ids, "found": candidate_lists})


def _explode_candidates(candidate_lists: DataFrame) -> DataFrame:
    return candidate_lists.select("query_id", inline("found"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query, deduplicating vectors found on multiple curves."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(rank_window).alias("rank")
    ranked = candidates.select("query_id", rank, "vec_id", "score")
    return ranked.where(col("rank") <= k).distinct()
