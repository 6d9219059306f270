"""Histogram-based gradient boosting for tables too large to cache as row objects.

MLlib caches several objects per row and scans them all for each level of each tree. This module
caches one byte per feature instead. For each level, Spark aggregates the residuals by node, feature
and bin, and only those histograms are collected to the driver.

Binning, subsampling and loss match ``GBTClassifier``, so the trees are the same. The exception is
tie-breaking: of splits with equal gain the first is always chosen, whereas MLlib's choice depends
on rounding errors.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, rand, shiftleft, when

from txrisk.functions.values import with_optimizer_barrier, quoted

# Pickle by value so that the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SAMPLE_ROWS = 10_000
_BATCHES_PER_BLOCK = 16
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_000_000

# Searches over more edges get an optimizer barrier to keep generated methods small enough to compile.
_MAX_INLINE_EDGES = 2

# Features share a joint histogram as long as the product of their bin counts is within this limit.
_MAX_JOINT_BINS = 2048

# Above this many tasks, partial histograms are merged on the executors first.
_DIRECT_TASKS = 32

# The relative tolerance for tied gains, and the threshold below which a gain is rounding error.
_GAIN_TOLERANCE = 1e-10
_MIN_GAIN = 1e-20


class FittedNode(NamedTuple):
    """The count, sum and sum of squares of a node's residuals, and its split if it has one."""

    moments: np.ndarray
    feature_no: int | None = None
    last_left_bin: int = 0
    threshold: float = 0.0
    gain: float = 0.0

    @property
    def value(self) -> float:
        """The mean residual."""
        return float(self.moments[1] / self.moments[0])


class FittedTree(NamedTuple):
    """A weighted tree whose root is node 1. The children of node n are 2n and 2n + 1."""

    weight: float
    nodes: dict[int, FittedNode]

    def leaves_of(self, block: np.ndarray) -> np.ndarray:
        """Return the leaf node id for each record."""
        id_type = np.min_scalar_type(max(self.nodes)).type

        def traverse(node_id: int) -> np.ndarray:
            node = self.nodes[node_id]
            if node.feature_no is None:
                return id_type(node_id)
            left = traverse(2 * node_id)
            right = traverse(2 * node_id + 1)
            goes_right = (block[node.feature_no] > node.last_left_bin).view(np.uint8)
            # Branchless equivalent of ``np.where``.
            return left ^ goes_right * (left ^ right)

        return np.broadcast_to(traverse(1), block.shape[1])

    def outputs_of(self, block: np.ndarray) -> np.ndarray:
        """Return the tree's weighted contribution to each record's margin."""
        outputs = np.zeros(max(self.nodes) + 1)
        outputs[list(self.nodes)] = [
            self.weight * node.value for node in self.nodes.values()
        ]
        return outputs.take(self.leaves_of(block))


class PackedBins(NamedTuple):
    """Cached blocks of binned records and the bin edges of each feature."""

    blocks: RDD
    edges: list[np.ndarray]


@contextmanager
def packed(
    rows: DataFrame, row_count: int, features: Sequence[str], settings: GBTClassifier
) -> Iterator[PackedBins]:
    """Bin, pack and persist the rows for the duration of a ``with`` block. Features must be finite.

    As in MLlib, subsampling depends on the partitioning and the row order within each partition.
    """
    edges = _compute_bin_edges(rows.select(*features), row_count, settings)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(row_count / _MAX_ROWS_PER_TASK / n_cores)
    n_partitions = min(n_waves * n_cores, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    blocks = _pack_blocks(rows, features, edges, settings, n_partitions)
    # The blocks are already bytes; serialised storage would decompress them on every pass.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield PackedBins(blocks, edges)
    finally:
        blocks.unpersist()


def fit_boosted_trees(rows: PackedBins, settings: GBTClassifier) -> list[FittedTree]:
    """Fit trees on the packed rows. Only depth and step size may differ from the packing settings."""
    trees = []
    for tree_no in range(settings.getMaxIter()):
        weight = settings.getStepSize() if tree_no else 1.0
        trees.append(
            _fit_next_tree(
                rows.blocks, rows.edges, trees, weight, settings.getMaxDepth()
            )
        )
    return trees


def _compute_bin_edges(
    df: DataFrame, row_count: int, settings: GBTClassifier
) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each column."""
    spark = df.sparkSession
    bins = settings.getMaxBins()
    fraction = min(1.0, max(bins**2, _EDGE_SAMPLE_ROWS) / row_count)
    # ``DataFrame.sample`` would select different rows from those MLlib uses to compute its edges.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        settings.getSeed()
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )
    return [
        _compute_column_edges(column.to_numpy(), fraction * row_count, bins)
        for column in sample.toArrow()
    ]


def _compute_column_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Place edges midway between values. Any shortfall from ``expected_size`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * counts.sum():
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    edges = []
    target = expected_size / bins
    cumulative_counts = np.cumsum(counts)
    for midpoint, count_before, count_after in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count_before - target) < abs(count_after - target):
            edges.append(midpoint)
            target += expected_size / bins
    return np.array(edges)


def _pack_blocks(
    rows: DataFrame,
    features: Sequence[str],
    edges: list[np.ndarray],
    settings: GBTClassifier,
    n_partitions: int,
) -> RDD:
    """Build byte matrices with one column per record: its bins, label and a subsample bit per tree."""
    words = _pack_into_words(rows, features, edges, settings)
    record_size = 8 * len(words.columns)

    def to_byte_matrix(batch: pa.RecordBatch) -> np.ndarray:
        records = np.column_stack([column.to_numpy() for column in batch.columns])
        return np.ascontiguousarray(records.astype("<i8", copy=False).view(np.uint8).T)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = map(to_byte_matrix, batches)
        while parts := list(islice(matrices, _BATCHES_PER_BLOCK)):
            yield pa.record_batch({"block": [np.hstack(parts).tobytes()]})

    blocks = words.mapInArrow(pack, "block binary").repartition(n_partitions)
    return blocks.rdd.map(
        lambda row: np.frombuffer(row["block"], np.uint8).reshape(record_size, -1)
    )


def _pack_into_words(
    rows: DataFrame,
    features: Sequence[str],
    edges: list[np.ndarray],
    settings: GBTClassifier,
) -> DataFrame:
    """Pack each record's bins, label and subsample bits into little-endian 64-bit words.

    Spark serialises rows to Python field by field, so a few words are much cheaper to transfer than
    the original columns.
    """
    seed = settings.getSeed()
    subsampling_rate = settings.getSubsamplingRate()
    bits = [
        when(rand(seed + tree_no + 1) < subsampling_rate, 1 << tree_no % 8).otherwise(0)
        for tree_no in range(settings.getMaxIter())
    ]
    byte_columns = []
    for name, feature_edges in zip(features, edges):
        bin_no = expr(_bin_sql(quoted(name), feature_edges.tolist()))
        needs_barrier = len(feature_edges) > _MAX_INLINE_EDGES
        rows = rows.withColumn(
            name, with_optimizer_barrier(bin_no) if needs_barrier else bin_no
        )
        byte_columns.append(col(quoted(name)))
    byte_columns += [
        col(settings.getLabelCol()),
        *(reduce(add, byte) for byte in _chunk_by_eight(bits)),
    ]
    shifted = [
        shiftleft(column.cast("long"), i % 8 * 8)
        for i, column in enumerate(byte_columns)
    ]
    words = (
        reduce(lambda low, high: low.bitwiseOR(high), word)
        for word in _chunk_by_eight(shifted)
    )
    return rows.select(*(word.alias(f"word_{i}") for i, word in enumerate(words)))


def _bin_sql(column: str, edges: list[float], first_bin: int = 0) -> str:
    """Build a SQL binary search that returns the number of edges below the column's value."""
    if not edges:
        return str(first_bin)
    middle = len(edges) // 2
    lower = _bin_sql(column, edges[:middle], first_bin)
    upper = _bin_sql(column, edges[middle + 1 :], first_bin + middle + 1)
    return f"IF({column} <= double('{edges[middle]}'), {lower}, {upper})"


def _chunk_by_eight(columns: list[Column]) -> list[list[Column]]:
    return [columns[start : start + 8] for start in range(0, len(columns), 8)]


def _fit_next_tree(
    blocks: RDD,
    edges: list[np.ndarray],
    previous_trees: list[FittedTree],
    weight: float,
    max_depth: int,
) -> FittedTree:
    """Fit a tree to the residuals of the previous trees, in one pass per level.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling's histogram is
    derived from the parent's.
    """
    tree = FittedTree(weight, {1: FittedNode(np.zeros(3))})
    level_hists = _sums(blocks, edges, previous_trees, tree, [1])
    tree.nodes[1] = FittedNode(level_hists[1][0].sum(axis=0))
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node_id, hist in level_hists.items():
            if split := _find_best_split(hist, edges):
                tree.nodes[node_id], left, right = split
                tree.nodes.update({2 * node_id: left, 2 * node_id + 1: right})
                smaller_children.append(
                    2 * node_id + int(right.moments[0] < left.moments[0])
                )
        if not smaller_children or depth == max_depth:
            break
        child_hists = _sums(blocks, edges, previous_trees, tree, smaller_children)
        level_hists = child_hists | {
            i ^ 1: level_hists[i // 2] - hist for i, hist in child_hists.items()
        }
    return tree


def _sums(
    blocks: RDD,
    edges: list[np.ndarray],
    previous_trees: list[FittedTree],
    tree: FittedTree,
    leaves: list[int],
) -> dict[int, np.ndarray]:
    """Aggregate residual moments by feature and bin for the given leaves of a partial tree."""
    label_index = len(edges)
    bin_counts = [len(feature_edges) + 1 for feature_edges in edges]
    byte_no, bit_no = divmod(len(previous_trees), 8)
    node_to_index = np.zeros(max(tree.nodes) + 1, np.int32)
    node_to_index[leaves] = range(len(leaves))

    def aggregate_partition(partition: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        hists = np.zeros((len(leaves), len(bin_counts), max(bin_counts), 3))
        for block in partition:
            leaf_ids = tree.leaves_of(block)
            in_subsample = (block[label_index + 1 + byte_no] & (1 << bit_no)) > 0
            selected = np.flatnonzero(
                in_subsample & np.any([leaf_ids == leaf for leaf in leaves], axis=0)
            )
            block = block.take(selected, axis=1)
            leaf_indices = node_to_index.take(leaf_ids[selected])
            residuals = _compute_residuals(
                block, 2.0 * block[label_index] - 1, previous_trees
            )
            _accumulate_moments(hists, block, bin_counts, leaf_indices, residuals)
        yield hists

    depth = 1 if blocks.getNumPartitions() <= _DIRECT_TASKS else 2
    return dict(
        zip(leaves, blocks.mapPartitions(aggregate_partition).treeReduce(add, depth))
    )


def _accumulate_moments(
    hists: np.ndarray,
    block: np.ndarray,
    bin_counts: list[int],
    leaf_indices: np.ndarray,
    residuals: np.ndarray,
) -> None:
    """Add residual moments to ``hists`` in place, using joint histograms to avoid a scan per feature."""
    powers = None, residuals, residuals**2
    for group in _group_features(bin_counts):
        flat_indices, shape = leaf_indices, (
            len(hists),
            *(bin_counts[i] for i in group),
        )
        for i in group:
            flat_indices = flat_indices * bin_counts[i] + block[i]
        flat_indices = flat_indices.astype(np.intp)
        joint_hist = np.stack(
            [np.bincount(flat_indices, power, math.prod(shape)) for power in powers]
        )
        for i in group:
            joint_hist = joint_hist.reshape(3, len(hists), bin_counts[i], -1)
            hists[:, i, : bin_counts[i]] += joint_hist.sum(axis=3).transpose(1, 2, 0)
            joint_hist = joint_hist.sum(axis=2)


def _group_features(bin_counts: list[int]) -> list[list[int]]:
    groups = []
    for feature_no in sorted(
        range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        for group in groups:
            if (
                math.prod(bin_counts[i] for i in group) * bin_counts[feature_no]
                <= _MAX_JOINT_BINS
            ):
                group.insert(0, feature_no)
                break
        else:
            groups.append([feature_no])
    return groups


def _compute_residuals(
    block: np.ndarray, labels: np.ndarray, trees: list[FittedTree]
) -> np.ndarray:
    """Return the -1/+1 labels for the first tree, or the negative log-loss gradient for later ones."""
    if not trees:
        return labels
    margins = np.zeros(len(labels))
    for tree in trees:
        margins += tree.outputs_of(block)
    return 4 * labels / (1 + np.exp(2 * labels * margins))


def _find_best_split(
    hist: np.ndarray, edges: list[np.ndarray]
) -> tuple[FittedNode, ...] | None:
    """Return the split that reduces variance most and its two leaves, or None if none reduces it."""
    left = hist.cumsum(axis=1)
    total = left[:, -1:]
    right = total - left
    left_mean, right_mean = (
        side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
    )
    gains = (
        left[..., 0] * right[..., 0] * ((left_mean - right_mean) / total[..., 0]) ** 2
    )
    if gains.max() < _MIN_GAIN:
        return None
    feature_no, bin_no = np.argwhere(gains >= gains.max() * (1 - _GAIN_TOLERANCE))[
        0
    ].tolist()
    best = (feature_no, bin_no)
    threshold = float(edges[feature_no][bin_no])
    split = FittedNode(
        total[feature_no, 0], feature_no, bin_no, threshold, float(gains[best])
    )
    return split, FittedNode(left[best]), FittedNode(right[best])
