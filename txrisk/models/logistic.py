"""Logistic regression for datasets too large to cache in memory as vectors.

MLlib vectorises every row twice, caches 120 bytes per row and makes about 25 passes. This module
caches columnar blocks with bit-packed flags. Spark aggregates the Hessian of the loss along with
its gradient, so Newton's method needs only a few passes.

The loss and regularisation match ``LogisticRegression``, so both converge to the same minimum.
"""

import pickle
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A relative loss increase up to this size is treated as rounding error.
_LOSS_TOLERANCE = 1e-12

# As in MLlib, a gradient norm below this counts as converged regardless of the tolerance setting.
_GRADIENT_TOLERANCE = 1e-8


class PackedColumns(NamedTuple):
    """Cached blocks of features, label and weight, with the weighted statistics of each feature."""

    blocks: RDD
    total_weight: float
    mean: np.ndarray
    std: np.ndarray


@contextmanager
def packed(
    rows: DataFrame, features: Sequence[str], settings: LogisticRegression
) -> Iterator[PackedColumns]:
    """Cache the rows as packed columnar blocks until the context exits. Features must be finite."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch[0].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            yield pa.record_batch(
                {"block": [pickle.dumps(list(map(_pack_column, columns)))]}
            )

    values = rows.select(
        array(*features, settings.getLabelCol(), settings.getWeightCol())
    )
    blocks = (
        values.toDF("values")
        .mapInArrow(pack_batches, "block binary")
        .rdd.map(lambda row: row[0])
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        weight_sum, weight_sq_sum, mean, m2 = blocks.map(_compute_moments).reduce(
            _merge_moments
        )
        std = np.sqrt(m2 / (weight_sum - weight_sq_sum / weight_sum))
        yield PackedColumns(blocks, weight_sum, mean, std)
    finally:
        blocks.unpersist()


def fit_logistic_regression(
    rows: PackedColumns, settings: LogisticRegression
) -> tuple[float, np.ndarray]:
    """Fit the intercept and coefficients using the hyperparameters in ``settings``.

    Constant features get a coefficient of 0.
    """
    mean = rows.mean
    # The parameters, and hence the L2 penalty, apply to features scaled to unit weighted variance.
    scale = np.append(
        np.divide(1, rows.std, out=np.zeros_like(mean), where=rows.std > 0), 1
    )
    penalty = np.append(np.full_like(mean, settings.getRegParam()), 0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        block_sums = rows.blocks.map(
            lambda block: _compute_loss_and_derivatives(block, mean, params * scale)
        )
        loss, gradient, hessian = (
            total / rows.total_weight for total in block_sums.reduce(_add_elementwise)
        )
        return (
            loss + penalty @ params**2 / 2,
            gradient * scale + penalty * params,
            hessian * scale * scale[:, None] + np.diag(penalty),
        )

    params = np.zeros_like(scale)
    loss, gradient, hessian = objective(params)
    for _ in range(settings.getMaxIter()):
        if np.linalg.norm(gradient) <= max(
            settings.getTol() * loss, _GRADIENT_TOLERANCE
        ):
            break
        step = np.linalg.lstsq(hessian, -gradient, rcond=None)[0]
        while (candidate := objective(params + step))[0] > loss * (1 + _LOSS_TOLERANCE):
            step /= 2
        params, (loss, gradient, hessian) = params + step, candidate
    coefficients = (params * scale)[:-1]
    return float(params[-1] - coefficients @ mean), coefficients


def _pack_column(values: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, int]:
    """Return (values, bitmap, row count), bit-packing columns with at most two distinct values."""
    bounds = np.array([values.min(), values.max()])
    is_max = values == bounds[1]
    if (is_max | (values == bounds[0])).all():
        return bounds, np.packbits(is_max), len(values)
    return values, None, len(values)


def _unpack_block(block: bytes) -> np.ndarray:
    """Decode a block into a matrix with one column per record: features, label and weight."""
    columns = pickle.loads(block)
    matrix = np.empty((len(columns), columns[0][2]))
    for row, (values, bits, count) in zip(matrix, columns):
        row[:] = (
            values if bits is None else values.take(np.unpackbits(bits, count=count))
        )
    return matrix


def _compute_moments(block: bytes) -> tuple:
    """Return the weight sum, squared weight sum, and each feature's weighted mean and M2.

    M2 is the weighted sum of squared deviations from the mean.
    """
    matrix = _unpack_block(block)
    features, weights = matrix[:-2], matrix[-1]
    # Shift by the first value so that a constant feature has a variance of exactly 0.
    shift = features[:, 0].copy()
    features -= shift[:, None]
    mean = features @ weights / weights.sum()
    features -= mean[:, None]
    return weights.sum(), weights @ weights, shift + mean, features**2 @ weights


def _merge_moments(first: tuple, second: tuple) -> tuple:
    weight_sum, weight_sq_sum, _, m2 = _add_elementwise(first, second)
    delta = second[2] - first[2]
    fraction = second[0] / weight_sum
    return (
        weight_sum,
        weight_sq_sum,
        first[2] + delta * fraction,
        m2 + delta**2 * first[0] * fraction,
    )


def _compute_loss_and_derivatives(
    block: bytes, mean: np.ndarray, params: np.ndarray
) -> tuple:
    """Return a block's weighted loss, gradient and Hessian.

    ``params`` holds the coefficients of the centred features, followed by the intercept.
    """
    matrix = _unpack_block(block)
    inputs = matrix[:-1]
    labels = matrix[-2].copy()
    weights = matrix[-1]
    inputs[:-1] -= mean[:, None]
    inputs[-1] = 1
    log_odds = params @ inputs
    negative_class_losses = np.maximum(log_odds, 0) + np.log1p(
        np.exp(-np.abs(log_odds))
    )
    probabilities = np.exp(log_odds - negative_class_losses)
    gradient = inputs @ (weights * (probabilities - labels))
    inputs *= np.sqrt(weights * probabilities * (1 - probabilities))
    return (
        weights @ (negative_class_losses - labels * log_odds),
        gradient,
        inputs @ inputs.T,
    )


def _add_elementwise(first: tuple, second: tuple) -> tuple:
    return tuple(left + right for left, right in zip(first, second))
