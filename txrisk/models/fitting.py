"""Train model releases. Their models can also be saved as MLlib pipeline stages."""

import math
from collections import ChainMap, defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, floor, lit, try_divide, when

from txrisk.concurrency import map_concurrently
from txrisk.functions.draws import DEFAULT_SEED, is_sampled, hash_uniform
from txrisk.functions.values import is_fraud, is_labelled
from txrisk.models import boosting, logistic, mllib
from txrisk.models.linear import LinearModel
from txrisk.models.releases import LINEAR, TREES, Release
from txrisk.models.scaler import SCALED_COLUMNS, Scaler
from txrisk.models.trees import TreeEnsemble
from txrisk.schemas import FEATURES
from txrisk.sources.folders import new_work_folder, temporary_work
from txrisk.sources.tables import cached

TRAINING_SHARE = 0.8

# Training runs dozens of jobs over the same rows, so avoid very small or very large partitions.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_SMALL_TASKS = 32

# MLlib creates several objects per row, so above this count rows are packed into bytes instead.
MAX_UNPACKED_ROWS = 400_000


class MissingClassError(ValueError):
    """Raised when a training or test set does not contain both classes."""


def split_random_value(key: str) -> Column:
    """Return the hash-based uniform value that determines a record's train/test split and fold."""
    return hash_uniform(key, "split")


def is_training(key: str) -> Column:
    """Return whether a record is in the training set, based only on its key."""
    return is_sampled(key, "split", TRAINING_SHARE)


def fold_no(key: str, n_folds: int) -> Column:
    """Return a record's zero-based fold index."""
    return floor(split_random_value(key) * n_folds).cast("int")


@dataclass(frozen=True)
class ClassCounts:
    """Total, labelled and fraud record counts."""

    total: int
    labelled: int
    frauds: int

    @classmethod
    def of(cls, records: DataFrame) -> "ClassCounts":
        """Compute the counts in a single pass."""
        return cls(*records.agg(cls.aggregate()).first()[0])

    @staticmethod
    def aggregate(condition: Column | None = None) -> Column:
        """Return the three counts, optionally filtered, as a column to use with other aggregates."""
        condition = lit(True) if condition is None else condition
        return array(
            *map(
                count_if, (condition, condition & is_labelled(), condition & is_fraud())
            )
        )

    @property
    def prior(self) -> float:
        """The fraud rate over all records, including unlabelled ones."""
        return self.frauds / self.total if self.total else 0.0

    @property
    def has_both(self) -> bool:
        """Whether the labelled records include both fraud and non-fraud."""
        return 0 < self.frauds < self.labelled

    def require_both(self, description: str) -> None:
        """Raise ``MissingClassError`` unless both classes are present."""
        if not self.has_both:
            raise MissingClassError(
                f"{description} must hold both classes, "
                f"but {self.frauds} of {self.labelled} labelled records are frauds"
            )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing statistics computed before training: the scaler and the overall fraud rate."""

    scaler: Scaler
    prior: float

    @classmethod
    def fit(cls, records: DataFrame) -> "Preparation":
        """Compute the statistics in a single pass over all records, including unlabelled ones."""
        moments, counts = records.agg(Scaler.moments(), ClassCounts.aggregate()).first()
        return cls(Scaler.from_moments(moments), ClassCounts(*counts).prior)

    def transform(self, records: DataFrame) -> DataFrame:
        """Return the labelled records, standardised, with a ``class_weight`` of 1 / prior for frauds."""
        weight = when(is_fraud(), try_divide(lit(1.0), lit(self.prior))).otherwise(1.0)
        scaled = self.scaler.transform(records.where(is_labelled()))
        return scaled.withColumn("class_weight", weight)


@dataclass(frozen=True)
class LinearLearner:
    """Class-weighted logistic regression with an intercept and an L2 penalty."""

    kind: ClassVar[str] = LINEAR

    l2_strength: float = 0.01
    max_iterations: int = 30
    tolerance: float = 1e-6

    @property
    def packing(self) -> tuple:
        """The grouping key for learners that can share packed rows."""
        return (self.kind,)

    def pack(self, prepared: DataFrame, row_count: int) -> AbstractContextManager:
        """Cache the output of ``Preparation.transform`` in the packed format that ``fit`` accepts."""
        return logistic.packed(
            prepared, list(SCALED_COLUMNS.values()), self._settings()
        )

    def fit(
        self,
        prepared: DataFrame,
        stage_path: str | None = None,
        packed: logistic.PackedColumns | None = None,
    ) -> LinearModel:
        """Fit on the prepared or packed rows, and save the MLlib stage to ``stage_path`` if given."""
        estimator = self._settings()
        if packed is None:
            model = estimator.fit(_assemble_vectors(prepared))
        else:
            model = mllib.build_linear_stage(
                *logistic.fit_logistic_regression(packed, estimator), estimator
            )
        if stage_path:
            model.write().overwrite().save(stage_path)
        return mllib.convert_linear(model)

    def _settings(self) -> LogisticRegression:
        return LogisticRegression(
            labelCol="is_fraud",
            weightCol="class_weight",
            regParam=self.l2_strength,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class TreeLearner:
    """Unweighted gradient-boosted trees with logistic loss."""

    kind: ClassVar[str] = TREES

    tree_count: int = 15
    max_depth: int = 5
    step_size: float = 0.1
    row_subsample: float = 0.8
    bins: int = 32
    seed: int = DEFAULT_SEED

    @property
    def packing(self) -> tuple:
        """The grouping key for learners that can share packed rows."""
        return self.kind, self.tree_count, self.row_subsample, self.bins, self.seed

    def pack(self, prepared: DataFrame, row_count: int) -> AbstractContextManager:
        """Cache the output of ``Preparation.transform`` in the packed format that ``fit`` accepts."""
        return boosting.packed(
            prepared, row_count, list(SCALED_COLUMNS.values()), self._settings()
        )

    def fit(
        self,
        prepared: DataFrame,
        stage_path: str | None = None,
        packed: boosting.PackedBins | None = None,
    ) -> TreeEnsemble:
        """Fit on the prepared or packed rows, and save the MLlib stage to ``stage_path`` if given."""
        spark = prepared.sparkSession
        estimator = self._settings()
        if packed is None:
            model = estimator.fit(_assemble_vectors(prepared))
        else:
            model = mllib.build_tree_stage(
                spark, boosting.fit_boosted_trees(packed, estimator), estimator
            )
        # MLlib exposes the tree nodes only through the saved model.
        with temporary_work(spark):
            path = stage_path or new_work_folder(spark, "trees")
            model.write().overwrite().save(path)
            return mllib.load_trees(spark, path, model.treeWeights)

    def _settings(self) -> GBTClassifier:
        return GBTClassifier(
            labelCol="is_fraud",
            maxIter=self.tree_count,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.row_subsample,
            maxBins=self.bins,
            seed=self.seed,
        )


Learners = Mapping[str, LinearLearner | TreeLearner]

BOTH_MODELS: Learners = {LINEAR: LinearLearner(), TREES: TreeLearner()}
TREES_ONLY: Learners = {TREES: TreeLearner()}


def fit_release(
    records: DataFrame,
    key: str,
    learners: Learners = BOTH_MODELS,
    train_filter: Column | None = None,
    stages_path: str | None = None,
) -> Release:
    """Fit every learner on the labelled records, optionally restricted by ``train_filter``.

    The scaler and fraud rate are computed in a single pass over all ``records``. Rows are
    partitioned and sorted by their unique ``key``, so subsampling is deterministic across clusters,
    reruns and recomputed partitions. ``stages_path`` is an output folder for native MLlib stages.
    """
    train_filter = (
        is_labelled() if train_filter is None else train_filter & is_labelled()
    )
    aggregates = (
        Scaler.moments(),
        ClassCounts.aggregate(),
        ClassCounts.aggregate(train_filter),
    )
    moments, overall_counts, train_counts = records.agg(*aggregates).first()
    counts = ClassCounts(*train_counts)
    counts.require_both("the training records")
    preparation = Preparation(
        Scaler.from_moments(moments), ClassCounts(*overall_counts).prior
    )

    partitioned = records.where(train_filter).repartition(
        _task_count(counts.labelled), key
    )
    spark = records.sparkSession
    with cached(
        partitioned.sortWithinPartitions(key).select("is_fraud", *FEATURES)
    ) as train_df:
        prepared = preparation.transform(train_df)
        learner_groups = defaultdict(dict)
        for name, learner in learners.items():
            learner_groups[learner.packing][name] = learner
        steps = [
            partial(_fit_learner_group, group, prepared, counts.labelled, stages_path)
            for group in learner_groups.values()
        ]
        if stages_path:
            steps.append(
                partial(
                    mllib.save_scaling_stages, spark, preparation.scaler, stages_path
                )
            )
        fitted = ChainMap(
            *map_concurrently(spark, lambda step: step(), steps)[: len(learner_groups)]
        )
    models = {name: fitted[name] for name in learners}
    return Release(preparation.scaler, models, train_rows=counts.labelled)


def _fit_learner_group(
    learners: Learners, prepared: DataFrame, row_count: int, stages_path: str | None
) -> dict[str, LinearModel | TreeEnsemble]:
    """Fit learners with the same ``packing`` key concurrently, packing a large table only once."""
    first_learner = next(iter(learners.values()))
    is_large = row_count > MAX_UNPACKED_ROWS
    with (
        first_learner.pack(prepared, row_count) if is_large else nullcontext()
    ) as packed:

        def fit(name: str) -> LinearModel | TreeEnsemble:
            return learners[name].fit(
                prepared, stages_path and f"{stages_path}/{name}", packed
            )

        return dict(
            zip(learners, map_concurrently(prepared.sparkSession, fit, learners))
        )


def _assemble_vectors(prepared: DataFrame) -> DataFrame:
    features = array_to_vector(array(*SCALED_COLUMNS.values())).alias("features")
    return prepared.select(features, "is_fraud", "class_weight")


def _task_count(row_count: int) -> int:
    """Return the partition count. MLlib seeds subsampling per partition, so use only the row count."""
    n_small_tasks = min(_MAX_SMALL_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    return max(n_small_tasks, math.ceil(row_count / _MAX_ROWS_PER_TASK))
