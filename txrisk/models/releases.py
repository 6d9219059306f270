"""Model releases: a scaler together with the models fitted on its output.

The registry is a Parquet table with one row per release. Each release is a single row in a single
file, so it becomes visible to readers atomically.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from txrisk.functions.values import as_column, flag
from txrisk.models.linear import LinearModel
from txrisk.models.scaler import SCALED_COLUMNS, SERVING_EPSILON, Scaler
from txrisk.models.trees import Node, Tree, TreeEnsemble
from txrisk.schemas import SAVED_MODELS
from txrisk.sources.folders import exists
from txrisk.sources.tables import create_single_partition_df, get_table_path

LINEAR = "lr"
TREES = "gbt"

DECISION_THRESHOLD = 0.5


def apply_threshold(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return flag(as_column(probability) > threshold)


@dataclass(frozen=True)
class Release:
    """A scaler and its models, keyed by kind. A higher ``model_id`` means a newer release.

    ``train_rows`` is only available right after fitting and is not persisted.
    """

    scaler: Scaler
    models: Mapping[str, LinearModel | TreeEnsemble]
    model_id: int = 1
    train_rows: int | None = field(default=None, compare=False)

    def score(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str] | None = None,
        lenient: bool = False,
    ) -> DataFrame:
        """Add probabilities to a batch or streaming DataFrame with the 13 features (no shuffle).

        ``output_cols`` maps model kinds to column names and defaults to ``<kind>_probability`` for
        every model. ``lenient`` scales as the request service does; see ``Scaler.transform``.
        """
        output_cols = output_cols or {
            kind: f"{kind}_probability" for kind in self.models
        }
        scaled_df = self.scaler.transform(df, SERVING_EPSILON if lenient else 0.0)
        for kind, col_name in output_cols.items():
            if kind not in self.models:
                raise ValueError(f"release {self.model_id} has no '{kind}' model")
            scaled_df = self.models[kind].with_probability(scaled_df, col_name)
        return scaled_df.drop(*SCALED_COLUMNS.values())

    def score_by_kind(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per input row and ``model_kind``, with ``keep_cols`` and ``probability``."""
        scored_df = self.score(
            df, {kind: f"_score_{i}" for i, kind in enumerate(self.models)}
        )
        scores = [
            struct(
                lit(kind).alias("model_kind"), col(f"_score_{i}").alias("probability")
            )
            for i, kind in enumerate(self.models)
        ]
        return scored_df.select(*keep_cols, inline(array(*scores)))

    def decide(
        self,
        df: DataFrame,
        lenient: bool = False,
        threshold: float = DECISION_THRESHOLD,
    ) -> DataFrame:
        """Add ``fraud_probability`` and the thresholded ``predicted_fraud`` label.

        Uses the tree ensemble if the release has one, otherwise the linear model.
        """
        kind = TREES if TREES in self.models else LINEAR
        scored_df = self.score(df, {kind: "fraud_probability"}, lenient)
        return scored_df.withColumn(
            "predicted_fraud", apply_threshold("fraud_probability", threshold)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the release to a single-row DataFrame with the registry schema."""
        row = {
            "model_id": self.model_id,
            "saved_at": datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
            "scaler_json": self.scaler.to_json(),
        }
        if linear := self.models.get(LINEAR):
            row["lr_intercept"] = linear.intercept
            row["lr_coefficients"] = [
                {"feature": name, "coefficient": value}
                for name, value in linear.coefficients.items()
            ]
        if ensemble := self.models.get(TREES):
            row["trees"] = [
                {
                    "tree_weight": tree.weight,
                    "nodes": list(map(asdict, tree.nodes.values())),
                }
                for tree in ensemble.trees
            ]
        return create_single_partition_df(spark, [row], SAVED_MODELS)

    @classmethod
    def from_row(cls, row: Row) -> "Release":
        """Deserialise a release from a registry row."""
        models = {}
        if row["lr_coefficients"] is not None:
            coefficients = {
                term["feature"]: term["coefficient"] for term in row["lr_coefficients"]
            }
            models[LINEAR] = LinearModel(row["lr_intercept"], coefficients)
        if row["trees"] is not None:
            models[TREES] = TreeEnsemble(tuple(map(_tree_from_row, row["trees"])))
        return cls(Scaler.from_json(row["scaler_json"]), models, row["model_id"])


def score_by_model(
    releases: Sequence[Release], df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Score with several releases in one pass, like ``Release.score_by_kind`` plus ``model_id``."""
    stack_rows = []
    for i, release in enumerate(releases):
        df = release.score(df, {kind: f"_{kind}_{i}" for kind in release.models})
        stack_rows += [
            f"{release.model_id}L, '{kind}', _{kind}_{i}" for kind in release.models
        ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (model_id, model_kind, probability)"
    return df.selectExpr(*keep_cols, stack_expr)


class Registry:
    """A model registry stored at a path. The latest MLlib stages are under ``stages_path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.stages_path = f"{path}/_stages"

    @classmethod
    def in_data_dir(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """Return the registry backed by the ``saved_models`` table in ``data_dir``."""
        return cls(spark, get_table_path(data_dir, "saved_models"))

    def newest(self) -> Release:
        """Return the release with the highest ``model_id``."""
        row = self.table().orderBy(desc("model_id")).first()
        if row is None:
            raise LookupError(f"no release has been saved in {self.path}")
        return Release.from_row(row)

    def release(self, model_id: int) -> Release:
        """Return the release with the given id."""
        row = self.table().where(col("model_id") == model_id).first()
        if row is None:
            raise LookupError(f"{self.path} holds no release {model_id}")
        return Release.from_row(row)

    def releases(self) -> list[Release]:
        """Collect all releases to the driver, oldest first. Each takes tens of kilobytes."""
        return sorted(
            map(Release.from_row, self.table().collect()), key=lambda r: r.model_id
        )

    def publish(self, release: Release) -> None:
        """Write a release to its own folder, so an interrupted write leaves earlier ones usable."""
        folder = f"{self.path}/release-{release.model_id}-{uuid.uuid4().hex}"
        release.as_table(self.spark).write.parquet(folder)

    def publish_next(self, release: Release) -> Release:
        """Publish a release under the next id and read it back. Running scorers are unaffected."""
        last_id = None
        if exists(self.spark, self.path):
            (last_id,) = self.table().agg(F.max("model_id")).first()
        self.publish(replace(release, model_id=(last_id or 0) + 1))
        return self.newest()

    def table(self) -> DataFrame:
        """Read the registry as a DataFrame with one row per release."""
        return self.spark.read.schema(SAVED_MODELS).parquet(
            self.path, recursiveFileLookup=True
        )


def _tree_from_row(row: Row) -> Tree:
    nodes = {node["node_no"]: Node(**node.asDict()) for node in row["nodes"]}
    return Tree(row["tree_weight"], nodes)
