"""Conversions between release components and MLlib stages. Vectors follow ``FEATURES`` order."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Row, SparkSession

from txrisk.models.boosting import FittedTree
from txrisk.models.linear import LinearModel
from txrisk.models.scaler import Scaler
from txrisk.models.trees import Node, Tree, TreeEnsemble
from txrisk.schemas import FEATURES
from txrisk.sources.folders import write_text


def save_scaling_stages(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    """Save the ``assembler`` and ``scaler`` stages and ``scaler.json``, overwriting existing ones.

    Applied in that order to imputed features, the stages produce the models' ``features`` column.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    std, mean = (
        Vectors.dense([stats[name] for name in FEATURES])
        for stats in (scaler.std, scaler.mean)
    )
    stage = StandardScalerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StandardScalerModel", "scaler", std, mean
    )
    stage.setInputCol("raw_features").setOutputCol("features").set(stage.withMean, True)
    assembler.write().overwrite().save(f"{folder}/assembler")
    stage.write().overwrite().save(f"{folder}/scaler")
    write_text(spark, f"{folder}/scaler.json", scaler.to_json())


def build_linear_stage(
    intercept: float, coefficients: Iterable[float], estimator: LogisticRegression
) -> LogisticRegressionModel:
    """Build an MLlib model from a fitted intercept and coefficients and the estimator's params."""
    stage = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        Vectors.dense(coefficients),
        intercept,
    )
    return estimator._copyValues(stage)


def build_tree_stage(
    spark: SparkSession, trees: list[FittedTree], estimator: GBTClassifier
) -> GBTClassificationModel:
    """Build an MLlib model from fitted trees and the estimator's params."""
    spark_package = spark._jvm.org.apache.spark
    new_array = estimator._new_java_array
    java_double = spark.sparkContext._gateway.jvm.double
    tree_package = spark_package.ml.tree
    leaf_cls = tree_package.LeafNode
    internal_cls = tree_package.InternalNode
    split_cls = tree_package.ContinuousSplit
    tree_cls = spark_package.ml.regression.DecisionTreeRegressionModel
    impurity_cls = spark_package.mllib.tree.impurity.VarianceCalculator

    def to_java_node(tree: FittedTree, node_id: int = 1):
        node = tree.nodes[node_id]
        stats = impurity_cls(
            new_array(node.moments.tolist(), java_double), int(node.moments[0])
        )
        if node.feature_no is None:
            return leaf_cls(node.value, stats.calculate(), stats)
        children = to_java_node(tree, 2 * node_id), to_java_node(tree, 2 * node_id + 1)
        split = split_cls(node.feature_no, node.threshold)
        return internal_cls(
            node.value, stats.calculate(), node.gain, *children, split, stats
        )

    java_trees = [
        tree_cls(f"tree_{i}", to_java_node(tree), len(FEATURES))
        for i, tree in enumerate(trees)
    ]
    weights = new_array([tree.weight for tree in trees], java_double)
    ensemble = spark_package.ml.classification.GBTClassificationModel(
        estimator.uid, new_array(java_trees, tree_cls), weights, len(FEATURES), 2
    )
    return estimator._copyValues(GBTClassificationModel(ensemble))


def convert_scaler(model: StandardScalerModel) -> Scaler:
    """Convert a fitted ``StandardScaler`` to an equivalent ``Scaler``."""
    mean = (
        _to_feature_dict(model.mean)
        if model.getWithMean()
        else dict.fromkeys(FEATURES, 0.0)
    )
    std = (
        _to_feature_dict(model.std)
        if model.getWithStd()
        else dict.fromkeys(FEATURES, 1.0)
    )
    return Scaler(mean, std)


def convert_linear(model: LogisticRegressionModel) -> LinearModel:
    """Convert a fitted binary ``LogisticRegression`` to a ``LinearModel``."""
    return LinearModel(model.intercept, _to_feature_dict(model.coefficients))


def load_trees(
    spark: SparkSession, path: str, weights: list[float] | None = None
) -> TreeEnsemble:
    """Load the trees of a saved ``GBTClassificationModel``, and its weights unless provided."""
    weights = weights or GBTClassificationModel.load(path).treeWeights
    nodes_by_tree = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    ):
        nodes_by_tree[tree_id][node["id"]] = _convert_node(node)
    return TreeEnsemble(
        tuple(Tree(weight, nodes_by_tree[i]) for i, weight in enumerate(weights))
    )


def _to_feature_dict(vector) -> dict[str, float]:
    return dict(zip(FEATURES, vector.toArray().tolist(), strict=True))


def _convert_node(node: Row) -> Node:
    if node["leftChild"] < 0:
        return Node(node["id"], node["prediction"])
    return Node(
        node["id"],
        node["prediction"],
        feature=FEATURES[node["split"]["featureIndex"]],
        threshold=node["split"]["leftCategoriesOrThreshold"][0],
        left_no=node["leftChild"],
        right_no=node["rightChild"],
    )
