"""Boosted trees over the standardised features, evaluated as generated JVM code."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit, posexplode, zip_with

from txrisk.functions.values import with_optimizer_barrier, literal, sigmoid
from txrisk.models.scaler import SCALED_COLUMNS
from txrisk.schemas import FEATURES

# The JVM does not JIT-compile methods over 8,000 bytes, so a whole ensemble in one expression runs
# over ten times slower. A batch of this many nodes stays safely below the limit.
_NODES_PER_STEP = 130


@dataclass(frozen=True)
class Node:
    """A split node, or a leaf if ``feature`` is None. Split nodes also store a prediction."""

    node_no: int
    node_value: float
    feature: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None


@dataclass(frozen=True)
class Tree:
    """A weighted regression tree rooted at node 0. Values at or below a threshold go left."""

    weight: float
    nodes: Mapping[int, Node]

    def output_sql(self) -> str:
        """Build a SQL expression for the tree's weighted contribution to the margin."""
        return self.leaf_sql(lambda leaf: f"{self.weight * leaf.node_value!r}D")

    def leaf_sql(self, leaf_to_sql: Callable[[Node], str], node_id: int = 0) -> str:
        """Build a SQL expression that routes a row to its leaf, rendered by ``leaf_to_sql``."""
        node = self.nodes[node_id]
        if node.feature is None:
            return leaf_to_sql(node)
        left = self.leaf_sql(leaf_to_sql, node.left_no)
        right = self.leaf_sql(leaf_to_sql, node.right_no)
        return f"IF({SCALED_COLUMNS[node.feature]} <= {node.threshold!r}D, {left}, {right})"

    def credits(self) -> Column:
        """Return each feature's contribution to the tree's output along a row's decision path."""
        contributions_by_leaf = dict(self._path_credits(0, [0.0] * len(FEATURES)))
        leaf_indices = {node_id: i for i, node_id in enumerate(contributions_by_leaf)}
        leaf_index = expr(self.leaf_sql(lambda leaf: str(leaf_indices[leaf.node_no])))
        return literal(list(contributions_by_leaf.values()), "array<array<double>>")[
            leaf_index
        ]

    def _path_credits(
        self, node_id: int, acc: list[float]
    ) -> Iterator[tuple[int, list[float]]]:
        node = self.nodes[node_id]
        if node.feature is None:
            yield node_id, acc
            return
        for child_id in (node.left_no, node.right_no):
            contributions = acc.copy()
            delta = self.nodes[child_id].node_value - node.node_value
            contributions[FEATURES.index(node.feature)] += self.weight * delta
            yield from self._path_credits(child_id, contributions)


@dataclass(frozen=True)
class TreeEnsemble:
    """Gradient-boosted trees with logistic loss. The margin is the sum of their weighted outputs."""

    trees: tuple[Tree, ...]

    @staticmethod
    def log_odds(margin: Column) -> Column:
        """Convert a margin to the log odds of fraud."""
        return 2.0 * margin

    def with_probability(self, scaled_df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of fraud to standardised rows."""
        df = scaled_df.withColumn("_margin", lit(0.0))
        for batch in self._steps():
            margin_sql = " + ".join(["_margin", *(tree.output_sql() for tree in batch)])
            df = df.withColumn("_margin", with_optimizer_barrier(expr(margin_sql)))
        return df.withColumn(output_col, sigmoid(self.log_odds(col("_margin")))).drop(
            "_margin"
        )

    def staged_margins(self, scaled_df: DataFrame) -> DataFrame:
        """Explode each row by ``tree_count``, with the cumulative ``margin`` of that many trees."""
        margin_cols = [f"_margin_{count}" for count in range(len(self.trees) + 1)]
        df = scaled_df.withColumn(margin_cols[0], lit(0.0))
        for prev_col, next_col, tree in zip(margin_cols, margin_cols[1:], self.trees):
            df = df.withColumn(
                next_col,
                with_optimizer_barrier(expr(f"{prev_col} + {tree.output_sql()}")),
            )
        margins = posexplode(array(*margin_cols)).alias("tree_count", "margin")
        return df.select(*scaled_df.columns, margins).where(col("tree_count") > 0)

    def contributions(self) -> Column:
        """Return an array of contributions to a standardised row's margin, in feature order."""
        return aggregate(
            array(*(tree.credits() for tree in self.trees)).cast(
                "array<array<double>>"
            ),
            literal([0.0] * len(FEATURES), "array<double>"),
            lambda acc, values: zip_with(acc, values, lambda left, right: left + right),
        )

    def _steps(self) -> Iterator[list[Tree]]:
        batch, node_count = [], 0
        for tree in self.trees:
            if batch and node_count + len(tree.nodes) > _NODES_PER_STEP:
                yield batch
                batch, node_count = [], 0
            batch.append(tree)
            node_count += len(tree.nodes)
        yield batch
