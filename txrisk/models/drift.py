"""Feature drift, measured by the population stability index (PSI) over exact baseline deciles."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    transform,
)

from txrisk.functions.values import literal, zero_if_null
from txrisk.models.scaler import unpivot_imputed_features
from txrisk.operators.running import RunningAggregate, slice_evenly, with_running
from txrisk.schemas import FEATURES

BINS = 10

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001


@dataclass(frozen=True)
class DecileBaseline:
    """The bin edges, bin proportions and mean of each feature, in feature order.

    A value's bin is the number of edges strictly below it. An empty baseline has no features.
    """

    edges: list[list[float]]
    shares: list[list[float]]
    means: list[float]

    @classmethod
    def fit(cls, records: DataFrame) -> "DecileBaseline":
        """Compute decile edges from a distributed running count over each feature's distinct values."""
        counts = (
            unpivot_imputed_features(records).groupBy("feature_no", "value").count()
        )
        cumulative = with_running(
            slice_evenly(counts, ["feature_no"], ["value"]),
            ["feature_no"],
            ["value"],
            reached=RunningAggregate("count"),
            total=RunningAggregate("count", "all"),
            value_sum=RunningAggregate(col("value") * col("count"), "all"),
        )

        def to_decile(count_sql: str) -> Column:
            return expr(f"least(({count_sql}) * {BINS} DIV total, {BINS - 1})")

        edges_df = cumulative.where(to_decile("reached") > to_decile("reached - count"))
        edge_rows = sorted(edges_df.collect(), key=lambda row: row["reached"])
        baseline = cls([], [], [])
        for feature_no in range(len(FEATURES) if edge_rows else 0):
            edges = [row for row in edge_rows if row["feature_no"] == feature_no]
            total = edges[0]["total"]
            cumulative_counts = [0, *(row["reached"] for row in edges), total]
            baseline.edges.append([row["value"] for row in edges])
            baseline.shares.append(
                [
                    (upper - lower) / total
                    for lower, upper in pairwise(cumulative_counts)
                ]
            )
            baseline.means.append(edges[0]["value_sum"] / total)
        return baseline

    def drift(self, live_df: DataFrame, period_col: str) -> DataFrame:
        """Compute the PSI of the live rows against the baseline, per ``period_col`` and feature."""
        feature_no = col("feature_no")
        edges = literal(self.edges, "array<array<double>>")[feature_no]
        shares = literal(self.shares, "array<array<double>>")[feature_no]
        bin_no = size(F.filter(edges, lambda edge: edge < col("value")))
        histograms = (
            unpivot_imputed_features(live_df, period_col)
            .where(feature_no < len(self.edges))
            .groupBy(period_col, "feature_no", bin_no.alias("bin_no"))
            .agg(count("*").alias("rows"), F.sum("value").alias("value_sum"))
            .groupBy(period_col, "feature_no")
            .agg(
                F.sum("rows").alias("live_count"),
                (F.sum("value_sum") / F.sum("rows")).alias("live_mean"),
                map_from_entries(collect_list(struct("bin_no", "rows"))).alias("bins"),
            )
        )

        def psi_term(share: Column, index: Column) -> Column:
            expected = greatest(share, lit(MIN_SHARE))
            actual = greatest(
                zero_if_null(col("bins")[index]) / col("live_count"), lit(MIN_SHARE)
            )
            return (actual - expected) * log(actual / expected)

        psi = aggregate(transform(shares, psi_term), lit(0.0), lambda acc, x: acc + x)
        return histograms.select(
            period_col,
            lit(list(FEATURES))[feature_no].alias("feature"),
            "live_count",
            literal(self.means, "array<double>")[feature_no].alias("baseline_mean"),
            "live_mean",
            psi.alias("stability_index"),
        )
