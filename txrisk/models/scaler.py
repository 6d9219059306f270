"""Standardisation of the 13 features, and JSON serialisation of the scaler statistics."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode

from txrisk.schemas import FEATURES

# Divisor used by the request service for features with zero variance in training.
SERVING_EPSILON = 1e-8

# The column that holds each feature's standardised value.
SCALED_COLUMNS = {name: f"scaled_{name}" for name in FEATURES}


def filled(feature: str) -> Column:
    """Cast a feature to double for model input, imputing 0 for null or non-finite values."""
    return expr(_impute_sql(feature))


def unpivot_imputed_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record and imputed feature: ``keep_cols``, ``feature_no`` and ``value``."""
    values = array(*map(filled, FEATURES))
    return df.select(*keep_cols, posexplode(values).alias("feature_no", "value"))


@dataclass(frozen=True)
class Scaler:
    """The mean and sample standard deviation of each feature, keyed by name."""

    mean: Mapping[str, float]
    std: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute the feature statistics over all records in one pass."""
        return cls.from_moments(df.agg(cls.moments()).first()[0])

    @staticmethod
    def moments() -> Column:
        """Return the aggregate for ``from_moments``, which can run alongside other aggregates."""
        agg_funcs = ("min", "max", "avg", "stddev_samp")
        feature_aggs = (
            ", ".join(f"{func}({_impute_sql(name)})" for func in agg_funcs)
            for name in FEATURES
        )
        return array(*(expr(f"array({aggs})") for aggs in feature_aggs))

    @classmethod
    def from_moments(cls, moments: list[list[float | None]]) -> "Scaler":
        """Build a scaler from the aggregated statistics.

        Constant features get a standard deviation of exactly 0; empty features get a mean of 0.
        """
        mean, std = {}, {}
        for name, (min_value, max_value, avg, stddev) in zip(FEATURES, moments):
            has_variance = min_value != max_value
            mean[name], std[name] = (
                (avg, stddev) if has_variance else (min_value or 0.0, 0.0)
            )
        return cls(mean, std)

    @classmethod
    def from_json(cls, text: str) -> "Scaler":
        """Parse JSON containing the parallel arrays ``feature_order``, ``mean`` and ``std``."""
        document = json.loads(text)
        feature_order = document["feature_order"]
        if sorted(feature_order) != sorted(FEATURES):
            raise ValueError(
                f"a scaler must name each of the 13 features once, not {feature_order}"
            )
        return cls(
            mean=dict(zip(feature_order, map(float, document["mean"]), strict=True)),
            std=dict(zip(feature_order, map(float, document["std"]), strict=True)),
        )

    def to_json(self) -> str:
        """Serialise the statistics in feature order, in the format read by ``from_json``."""
        document = {
            "feature_order": list(FEATURES),
            "mean": [self.mean[name] for name in FEATURES],
            "std": [self.std[name] for name in FEATURES],
        }
        return json.dumps(document, indent=2)

    def transform(self, df: DataFrame, epsilon: float = 0.0) -> DataFrame:
        """Add the standardised feature columns named in ``SCALED_COLUMNS``.

        Zero-variance features are divided by ``epsilon``, or scaled to 0 if ``epsilon`` is 0.
        """

        def scale_sql(name: str) -> str:
            centred = f"{_impute_sql(name)} - double('{self.mean[name]}')"
            divisor = f"double('{self.std[name] or epsilon}')"
            return f"coalesce(try_divide({centred}, {divisor}), 0D) AS {SCALED_COLUMNS[name]}"

        # Use a generator, as ``with_optimizer_barrier`` does, so model code is compiled separately.
        return df.selectExpr(
            "*", f"inline(array(struct({', '.join(map(scale_sql, FEATURES))})))"
        )


def _impute_sql(feature: str) -> str:
    return f"IF(abs(double({feature})) < double('inf'), double({feature}), 0D)"
