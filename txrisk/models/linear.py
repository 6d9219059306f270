"""Logistic regression over the standardised features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txrisk.functions.values import with_optimizer_barrier, sigmoid
from txrisk.models.scaler import SCALED_COLUMNS
from txrisk.schemas import FEATURES


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression: an intercept and coefficients keyed by feature name."""

    intercept: float
    coefficients: Mapping[str, float]

    def with_probability(self, scaled: DataFrame, output_col: str) -> DataFrame:
        """Add the fraud probability to standardised rows as ``output_col``."""
        terms = [
            f"{SCALED_COLUMNS[feature]} * {self.coefficients[feature]}D"
            for feature in FEATURES
        ]
        log_odds = expr(" + ".join([f"{self.intercept}D", *terms]))
        return scaled.withColumn(output_col, with_optimizer_barrier(sigmoid(log_odds)))
