"""Rule-based transaction labelling. Each label is deterministic given the row and the seed."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from txrisk.functions.draws import DEFAULT_SEED, draw
from txrisk.functions.values import finite_or_null, flag

BASE_RISK = 0.01


@dataclass(frozen=True)
class Rule:
    """A condition on a transaction and its associated fraud probability."""

    condition: Column
    chance: float


def fraud_rules() -> list[Rule]:
    """Return the standard fraud rules in priority order."""
    amount = finite_or_null("amount")
    is_foreign_mobile = (col("country") == "OTHER") & (col("device_type") == "mobile")
    return [
        Rule((col("is_risky_user") == 1) & (amount > 2000), 0.6),
        Rule((col("is_risky_merchant") == 1) & (amount > 1500), 0.5),
        Rule(is_foreign_mobile & (amount > 2500), 1.0),
        Rule(amount > 3000, 0.2),
    ]


def risk_increments() -> list[Rule]:
    """Return the standard rules whose probabilities are added to ``BASE_RISK``."""
    return [
        Rule(finite_or_null("amount") > 3000, 0.10),
        Rule(col("merchant_id").cast("string").endswith("99"), 0.05),
    ]


def with_rule_label(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str = "transaction_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``rule_label`` by sampling each matching rule independently.

    ``fired_rule`` is the 1-based index of the first rule that fires.
    """
    match_flags = [flag(rule.condition) for rule in rules]
    no_fire_probabilities = [
        1.0 - match * rule.chance for match, rule in zip(match_flags, rules)
    ]
    fired_indices = [
        when(
            rule.condition & (draw(key, f"rule {rule_index}", seed) < rule.chance),
            rule_index,
        )
        for rule_index, rule in enumerate(rules, start=1)
    ]
    evaluated_df = df.withColumns(
        {
            "rules_matched": reduce(operator.add, match_flags),
            "fraud_chance": 1.0 - reduce(operator.mul, no_fire_probabilities),
            "fired_rule": coalesce(*fired_indices),
        }
    )
    return evaluated_df.withColumn("rule_label", flag(col("fired_rule").isNotNull()))


def with_risk_label(
    df: DataFrame,
    increments: Sequence[Rule],
    base_risk: float = BASE_RISK,
    key: str = "transaction_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``risk_label`` once, with probability ``base_risk`` plus all matching increments."""
    probability = sum(
        (flag(rule.condition) * rule.chance for rule in increments), lit(base_risk)
    )
    return df.withColumns(
        {
            "fraud_chance": probability,
            "risk_label": flag(draw(key, "risk", seed) < probability),
        }
    )
