"""A histogram-based outlier score (Goldstein and Dengel, 2012) over label-free signals."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    map_from_arrays,
    pmod,
    signum,
    struct,
    try_divide,
)

from txrisk.functions.times import HOUR, time_bucket
from txrisk.functions.values import finite_or_null, literal, zero_if_null
from txrisk.schemas import KNOWN_COUNTRIES, KNOWN_DEVICES

SIGNALS = (
    "amount",
    "amount_for_user",
    "amount_for_merchant",
    "user_velocity",
    "merchant_surge",
    "channel",
    "hour_of_day",
)

# Sentinel bin for missing values, lower than any numeric bin.
_MISSING_BIN = -9999


def with_signal_bins(features_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and a bin index for each of ``SIGNALS`` from a feature table.

    Magnitudes use log2 bins and categorical columns are binned by their known values, so a signal
    has at most a few thousand bins.
    """
    hourly_percent = try_divide(
        100 * (col("tx_count_merchant_1h") - 1), "tx_count_merchant"
    )
    country_index = _place("country", KNOWN_COUNTRIES)
    device_index = _place("device_type", KNOWN_DEVICES)
    bins = {
        "amount": _signed_log2_bin("amount"),
        "amount_for_user": _signed_log2_bin("amount_vs_user_avg_24h"),
        "amount_for_merchant": _signed_log2_bin("amount_vs_merchant_avg"),
        "user_velocity": _signed_log2_bin("tx_count_user_1h"),
        "merchant_surge": _signed_log2_bin(hourly_percent),
        "channel": country_index * (len(KNOWN_DEVICES) + 1) + device_index,
        "hour_of_day": pmod(time_bucket("event_time", HOUR), lit(24)),
    }
    bin_cols = (
        coalesce(bins[name].cast("int"), lit(_MISSING_BIN)).alias(name)
        for name in SIGNALS
    )
    return features_df.select(*keep_cols, *bin_cols)


@dataclass(frozen=True)
class RarityModel:
    """Per-signal histograms of normal payments."""

    histograms: Mapping[str, Mapping[int, int]]

    @classmethod
    def fit(cls, signals_df: DataFrame) -> "RarityModel":
        """Build the histograms from the output of ``with_signal_bins`` in one pass."""
        bins_df = signals_df.unpivot([], list(SIGNALS), "signal", "bin")
        counts_df = bins_df.groupBy("signal", "bin").count()
        histograms = defaultdict(dict)
        for signal, bin_index, count in counts_df.collect():
            histograms[signal][bin_index] = count
        return cls({signal: histograms[signal] for signal in SIGNALS})

    def score(self, signals_df: DataFrame) -> DataFrame:
        """Add the ``anomaly_score`` and the ``top_signal`` that contributes the most to it.

        The score is the row's surprisal in nats minus the mean surprisal of the training payments.
        """
        surprisals = {signal: self._excess_surprise(signal) for signal in SIGNALS}
        structs = (
            struct(v.alias("value"), lit(s).alias("signal"))
            for s, v in surprisals.items()
        )
        return signals_df.withColumns(
            {
                "anomaly_score": sum(surprisals.values()),
                "top_signal": greatest(*structs)["signal"],
            }
        )

    def _excess_surprise(self, signal: str) -> Column:
        counts = self.histograms[signal]
        total = sum(counts.values())
        mean_log_count = math.fsum(
            count / total * math.log1p(count) for count in counts.values()
        )
        excess_surprisals = [
            mean_log_count - math.log1p(count) for count in counts.values()
        ]
        excess_by_bin = map_from_arrays(
            literal(list(counts), "array<int>"),
            literal(excess_surprisals, "array<double>"),
        )
        return coalesce(excess_by_bin[col(signal)], lit(mean_log_count))


def _signed_log2_bin(value: Column | str) -> Column:
    finite_value = finite_or_null(value)
    return signum(finite_value).cast("int") * ceil(log2(F.abs(finite_value) + 1))


def _place(col_name: str, categories: Sequence[str]) -> Column:
    """Encode a column as its 1-based index in ``categories``, or 0 for any other value."""
    return zero_if_null(array_position(lit(list(categories)), col(col_name)))
