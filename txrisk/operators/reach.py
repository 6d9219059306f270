"""Summarise a batch's values as range predicates that can be pushed down to a large table scan."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, shiftright

MAX_RANGES = 16

_MAX_CELLS = 10_000
_CELL_BITS = range(16, 64, 8)


@dataclass(frozen=True)
class Reach:
    """Inclusive integer ranges, optionally with null. Allows false positives but no false negatives."""

    ranges: tuple[tuple[int, int], ...]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Reach":
        """Cover all values of a column with at most ``MAX_RANGES`` ranges, split at the widest gaps."""
        value = col(column).cast("long")
        for bits in _CELL_BITS:
            buckets_df = df.groupBy(shiftright(value, bits)).agg(
                F.min(value), F.max(value)
            )
            bucket_rows = buckets_df.take(_MAX_CELLS + 1)
            if len(bucket_rows) <= _MAX_CELLS:
                break
        intervals = sorted(
            (low, high) for _, low, high in bucket_rows if low is not None
        )
        gaps = [(high, low) for (_, high), (low, _) in zip(intervals, intervals[1:])]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = (
            sorted([intervals[0][0], *sum(widest_gaps, ()), intervals[-1][1]])
            if intervals
            else []
        )
        return cls(
            tuple(zip(bounds[::2], bounds[1::2])),
            has_null=len(intervals) < len(bucket_rows),
        )

    def widened(self, before: int, after: int = 0) -> "Reach":
        """Return a copy with each range extended by ``before`` at its start and ``after`` at its end."""
        return Reach(
            tuple((low - before, high + after) for low, high in self.ranges),
            self.has_null,
        )

    def overlaps(self, start: int, end: int) -> bool:
        """Return whether any range overlaps the inclusive interval ``[start, end]``."""
        return any(low <= end and start <= high for low, high in self.ranges)

    def holds(self, column: str) -> Column:
        """Build a predicate that matches values in any range, and nulls if ``has_null`` is set."""
        predicates = [
            f"`{column}` >= {low}L AND `{column}` <= {high}L"
            for low, high in self.ranges
        ]
        return reduce(
            or_, map(expr, predicates), isnull(column) if self.has_null else lit(False)
        )
