"""Control totals that are collected during a write and validated before it is published."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bordereau.functions.money import MONEY

Totals = dict[str, object]


class ControlTotalError(ValueError):
    """Raised when the written rows do not match the expected control totals. The table is left unchanged."""


class ObservedTotals:
    """Named SQL aggregates over ``rows``, collected as observed metrics by the first action on ``self.rows``."""

    def __init__(self, rows: DataFrame, totals: Mapping[str, str]):
        self._unobserved = rows
        self._totals = totals
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_build_aggregate_columns(totals))

    def observed(self) -> Totals:
        """Block until the first action completes and return the totals, or ``{}`` if Spark optimised away the scan."""
        return self._observation.get if self._observation._jo.getRow().length() else {}

    def recounted(self) -> Totals:
        return _count(self._unobserved, self._totals)


@dataclass(frozen=True)
class ControlTotals:
    """SQL aggregates to compute for a write in addition to ``row_count``, with expected values for some of them.

    ``expected`` holds either literal values, such as those from a ledger extract, or the ``ObservedTotals`` of an input
    to the same write.
    """

    totals: Mapping[str, str] = field(default_factory=dict)
    expected: Mapping[str, object] | ObservedTotals = field(default_factory=dict)

    def check(
        self,
        rows: DataFrame,
        write: Callable[[DataFrame], None],
        read_back: Callable[[], DataFrame],
    ) -> Totals:
        """Write ``rows``, then validate and return their totals. Data is re-read only if totals are missing or differ."""
        totals = {"row_count": "count(*)", **self.totals}
        observer = ObservedTotals(rows, totals)
        expected_is_observed = isinstance(self.expected, ObservedTotals)
        write(observer.rows)
        actual = observer.observed()
        expected = self.expected.observed() if expected_is_observed else self.expected
        # A stage retried after executor loss is double-counted in observed metrics, so recompute before failing.
        if (
            not actual
            or expected_is_observed
            and not expected
            or _describe_mismatches(actual, expected)
        ):
            actual = _count(read_back(), totals)
            expected = (
                self.expected.recounted() if expected_is_observed else self.expected
            )
        if mismatches := _describe_mismatches(actual, expected):
            raise ControlTotalError("; ".join(mismatches))
        return actual


def build_money_controls(column: str) -> ControlTotals:
    """Build controls that record the sum of ``column``, to the cent, under its name, with no expected value."""
    return ControlTotals({column: f"coalesce(sum(CAST({column} AS {MONEY})), 0)"})


def _build_aggregate_columns(totals: Mapping[str, str]) -> list[Column]:
    return [F.expr(agg_expr).alias(name) for name, agg_expr in totals.items()]


def _count(rows: DataFrame, totals: Mapping[str, str]) -> Totals:
    return rows.agg(*_build_aggregate_columns(totals)).first().asDict()


def _describe_mismatches(actual: Totals, expected: Mapping[str, object]) -> list[str]:
    return [
        f"{name} is {actual[name]}, not {value}"
        for name, value in expected.items()
        if actual[name] != value
    ]
