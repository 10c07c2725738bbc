"""Column expressions for threshold labels, outlier masking, rates, ranges and null checks."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.clock import MINUTE

RED_FROM_CELSIUS = 80.0


def level(
    value: Column, steps: Mapping[float, str] | None = None, base: str = "green"
) -> Column:
    """Return the label of the highest threshold reached, or ``base``. Nulls are preserved."""
    label = F.when(value.isNotNull(), base)
    for threshold, name in sorted((steps or {RED_FROM_CELSIUS: "red"}).items()):
        label = F.when(value >= threshold, name).otherwise(label)
    return label


def mask_outliers(value: Column, limit: float) -> Column:
    """Replace values whose magnitude exceeds ``limit`` with null rather than clamping them."""
    return F.when(F.abs(value) <= limit, value)


def per_minute(delta: Column, seconds: Column) -> Column:
    """Return the rate of change per minute, or null if ``seconds`` is zero."""
    return F.try_divide(delta, seconds / MINUTE)


def span(column: Column | str) -> Column:
    """Return an aggregate expression for the column's range (maximum minus minimum)."""
    return F.max(column) - F.min(column)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null in each row."""
    return F.expr(" or ".join(f"`{name}` is null" for name in columns))


def null_columns(columns: Iterable[str]) -> Column:
    """Return an array naming the columns that are null in each row, in the order given."""
    cases = ", ".join(f"if(`{name}` is null, '{name}', null)" for name in columns)
    return F.expr(f"array_compact(array({cases}))")
