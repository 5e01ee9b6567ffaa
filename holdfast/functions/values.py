"""Column helpers for numeric values, categorical levels and keys, shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "MISSING"
WHOLE_BASE = "ALL"
KEY_SEPARATOR = "|"

_BLOCKS_PER_LOG_UNIT = 64


def column(name: str | Column) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(name: str) -> Column:
    """Cast the column to double; NaN and non-numeric strings become null."""
    return F.expr(f"nanvl(try_cast({quoted(name)} AS double), NULL)")


def finite_or_null(name: str) -> Column:
    """Cast the column like :func:`number`, but also replace infinities with null."""
    return F.expr(finite_or_null_sql(name))


def finite_or_null_sql(name: str) -> str:
    """Return :func:`finite_or_null` as SQL. Spark orders NaN above infinity, so ``<`` rejects both."""
    cast_sql = f"try_cast({quoted(name)} AS double)"
    return f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def level(name: str) -> Column:
    """Cast the column to a string category, replacing null with ``MISSING``."""
    return F.expr(f"coalesce(string({quoted(name)}), '{MISSING}')")


def strata_key(columns: Sequence[str]) -> Column:
    """Concatenate the columns' levels into a pipe-delimited key; ``ALL`` if there are no columns."""
    if not columns:
        return F.lit(WHOLE_BASE)
    return F.concat_ws(KEY_SEPARATOR, *map(level, columns))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(column(numerator), column(denominator))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, exact when the result is an integer."""
    return safe_divide(column(numerator) * 100.0, denominator)


def total(value: str | Column, condition: Column | None = None) -> Column:
    """Sum a count column over rows matching ``condition``; zero rather than null if none match."""
    filtered_value = (
        column(value) if condition is None else F.when(condition, column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def magnitude_block(value: str | Column) -> Column:
    """Return a finite value's block index on a signed log scale with steps of about 1.6%.

    The mapping is monotonically non-decreasing, and all doubles fit in fewer than 100,000 blocks.
    """
    value = column(value)
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
