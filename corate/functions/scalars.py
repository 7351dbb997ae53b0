"""Small SQL expression helpers shared across operators."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def is_finite(value: str) -> str:
    """Return a SQL predicate: true for finite numbers, false for null, NaN and infinities."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def round_to_billionths(value: str) -> str:
    """Return SQL that scales by 1e9 and rounds, so floating-point error does not break ties."""
    return f"rint(({value}) * 1e9)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def dot(left: str, right: str, length: int) -> str:
    """Return SQL for the dot product of two fixed-length arrays, unrolled to support codegen."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)) + ")"


def root_mean_square(error: str) -> str:
    """Return a SQL aggregate for the root mean square of the non-null errors."""
    return f"sqrt(avg(pow({error}, 2)))"
