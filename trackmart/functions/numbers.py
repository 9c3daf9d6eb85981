"""Numeric string parsing and decimal conversion.

The parsers return SQL strings rather than Columns: a record has many numeric fields, and Spark parses one expression
string much faster than it handles the few hundred equivalent Column API calls.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, lit, pmod, when

Rounding = Literal["half_up", "cut"]

# Matches a decimal number. Capture groups: integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"r'\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z'"
_ZERO_PATTERN = r"r'\A[+-]?[0.]+(?:[eE]|\z)'"
# Target type -> {intermediate cast type: pattern that always fits the target}. A double holds 15 digits exactly, which
# covers the epoch timestamps that spreadsheets write as `1.73312E+12`.
_FAST_PATH_PATTERNS = {
    "int": {"int": r"\d{1,9}"},
    "bigint": {
        "bigint": r"\d{1,18}",
        "double": r"(?:\d{1,15}\.0|\d\.\d{1,10}E\+?1[0-4])",
    },
    "double": {"double": r"\d{1,20}+(?:\.\d++)?(?:E[+-]?\d\d?)?"},
}


def _is_integer_sql(text: str) -> str:
    """Return SQL that tests whether `text` is an integer. Inspects the digits so tiny fractions are not rounded away."""
    integer, fraction, exponent = (
        f"regexp_extract({text}, {_DECIMAL_PATTERN}, {group})" for group in (1, 2, 3)
    )
    decimal_places = f"length(trim(TRAILING '0' FROM concat({integer}, {fraction}))) - length({integer})"
    return f"({decimal_places} <= double(if({exponent} = '', '0', {exponent})))"


def double_sql(text: str) -> str:
    """Return SQL that parses the SQL expression `text` as a finite double, or yields null."""
    finite_value = f"nullif(nullif(double({text}), double('inf')), double('-inf'))"
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite_value}, NULL)"


def bigint_sql(text: str) -> str:
    """Return SQL that parses the SQL expression `text` as a bigint, or yields null. Accepts `8.0`, `1.7E+3`, etc."""
    return f"""CASE
        WHEN {text} IS NULL OR {text} NOT RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {text} RLIKE {_ZERO_PATTERN} THEN 0
        WHEN abs(double({text})) > 1e19 THEN NULL
        WHEN {_is_integer_sql(text)} THEN try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)
    END"""


def fast_path_number_sql(text: str, data_type: str) -> str:
    """Return SQL that parses simple formats guaranteed to fit `data_type`. Null means fall back to the full parsers.

    The expression is a regex-guarded cast, small enough for Spark's codegen to fit many of them in one method.
    """
    when_clauses = " ".join(
        f"WHEN {text} RLIKE r'\\A-?{pattern}\\z' THEN CAST(CAST({text} AS {intermediate_type}) AS {data_type})"
        for intermediate_type, pattern in _FAST_PATH_PATTERNS[data_type].items()
    )
    return f"CASE {when_clauses} END"


def parse_failure_reason_sql(text: str, requires_integer: str) -> str:
    """Return SQL for the reason a non-empty string failed to parse as its numeric type."""
    return f"""CASE
        WHEN {text} NOT RLIKE {_DECIMAL_PATTERN} THEN 'not_a_number'
        WHEN {requires_integer} AND NOT {_is_integer_sql(text)} THEN 'not_whole'
        ELSE 'out_of_range'
    END"""


def floor_to_multiple(value: Column, unit: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `unit`."""
    return value - pmod(value, lit(unit))


def truncate_toward_zero(value: Column) -> Column:
    """Truncate a number toward zero, preserving its data type."""
    return value - value % 1


def to_decimal(
    value: Column, precision: int, scale: int, rounding: Rounding = "half_up"
) -> Column:
    """Cast a number to a decimal, or null on overflow. Doubles convert via their shortest decimal representation."""
    target_type = f"decimal({precision},{scale})"
    if rounding == "half_up":
        return value.try_cast(target_type)
    if rounding != "cut":
        raise ValueError(f"rounding must be 'half_up' or 'cut', not {rounding!r}")
    widened = value.try_cast(f"decimal(38,{38 - precision + scale})")
    return (
        when(widened < 0, ceil(widened, scale))
        .otherwise(floor(widened, scale))
        .try_cast(target_type)
    )
