"""Conform a DataFrame to a target schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from trackmart.functions.numbers import Rounding, to_decimal


def conform_to_schema(
    rows: DataFrame,
    columns: Mapping[str, str],
    by: Literal["name", "position"] = "name",
    rounding: Rounding | Mapping[str, Rounding] = "half_up",
    strict: bool = False,
    overflow_flag: str | None = None,
) -> DataFrame:
    """Select and cast the target `columns`, a mapping from name to type.

    When matching by name, missing columns are filled with null. `rounding` applies to decimal columns and may be given
    per column. A value that cannot be cast becomes null and sets the extra column `overflow_flag`, if provided. In
    strict mode it fails the job instead.
    """
    if by == "position":
        if len(rows.columns) != len(columns):
            raise ValueError(
                f"{len(rows.columns)} columns cannot fill {len(columns)} by position"
            )
        rows = rows.toDF(*columns)
    elif by != "name":
        raise ValueError(f"columns are matched by 'name' or 'position', not {by!r}")

    source_types = dict(rows.dtypes)
    output_cols: list[Column | str] = []
    overflow = lit(False)
    for name, data_type in columns.items():
        if source_types.get(name) == data_type:
            output_cols.append(name)
            continue
        source = col(name) if name in source_types else lit(None)
        value = _cast(
            source,
            data_type,
            rounding if isinstance(rounding, str) else rounding.get(name, "half_up"),
        )
        cast_failed = source.isNotNull() & value.isNull()
        overflow |= cast_failed
        if strict:
            message = concat(
                lit(f"{name} does not fit {data_type}: "), source.cast("string")
            )
            value = when(cast_failed, raise_error(message)).otherwise(value)
        output_cols.append(value.alias(name))
    return rows.select(
        *output_cols, *([overflow.alias(overflow_flag)] if overflow_flag else [])
    )


def _cast(value: Column, data_type: str, rounding: Rounding) -> Column:
    decimal_match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", data_type)
    return (
        to_decimal(value, int(decimal_match[1]), int(decimal_match[2]), rounding)
        if decimal_match
        else value.try_cast(data_type)
    )
