"""Cast and validate parsed records, and quarantine those that cannot be loaded.

Parsers return one row per record: the source line's columns, a typed column per field, and `problems`, which is
null for a valid record and otherwise lists each error as `(field, raw_value, reason)`. Only invalid records retain
their raw text, in `record`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmart.functions.numbers import (
    bigint_sql,
    double_sql,
    parse_failure_reason_sql,
    fast_path_number_sql,
)
from trackmart.functions.sql_text import let, sql_literal, sql_name
from trackmart.schemas import ORIGIN_COLUMNS, QUARANTINE, Field

IS_INVALID = "record IS NOT NULL"

_INTEGER_TYPES = ("int", "bigint")
_FIELD_TYPES = (*_INTEGER_TYPES, "double", "string")


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with `columns` evaluated only once, regardless of how they are used downstream.

    Predicate pushdown would inline the projection into every downstream filter and parse each line several times.
    Spark does not inline through a generator. The generator only passes values through, because an expression inside
    it would be interpreted rather than compiled.
    """
    other_cols = [sql_name(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_cols, f"inline_outer(array(struct({', '.join(map(sql_name, columns))})))"
    )


def cast_and_validate_records(
    lines: DataFrame, fields: Sequence[Field], max_text_bytes: int | None = None
) -> DataFrame:
    """Cast and validate parser output. `_texts` is the array of each line's raw values, or null if it is malformed.

    Nearly all records take the fast path of plain casts in generated code. Only the rest go through exact parsing and
    error collection, which use lambdas to keep their large expressions out of the generated code.
    """
    unsupported = sorted({field.type for field in fields}.difference(_FIELD_TYPES))
    if unsupported:
        raise ValueError(
            f"a field's type must be one of {_FIELD_TYPES}, not {unsupported}"
        )
    numeric_indexes = [
        index for index, field in enumerate(fields) if field.type != "string"
    ]
    int_indexes = [
        index for index in numeric_indexes if fields[index].type in _INTEGER_TYPES
    ]
    double_indexes = [index for index in numeric_indexes if index not in int_indexes]

    def exact_value_sql(index: int) -> str:
        if index in int_indexes:
            return (
                f"try_cast(_whole[{int_indexes.index(index)}] AS {fields[index].type})"
            )
        return f"_real[{double_indexes.index(index)}]"

    def build_error_conditions(value_sql: Callable[[int], str]) -> dict[int, str]:
        limited_indexes = range(len(fields)) if max_text_bytes is not None else ()
        too_long = {
            index: f"octet_length(_texts[{index}]) > {max_text_bytes}"
            for index in limited_indexes
        }
        return too_long | {
            index: f"({value_sql(index)} IS NULL AND _texts[{index}] != '')"
            for index in numeric_indexes
        }

    def result_struct_sql(value_sql: Callable[[int], str], errors_sql: str) -> str:
        return _named_struct_sql(
            {
                **{f"_{index}": value_sql(index) for index in numeric_indexes},
                "problems": errors_sql,
            }
        )

    fast_col = "_usual_{}".format
    casts = {
        fast_col(index): fast_path_number_sql(f"_texts[{index}]", fields[index].type)
        for index in numeric_indexes
    }
    slow_path = result_struct_sql(
        exact_value_sql,
        _validation_errors_sql(fields, build_error_conditions(exact_value_sql)),
    )
    slow_path = let(
        slow_path,
        _whole=_parse_fields_sql(int_indexes, bigint_sql),
        _real=_parse_fields_sql(double_indexes, double_sql),
    )
    needs_slow_path = " OR ".join(
        ["_texts IS NULL", *build_error_conditions(fast_col).values()]
    )
    cast_df = lines.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in casts.items())
    )
    validated_df = cast_df.selectExpr(
        "*",
        f"if({needs_slow_path}, {slow_path}, {result_struct_sql(fast_col, 'NULL')}) AS _outcome",
    )
    validated_df = with_optimizer_barrier(validated_df, "_texts", "_outcome")

    passthrough_cols = [
        sql_name(name) for name in lines.columns if name not in ("line", "_texts")
    ]
    values = [
        f"_outcome._{index}" if index in numeric_indexes else f"_texts[{index}]"
        for index in range(len(fields))
    ]
    typed_cols = [
        f"{value} AS {sql_name(field.column)}" for value, field in zip(values, fields)
    ]
    return validated_df.selectExpr(
        *passthrough_cols,
        *typed_cols,
        "nvl2(_outcome.problems, line, NULL) AS record",
        "_outcome.problems",
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have no validation errors."""
    return records.filter("record IS NULL").drop("record", "problems")


def quarantine_invalid_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the invalid records as quarantine rows, with `extra_cols` first."""
    return records.filter(IS_INVALID).select(*extra_cols, *QUARANTINE.columns)


def quarantine_incomplete_rows(
    df: DataFrame, required_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the rows that `filter_complete_rows` drops as quarantine rows, each serialized to JSON."""
    origin_cols = [
        name if name in df.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in ORIGIN_COLUMNS.items()
    ]
    errors_sql = ", ".join(
        f"""nvl2({sql_name(name)}, NULL, {_error_struct_sql(sql_literal(name), "string(NULL)", "'missing'")})"""
        for name in required_cols
    )
    return df.filter(
        " OR ".join(f"{sql_name(name)} IS NULL" for name in required_cols)
    ).selectExpr(
        *extra_cols,
        *origin_cols,
        "to_json(struct(*)) AS record",
        f"array_compact(array({errors_sql})) AS problems",
    )


def _named_struct_sql(members: dict[str, str]) -> str:
    return f"named_struct({', '.join(f'{sql_literal(name)}, {value}' for name, value in members.items())})"


def _parse_fields_sql(indexes: Sequence[int], parse_sql: Callable[[str], str]) -> str:
    """Map one parser over an array to keep the plan small. A copy per field is too large for the JVM to optimize."""
    raw_values = ", ".join(f"_texts[{index}]" for index in indexes)
    return f"transform(CAST(array({raw_values}) AS array<string>), _text -> {parse_sql('_text')})"


def _error_struct_sql(field: str, raw_value: str, reason: str) -> str:
    return (
        f"named_struct('field', {field}, 'raw_value', {raw_value}, 'reason', {reason})"
    )


def _validation_errors_sql(
    fields: Sequence[Field], error_conditions: dict[int, str]
) -> str:
    cases = f"""WHEN _texts IS NULL THEN array({_error_struct_sql("'*'", "line", "'malformed'")})"""
    if error_conditions:
        field_checks = ", ".join(
            f"named_struct('source', {sql_literal(fields[index].source)}, 'type', '{fields[index].type}', "
            f"'text', _texts[{index}], 'is_bad', {condition})"
            for index, condition in sorted(error_conditions.items())
        )
        reason = f"""if(_f.type = 'string', 'too_long', {parse_failure_reason_sql("_f.text", "_f.type != 'double'")})"""
        error_struct = _error_struct_sql("_f.source", "_f.text", reason)
        error_array = f"transform(filter(array({field_checks}), _f -> _f.is_bad), _f -> {error_struct})"
        cases += f" WHEN {' OR '.join(error_conditions.values())} THEN {error_array}"
    return f"CASE {cases} END"
