"""Parse JSON lines into typed records, selecting fields by key or JSONPath."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackmart.functions.sql_text import let, sql_literal, sql_name
from trackmart.functions.text import is_blank
from trackmart.schemas import Field
from trackmart.sources.records import cast_and_validate_records

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error'
)"""
_IS_SINGLE_OBJECT = """(
    _json.error IS NULL AND _json.closed = xxhash64(line) AND size(_json.items) = 2
    AND get(_json.items, 0) IS NOT NULL AND get(_json.items, 1) IS NULL
)"""
# Each match skips strings, integers and non-numeric characters, then captures the next floating-point literal.
_QUOTE_FLOATS_SQL = r"""regexp_replace(
    line, r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)([\d.eE+-]++)', '$1"$2"'
)"""
_PATH_STEP = re.compile(r"""\.([^.\[\]*]+)|\['([^']*)'\]|\["([^"]*)"\]|\[(\d+)\]""")


def parse_json(
    lines: DataFrame, fields: Sequence[Field], max_text_bytes: int | None = None
) -> DataFrame:
    """Parse each non-blank line into a record. A field's source is a top-level key or a path starting with `$`.

    A line is malformed unless it is exactly one JSON object. Keys are case-sensitive, and unknown ones are ignored.
    Every value is first read as a string because the logs quote some numbers, which a typed schema would silently drop.
    """
    paths = [parse_json_path(field.source) for field in fields]
    keys = list(dict.fromkeys(steps[0] for steps in paths))
    object_schema = f"struct<{', '.join(f'{sql_name(key)}: string' for key in keys)}>"
    # Spark resolves names case-insensitively, so struct fields are accessed by position.
    positional_schema = (
        f"struct<{', '.join(f'_{position}: string' for position in range(len(keys)))}>"
    )

    def extract_value_sql(
        steps: Sequence[str | int], line_sql: str, struct_sql: str
    ) -> str:
        field_sql = f"{struct_sql}._{keys.index(steps[0])}"
        return (
            field_sql
            if len(steps) == 1
            else f"if({field_sql} IS NULL, NULL, {_extract_nested_text_sql(line_sql, steps)})"
        )

    parsed_df = lines.filter(~is_blank(col("line"))).selectExpr(
        "*", f"{_wrapped_parse_sql('line', object_schema)} AS _json"
    )
    first_pass_exprs = [
        extract_value_sql(steps, "line", f"CAST(_json.items[0] AS {positional_schema})")
        for steps in paths
    ]
    parsed_df = parsed_df.selectExpr(
        "*",
        f"if({_IS_SINGLE_OBJECT}, array({', '.join(first_pass_exprs)}), NULL) AS _first",
    )

    # Spark converts a number with a fraction or exponent to a string via a double, which would lose the last digits
    # of a 64-bit ID. The few values that may be affected are reparsed with such numbers quoted.
    precision_checks = [
        _may_lose_precision_sql(f"_first[{index}]", field.type)
        for index, field in enumerate(fields)
    ]
    exact_exprs = [extract_value_sql(steps, "_quoted", "_members") for steps in paths]
    corrected_sql = ", ".join(
        f"if({check}, {exact_exprs[index]}, _first[{index}])"
        for index, check in enumerate(precision_checks)
    )
    reparse_sql = (
        f"CAST(from_json(_quoted, {sql_literal(object_schema)}) AS {positional_schema})"
    )
    corrected_sql = let(
        f"array({corrected_sql})", _quoted=_QUOTE_FLOATS_SQL, _members=reparse_sql
    )
    values_df = parsed_df.selectExpr(
        "*", f"if({' OR '.join(precision_checks)}, {corrected_sql}, _first) AS _texts"
    )
    return cast_and_validate_records(
        values_df.drop("_json", "_first"), fields, max_text_bytes
    )


def json_key_types(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key of each well-formed line, with the `json_type` of the key's last value."""
    # Prefix every JSON string with a marker to distinguish "1" from 1 once both are read as strings.
    prefixed_line = r"""regexp_replace(line, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""
    passthrough_cols = [sql_name(name) for name in lines.columns if name != "line"]
    deduplicated_entries = let(
        """if(size(array_distinct(_keys)) = size(_keys), _all,
            filter(_all, (_one, _at) -> NOT array_contains(slice(_keys, _at + 2, size(_keys)), _one.key)))""",
        _json=_wrapped_parse_sql(prefixed_line, "map<string, string>"),
        _all=f"if({_IS_SINGLE_OBJECT}, map_entries(_json.items[0]), NULL)",
        _keys="_all.key",
    )
    return lines.selectExpr(
        *passthrough_cols, f"inline({deduplicated_entries})"
    ).selectExpr(
        *passthrough_cols,
        "substr(key, 2) AS json_key",
        """CASE left(coalesce(value, 'null'), 1)
            WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
        END AS json_type""",
    )


def parse_json_path(source: str) -> list[str | int]:
    """Split a path like `$.client['flags'][0]` into keys and array indexes. Without a leading `$`, it is one key."""
    if not source.startswith("$"):
        return [source]
    matches = list(_PATH_STEP.finditer(source, 1))
    steps = [int(match[4]) if match[4] else match[match.lastindex] for match in matches]
    if (
        "".join(match[0] for match in matches) != source[1:]
        or not steps
        or isinstance(steps[0], int)
    ):
        raise ValueError(f"not a path to one value inside an object: {source!r}")
    return steps


def fields_from_paths(
    paths: Sequence[str], columns: Mapping[str, str]
) -> tuple[Field, ...]:
    """Map JSON paths to columns by position."""
    if len(paths) != len(columns):
        raise ValueError(f"{len(paths)} JSON paths cannot fill {len(columns)} columns")
    return tuple(
        Field(path, column, data_type)
        for path, (column, data_type) in zip(paths, columns.items())
    )


def read_json_paths(spark: SparkSession, paths_file: str) -> list[str]:
    """Read the paths from a JSONPaths file of the form `{"jsonpaths": ["$.ts", ...]}`."""
    document = json.loads(spark.read.text(paths_file, wholetext=True).first().value)
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(paths, list) or not all(
        isinstance(path, str) and path.startswith("$") for path in paths
    ):
        raise ValueError(
            f"{paths_file} must hold an object whose 'jsonpaths' is a list of paths"
        )
    return paths


def write_json_paths(spark: SparkSession, paths: Sequence[str], output_dir: str) -> str:
    """Write a JSONPaths file to a new directory and return the location to pass to `read_json_paths`."""
    spark.range(1, numPartitions=1).select(
        lit(json.dumps({"jsonpaths": list(paths)}))
    ).write.text(output_dir)
    return output_dir


def _wrapped_parse_sql(json_sql: str, object_type: str) -> str:
    """Return SQL that parses a line so that `_IS_SINGLE_OBJECT` can check whether it is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content, so the line is parsed as the first of two
    array elements: anything other than a single value invalidates the array or changes its size. Trailing content
    cannot close the wrapper early either, as the line would have to contain its own hash.
    """
    wrapped = f"""concat('{{"items":[', {json_sql}, ',null],"closed":', string(xxhash64(line)), '}}')"""
    schema = sql_literal(f"items array<{object_type}>, closed bigint, error string")
    return f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"


def _may_lose_precision_sql(value_sql: str, data_type: str) -> str:
    """Return a SQL predicate for whether parsing a value as a double may have overflowed or lost needed precision."""
    overflowed = f"""endswith({value_sql}, 'Infinity"')"""
    if data_type == "double":
        return overflowed
    return f"({overflowed} OR {value_sql} >= '-' AND {value_sql} < ':' AND contains({value_sql}, '.'))"


def _extract_nested_text_sql(json_sql: str, steps: Sequence[str | int]) -> str:
    """Return SQL for the string at a nested path. The schema covers only that path, so other structures yield null."""
    data_type = "string"
    for step in reversed(steps):
        data_type = (
            f"array<{data_type}>"
            if isinstance(step, int)
            else f"struct<{sql_name(step)}: {data_type}>"
        )
    value_sql = f"from_json({json_sql}, {sql_literal(data_type)})"
    for step in steps:
        value_sql = (
            f"get({value_sql}, {step})"
            if isinstance(step, int)
            else f"{value_sql}.{sql_name(step)}"
        )
    return value_sql
