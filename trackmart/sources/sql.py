"""DuckDB reference SQL for the staging queries. The tests compare each query's output with its reference."""

from __future__ import annotations

from collections.abc import Sequence

from trackmart.schemas import CSV_FIELDS, LOG_FIELDS, SONG_FIELDS, Field

_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'


def _reject_reason_sql(raw_value: str, data_type: str) -> str:
    fraction_check = (
        f"WHEN CAST({raw_value} AS DOUBLE) % 1 != 0 THEN 'not_whole'"
        if data_type != "double"
        else ""
    )
    return f"""CASE WHEN coalesce({raw_value}, '') = '' THEN NULL
        WHEN NOT regexp_full_match({raw_value}, {_NUMBER_PATTERN}) THEN 'not_a_number'
        WHEN NOT coalesce(isfinite(TRY_CAST({raw_value} AS DOUBLE)), false) THEN 'out_of_range' {fraction_check}
        WHEN TRY_CAST({raw_value} AS {data_type}) IS NULL THEN 'out_of_range' END"""


def _typed_records_sql(
    lines_sql: str, parse_expr: str, fields: Sequence[Field], raw_values: Sequence[str]
) -> str:
    """Build a query for each record's typed fields and validation errors. `parse_expr` is null for a malformed line."""
    typed_cols = [
        f'TRY_CAST({raw_value} AS {field.type}) AS "{field.column}"'
        for field, raw_value in zip(fields, raw_values)
    ]
    errors = [
        "{field: '*', raw_value: line, reason: CASE WHEN parsed IS NULL THEN 'malformed' END}"
    ]
    errors += [
        f"{{field: '{field.source}', raw_value: {raw_value}, reason: {_reject_reason_sql(raw_value, field.type)}}}"
        for field, raw_value in zip(fields, raw_values)
        if field.type != "string"
    ]
    return rf"""
        SELECT file_path, line_no, {", ".join(typed_cols)},
               list_filter([{", ".join(errors)}], lambda problem: problem.reason IS NOT NULL) AS problems
        FROM (SELECT *, {parse_expr} AS parsed FROM ({lines_sql}) WHERE regexp_matches(line, '\S'))"""


def json_records_sql(lines_sql: str, fields: Sequence[Field]) -> str:
    """Build a query that parses the JSON lines returned by `lines_sql` into records."""
    return _typed_records_sql(
        lines_sql,
        JSON_OBJECT,
        fields,
        [f"(parsed ->> '$.{field.source}')" for field in fields],
    )


def csv_records_sql(fields: Sequence[Field]) -> str:
    """Build a query that parses the CSV files into records."""
    parse_expr = f"""CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),){{{len(fields)}}}') THEN list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda text: CASE WHEN starts_with(text, '"') THEN replace(text[2:-2], '""', '"') ELSE text END) END"""
    raw_values = [f"parsed[{position}]" for position in range(1, len(fields) + 1)]
    return _typed_records_sql(
        "SELECT * FROM csv_lines WHERE line_no > 1", parse_expr, fields, raw_values
    )


def valid_records_sql(records_sql: str) -> str:
    """Build a query that keeps only the records without validation errors."""
    return f"SELECT * EXCLUDE (problems) FROM ({records_sql}) WHERE len(problems) = 0"


JSON_OBJECT = "CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END END"
LOG_LINES = "SELECT * FROM log_lines WHERE ends_with(file_path, '.json')"
ALL_SONG_LINES = r"""
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, rtrim(unnest(lines), chr(10)) AS line
    FROM (SELECT file_path, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines FROM song_files)"""
SONG_LINES = f"SELECT * FROM ({ALL_SONG_LINES}) WHERE ends_with(file_path, '.json')"

LOG_RECORDS = json_records_sql(LOG_LINES, LOG_FIELDS)
SONG_RECORDS = json_records_sql(SONG_LINES, SONG_FIELDS)
CSV_RECORDS = csv_records_sql(CSV_FIELDS)

STAGE_LOG_FILES_SQL = valid_records_sql(LOG_RECORDS)
STAGE_SONG_FILES_SQL = valid_records_sql(SONG_RECORDS)
STAGE_CSV_FILES_SQL = valid_records_sql(CSV_RECORDS)

STAGE_LOG_BY_PATHS_SQL = valid_records_sql(
    json_records_sql(
        LOG_LINES,
        (
            Field("userId", "user_id", "bigint"),
            Field("ts", "ts", "bigint"),
            Field("page", "page", "string"),
            Field("registration", "registration", "bigint"),
            Field("client.app.version", "app_version", "string"),
            Field("client.flags[0]", "first_flag", "string"),
            Field("referrer", "referrer", "string"),
        ),
    )
)

FIRST_SONG_RECORDS_SQL = valid_records_sql(
    f"SELECT * FROM ({SONG_RECORDS}) QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1"
)
