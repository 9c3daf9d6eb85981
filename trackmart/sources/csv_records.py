"""Parse delimited text into typed records and write DataFrames as fully quoted CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trackmart.functions.sql_text import let, sql_literal
from trackmart.functions.text import is_blank
from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import with_running_totals
from trackmart.schemas import Field
from trackmart.sources.lines import clean_lines, read_lines
from trackmart.sources.records import cast_and_validate_records
from trackmart.storage import materialize

# An unterminated quote consumes the rest of its file. Such a record is quarantined in chunks of this many lines.
MOST_RECORD_LINES = 100_000
_SLICE_LINES = 1 << 16


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options. A quote inside a quoted field is escaped by doubling it.

    By default each line is one record, so a malformed record cannot corrupt the next. Set `multiline` to allow line
    breaks in quoted fields.
    """

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1
    multiline: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise ValueError(
                "delimiter and quote must be two different single characters"
            )
        if self.header_lines < 0:
            raise ValueError("header_lines must not be negative")

    def pattern(self, template: str) -> str:
        """Render a regex template as a SQL literal, filling `{delimiter}`, `{quote}`, `{quoted_text}` and `{field}`."""
        delimiter, quote = (
            f"\\x{{{ord(character):x}}}" for character in (self.delimiter, self.quote)
        )
        quoted_text = f"(?:[^{quote}]++|{quote}{quote})*+"
        field = f"(?:{quote}{quoted_text}{quote}|(?!{quote})[^{delimiter}]*+)"
        return sql_literal(
            template.format(
                delimiter=delimiter, quote=quote, quoted_text=quoted_text, field=field
            )
        )


def read_csv(
    spark: SparkSession,
    location: str,
    fields: Sequence[Field],
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read and parse every file under `location` as CSV."""
    return parse_csv(
        read_lines(spark, location, keep_returns=csv_format.multiline),
        fields,
        csv_format,
    )


def parse_csv(
    lines: DataFrame,
    fields: Sequence[Field],
    csv_format: CsvFormat = CsvFormat(),
    max_text_bytes: int | None = None,
) -> DataFrame:
    """Parse each non-header, non-blank line into a record. Fields map to columns by position; empty strings stay ''.

    Fields with the same source read the same position. For a multiline format, `lines` must retain carriage returns;
    each record then gets the `line_no` of its first line and a 1-based `record_no` within its file.
    """
    data_df = lines.filter(col("line_no") > csv_format.header_lines)
    data_df = (
        _merge_multiline_records(data_df, csv_format)
        if csv_format.multiline
        else data_df.filter(~is_blank(col("line")))
    )
    source_names = list(dict.fromkeys(field.source for field in fields))
    delimiter = sql_literal(csv_format.delimiter)
    quote = sql_literal(csv_format.quote)
    # Fast path: extract fields without embedded quotes in a single codegen pass. A sentinel quote is appended to the
    # line and is matched only if none of the line's fields has an embedded quote.
    plain_field_regex = csv_format.pattern(
        r"\G{delimiter}({quote}?)((?<={quote})[^{quote}]*+|{quote}\z|[^{delimiter}{quote}]*+)\1(?={delimiter}|\z)"
    )
    line_with_sentinel = f"concat({delimiter}, line, {delimiter}, {quote})"
    split_df = data_df.selectExpr(
        "*",
        f"regexp_extract_all({line_with_sentinel}, {plain_field_regex}, 2) AS _plain",
    )
    fast_path_matched = f"get(_plain, {len(source_names)}) = {quote}"
    values_sql = f"if({fast_path_matched}, _plain, {_split_fields_sql(csv_format, len(source_names))})"
    if len(source_names) < len(fields):
        projection = ", ".join(
            f"_all[{source_names.index(field.source)}]" for field in fields
        )
        values_sql = let(f"nvl2(_all, array({projection}), NULL)", _all=values_sql)
    split_df = split_df.withColumn(
        "_texts",
        expr(
            f"if(_part = 0, {values_sql}, NULL)" if csv_format.multiline else values_sql
        ),
    )
    return cast_and_validate_records(
        split_df.drop("_plain", "_part"), fields, max_text_bytes
    )


def write_quoted_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files to a new directory, with headers, CRLF line endings and all values quoted and untrimmed."""
    rows.write.csv(
        folder,
        header=True,
        quoteAll=True,
        escape='"',
        lineSep="\r\n",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _split_fields_sql(csv_format: CsvFormat, count: int) -> str:
    """Return SQL that splits a line into unquoted values, or yields null unless it has exactly `count` valid fields."""
    delimiter = sql_literal(csv_format.delimiter)
    quote = sql_literal(csv_format.quote)
    field_regex = csv_format.pattern(r"\G{delimiter}({field})")
    well_formed = f"size(_fields) = {count} AND array_join(_fields, {delimiter}) = line"
    unquoted = (
        f"replace(substr(_field, 2, length(_field) - 2), {quote} || {quote}, {quote})"
    )
    values_sql = f"transform(_fields, _field -> if(startswith(_field, {quote}), {unquoted}, _field))"
    return let(
        f"if({well_formed}, {values_sql}, NULL)",
        _fields=f"regexp_extract_all({delimiter} || line, {field_regex})",
    )


def _merge_multiline_records(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Merge the lines of each multiline record without requiring any task to scan a file from the start.

    For each line, compute whether it ends inside quotes for both start states: outside and inside quotes. If the two
    results agree, the line resets the state; otherwise it preserves or toggles the previous state. The state after
    each line then follows from the last reset and the number of toggles since, both of which are running aggregates.
    """
    rest_of_field = r"[^{delimiter}]*+{delimiter}"
    ends_in_quotes = r"(?:{field}" + rest_of_field + r")*+{quote}{quoted_text}\z"
    from_outside_regex = csv_format.pattern(rf"\A{ends_in_quotes}")
    from_inside_regex = csv_format.pattern(
        r"\A{quoted_text}(?:\z|{quote}" + rest_of_field + ends_in_quotes + ")"
    )

    def with_running_aggregate(
        rows: DataFrame, output_col: str, value_sql: str, aggregate: str = "sum"
    ) -> DataFrame:
        terms_df = rows.withColumn("_term", expr(value_sql))
        return with_running_totals(
            terms_df,
            ["file_path"],
            "line_no",
            {output_col: "_term"},
            _SLICE_LINES,
            aggregate,
        ).drop("_term")

    state_df = lines.select(
        "file_path",
        "line_no",
        is_blank(col("line")).alias("is_blank"),
        expr(f"int(line RLIKE {from_outside_regex}) AS from_outside"),
        expr(f"int(line RLIKE {from_inside_regex}) AS from_inside"),
    )
    state_df = with_running_aggregate(
        state_df, "flips", "int(from_outside > from_inside)"
    )
    reset_sql = (
        "if(from_outside = from_inside, 2 * line_no + (from_outside + flips) % 2, 0)"
    )
    state_df = with_running_aggregate(state_df, "settled", reset_sql, "max").withColumn(
        "is_open", expr("(settled + flips) % 2 = 1")
    )
    state_df = state_df.filter("is_open OR NOT is_blank").select(
        "file_path", "line_no", "is_open"
    )
    numbered_df = with_running_aggregate(state_df, "ended", "int(NOT is_open)")
    numbered_df = materialize(
        numbered_df.selectExpr(
            "file_path", "line_no", "ended + int(is_open) AS record_no"
        )
    )

    record_starts_df = numbered_df.groupBy("file_path", "record_no").agg(
        F.min("line_no").alias("start")
    )
    chunks_df = lookup_join(
        numbered_df, record_starts_df, ["file_path", "record_no"], "inner"
    )
    chunks_df = chunks_df.selectExpr(
        "file_path",
        "line_no",
        "record_no",
        f"(line_no - start) DIV {MOST_RECORD_LINES} AS _part",
    )
    joined_df = lines.join(chunks_df, ["file_path", "line_no"])
    merged_line = expr(
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS line"
    )
    records_df = joined_df.groupBy(*joined_df.drop("line_no", "line").columns).agg(
        F.min("line_no").alias("line_no"), merged_line
    )
    return clean_lines(records_df)
