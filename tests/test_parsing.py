"""Tests for line reading and JSON/CSV parsing. All malformed input here is synthetic."""

from __future__ import annotations

import csv
import io
import json

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.samples import extract_archive, write_data_dir, write_files
from tests.support import assert_same_rows, get_final_plan, rows_of
from tests.support import settings as spark_settings
from trackmart import schemas
from trackmart.errors import RejectedRecordsError
from trackmart.quality.files import build_manifest
from trackmart.schemas import Field
from trackmart.sources import csv_records, staging
from trackmart.sources.csv_records import CsvFormat, parse_csv, write_quoted_csv
from trackmart.sources.dataset import ARCHIVES, table_path
from trackmart.sources.json_records import json_key_types, parse_json, parse_json_path
from trackmart.sources.lines import LINES_DDL, read_lines
from trackmart.storage import TableSpec

ABC_FIELDS = [Field(name, name, "string") for name in "abc"]
ONE_LINE_TEXT = st.text(st.sampled_from("ab ,;\"'\\#\t\0é𝄞"), max_size=6)


def lines(spark, texts, start=1):
    return spark.createDataFrame(
        [("f", line_no, text) for line_no, text in enumerate(texts, start)], LINES_DDL
    )


def get_parse_results(records_df, column):
    """Return each record's column value, or its first rejection reason if invalid, in line order."""
    return [
        row.problems[0].reason if row.problems else row[column]
        for row in records_df.orderBy("line_no").collect()
    ]


@pytest.mark.parametrize("archive", ARCHIVES)
def test_directory_and_archive_yield_same_lines(spark, awkward_dir, tmp_path, archive):
    input_dir = extract_archive(awkward_dir, archive, tmp_path / "a b+c [1]%")
    archive_path = table_path(awkward_dir, archive)
    assert_same_rows(
        read_lines(spark, input_dir).collect(),
        read_lines(spark, archive_path).collect(),
    )
    assert rows_of(build_manifest(spark, input_dir, ".json")) == rows_of(
        build_manifest(spark, archive_path, ".json")
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 3001)
    ]
    input_dir = write_files(
        tmp_path, {"big.csv": "\r\n".join(texts), "deep/small.csv": "one\n"}
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = rows_of(read_lines(spark, input_dir, whole_file_bytes=100))
    assert actual == [
        *(("big.csv", line_no, text) for line_no, text in enumerate(texts, 1)),
        ("deep/small.csv", 1, "one"),
    ]


def test_bom_and_crlf_parse_identically_in_small_large_and_archived_files(
    spark, tmp_path
):
    content = '\ufeff{"a":"x"}\r\n\r\n{"a":"\ufeff"}\r\n'
    input_dir = write_files(tmp_path / "files", {"f.json": content})
    data_dir = write_data_dir(
        tmp_path, song_files=[{"file_path": "f.json", "content": content}]
    )
    for location, size_limit in (
        (input_dir, 1000),
        (input_dir, 1),
        (table_path(data_dir, "song_files"), 1000),
    ):
        records_df = parse_json(
            read_lines(spark, location, whole_file_bytes=size_limit), ABC_FIELDS
        )
        assert rows_of(records_df.select("line_no", "a", "problems")) == [
            (1, "x", None),
            (3, "\ufeff", None),
        ]


def test_reads_and_lists_files_spark_treats_as_hidden(spark, tmp_path):
    names = [
        ".h.json",
        "_late/.deep/_x.json",
        "_late/a.json",
        "_metadata.json",
        "_x=1.json",
        "x/_x.json",
        "x/x.json",
    ]
    input_dir = write_files(
        tmp_path, {**{name: name for name in names}, "_SUCCESS": ""}
    )
    for size_limit in (1, 1000):
        assert rows_of(
            read_lines(spark, input_dir, ".json", whole_file_bytes=size_limit)
        ) == [(name, 1, name) for name in names]
    assert rows_of(
        read_lines(spark, input_dir, prefixes=[".", "_l"]).select("line")
    ) == [(name,) for name in names[:3]]
    manifest_df = build_manifest(spark, input_dir, ".json").select(
        "file_path", "records"
    )
    assert dict(manifest_df.collect()) == {**dict.fromkeys(names, 1), "_SUCCESS": 0}


def test_filters_files_by_suffix_prefix_and_range(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        dict.fromkeys(["a/1.json", "a/1.json.tmp", "a/2/deep.json", "b/1.json"], "{}"),
    )

    def list_paths(**filters):
        return sorted(
            row.file_path
            for row in read_lines(spark, input_dir, ".json", **filters).collect()
        )

    assert list_paths() == ["a/1.json", "a/2/deep.json", "b/1.json"]
    assert list_paths(prefixes=["a/1", "a/2"]) == ["a/1.json", "a/2/deep.json"]
    assert list_paths(prefixes=["a", "a/1"]) == ["a/1.json", "a/2/deep.json"]
    assert list_paths(prefixes=["nowhere/"]) == []
    assert list_paths(between=("a/2", "b/1.json")) == ["a/2/deep.json", "b/1.json"]


def test_line_must_be_exactly_one_json_object(spark):
    malformed = [
        '{"a":"x"',
        '{"a":"x"} junk',
        "{}{}",
        "{},{}",
        "{},null",
        "[{}]",
        "null",
        "17",
        "{'a':'x'}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":"x",}',
        '{"z":"\\q"}',
        '{"a":"\\q"}',
        '{"a":01}',
        '{}],"other":[{}',
        '{"a":1.}',
    ]
    malformed += ['{"a":1},null],"closed":true}', '{"a":1},null],"closed":0}']
    assert get_parse_results(parse_json(lines(spark, malformed), ABC_FIELDS), "a") == [
        "malformed"
    ] * len(malformed)
    assert parse_json(lines(spark, ["", " \t"]), ABC_FIELDS).count() == 0


def test_string_fields_preserve_json_text_of_non_string_values(spark):
    cases = {
        ' { "a" : "\\u00e9\\/" } ': "é/",
        '{"a":1.50}': "1.50",
        '{"b":"\\"1.0","c":-12,"a":-1E400}': "-1E400",
        '{"a":{"b":1.5}}': '{"b":1.5}',
        '{"b":2.50,"a":[{"b":1.5}]}': '[{"b":1.5}]',
        '{"a":true}': "true",
        '{"a":{"x": [1, "y"]}}': '{"x":[1,"y"]}',
        '{"a":""}': "",
        '{"A":"other case"}': None,
        '{"a":"first","a":"last"}': "last",
        '{"a":"x,\\"b\\":1.5}"}': 'x,"b":1.5}',
    }
    assert get_parse_results(parse_json(lines(spark, cases), ABC_FIELDS), "a") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        ("int", {"8": 8, '"8"': 8, '"+8"': 8, "8.0": 8, '"1.7E+3"': 1700, "800e-2": 8}),
        (
            "int",
            {
                "-8.0": -8,
                "1.0000000000000000001": "not_whole",
                "-0.0": 0,
                "0e99": 0,
                '""': None,
            },
        ),
        (
            "int",
            {
                "2.5": "not_whole",
                "1e-40": "not_whole",
                "2147483648": "out_of_range",
                "1e400": "out_of_range",
            },
        ),
        (
            "int",
            {
                '" 8"': "not_a_number",
                '"8d"': "not_a_number",
                '"."': "not_a_number",
                "[8]": "not_a_number",
            },
        ),
        (
            "bigint",
            {
                "9007199254740993.0": 2**53 + 1,
                "9223372036854775807": 2**63 - 1,
                "9.3e18": "out_of_range",
            },
        ),
        (
            "bigint",
            {
                '"1e2147483647"': "out_of_range",
                '"1e-99999999999"': "not_whole",
                '"-9.2e18"': -92 * 10**17,
            },
        ),
        (
            "double",
            {
                '"1.5"': 1.5,
                '".5"': 0.5,
                "1e3": 1000.0,
                '"NaN"': "not_a_number",
                "1e999": "out_of_range",
            },
        ),
    ],
)
def test_numeric_cast_returns_value_or_rejection_reason(spark, data_type, cases):
    records_df = parse_json(
        lines(spark, [f'{{"n":{text}}}' for text in cases]),
        [Field("n", "n", data_type)],
    )
    assert get_parse_results(records_df, "n") == list(cases.values())


def test_escaped_or_duplicate_key_preserves_numeric_precision(spark):
    texts = [
        '{"\\u0074s":9007199254740993.0}',
        '{"ts":1.5, "ts" : 9.007199254740993e15}',
    ]
    assert (
        get_parse_results(
            parse_json(lines(spark, texts), [Field("ts", "ts", "bigint")]), "ts"
        )
        == [2**53 + 1] * 2
    )


def test_json_is_parsed_once_and_cast_in_whole_stage_codegen(spark):
    plan_nodes = get_final_plan(
        parse_json(lines(spark, ["{}"]), schemas.LOG_FIELDS).filter("ts > 0")
    ).splitlines()
    assert sum("xxhash64" in node and "from_json" in node for node in plan_nodes) == 1
    assert any("*(" in node and "AS _usual_15" in node for node in plan_nodes)


@pytest.mark.parametrize("parse", [parse_json, parse_csv])
def test_filter_is_not_pushed_below_passthrough_generator(spark, parse):
    plan_nodes = get_final_plan(
        parse(lines(spark, ["{}", "{}"]), schemas.CSV_FIELDS).filter(
            "artist = 'sought'"
        )
    ).splitlines()
    [generator_index] = [
        i for i, node in enumerate(plan_nodes) if "Generate inline" in node
    ]
    assert "*(" in plan_nodes[generator_index]
    assert [
        i < generator_index for i, node in enumerate(plan_nodes) if "sought" in node
    ] == [True]


def test_json_path_returns_null_on_structure_mismatch(spark):
    cases = {
        '{"c":{"f":[{"v":"x"},{"v":4.10}]}}': "4.10",
        '{"c":{"f":[{"v":"x"}]}}': None,
        '{"c":{"f":{"v":"x"}}}': None,
        '{"c":"{\\"f\\":[{},{\\"v\\":1}]}"}': None,
        '{"c":null}': None,
    }
    records_df = parse_json(
        lines(spark, cases), [Field("$['c'].f[1].v", "v", "string")]
    )
    assert get_parse_results(records_df, "v") == list(cases.values())


@pytest.mark.parametrize("path", ["$", "$[0]", "$.a[*]", "$..a", "$.a["])
def test_rejects_json_paths_that_do_not_select_a_single_field(path):
    with pytest.raises(ValueError, match="not a path"):
        parse_json_path(path)


def test_json_key_types_distinguishes_quoted_numbers_and_deduplicates_keys(spark):
    key_types_df = json_key_types(
        lines(
            spark, ['{"a":1,"b":"1","c":null,"d":[],"a":{},"":false,"e":"null"}', "[1]"]
        )
    )
    expected = {
        "a": "object",
        "b": "string",
        "c": "null",
        "d": "array",
        "": "boolean",
        "e": "string",
    }
    assert rows_of(key_types_df.select("json_key", "json_type")) == sorted(
        expected.items()
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[ONE_LINE_TEXT] * 3), min_size=60, max_size=120),
    st.sampled_from([',"', ";'", "|\\"]),
)
def test_csv_and_json_round_trip(spark, rows, dialect):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=dialect[0], quotechar=dialect[1], lineterminator="\n"
    ).writerows(rows)
    csv_df = parse_csv(
        lines(spark, buffer.getvalue().split("\n")),
        ABC_FIELDS,
        CsvFormat(*dialect, header_lines=0),
    )
    json_df = parse_json(
        lines(spark, [json.dumps(dict(zip("abc", row))) for row in rows]), ABC_FIELDS
    )
    assert (
        rows_of(csv_df.select(*"abc"))
        == rows_of(json_df.select(*"abc"))
        == sorted(rows)
    )


def test_csv_requires_matching_field_count_and_closed_quotes(spark):
    cases = {
        "1,2": "malformed",
        "1,2,3,": "malformed",
        '1,2,"3': "malformed",
        '"1"x,2,3': "malformed",
        'a"b,,': 'a"b',
    }
    records_df = parse_csv(
        lines(spark, ["first header", "second header", *cases]),
        ABC_FIELDS,
        CsvFormat(header_lines=2),
    )
    assert get_parse_results(records_df, "a") == list(cases.values())


@settings(max_examples=2, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(*[st.text("a ;'\r\n", max_size=6)] * 3), min_size=150, max_size=200
    )
)
def test_multiline_csv_allows_line_breaks_in_quoted_fields(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quotechar="'").writerows(
        [("the", "header", "line"), *rows]
    )
    records_df = parse_csv(
        lines(spark, buffer.getvalue().split("\n")),
        ABC_FIELDS,
        CsvFormat(";", "'", multiline=True),
    )
    assert rows_of(records_df.select("record_no", *"abc")) == [
        (record_no, *row) for record_no, row in enumerate(rows, 1)
    ]


def test_invalid_multiline_record_is_quarantined_in_full(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_SLICE_LINES", 2)
    content = (
        'a,n\r\n5" disc,1\r\n"x\r\n\r\ny",two\r\n\r\n"p\nq","2"\r\n"never closed\nb,3\n'
    )
    input_dir = write_files(tmp_path / "in", {"f.csv": content})
    fields = [ABC_FIELDS[0], Field("n", "n", "int")]
    table = warehouse.table(
        TableSpec("staged", {"record_no": "bigint", "a": "string", "n": "int"})
    )
    quarantine = warehouse.table(schemas.QUARANTINE)
    staging.stage_csv(input_dir, fields, table, quarantine, CsvFormat(multiline=True))
    assert rows_of(table.read()) == [(1, '5" disc', 1), (3, "p\nq", 2)]
    expected_rejects = [(3, '"x\r\n\r\ny",two'), (9, '"never closed\nb,3')]
    assert rows_of(quarantine.read().select("line_no", "record")) == expected_rejects


def test_write_quoted_csv_writes_header_and_crlf_and_preserves_values(spark, tmp_path):
    write_quoted_csv(
        spark.createDataFrame([(' é"\\ ', "")], "a string, b string").coalesce(1),
        str(tmp_path / "out"),
    )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_bytes().decode() == '"a","b"\r\n" é""\\ ",""\r\n'


def test_invalid_records_are_quarantined_and_fail_strict_load(
    spark, warehouse, tmp_path
):
    input_dir = write_files(
        tmp_path / "logs", {"day.json": '{"ts":1}\n\n{"ts":"noon","status":2.5}\n'}
    )
    table = warehouse.table(schemas.STAGING_EVENTS)
    quarantine = warehouse.table(schemas.QUARANTINE)
    with pytest.raises(RejectedRecordsError, match="1 records .* see .*quarantine"):
        staging.stage_json(
            input_dir, schemas.LOG_FIELDS, table, quarantine, strict=True
        )
    assert table.read().count() == 0
    problems = [("status", "2.5", "not_whole"), ("ts", "noon", "not_a_number")]
    assert rows_of(quarantine.read()) == [
        ("day.json", 3, '{"ts":"noon","status":2.5}', problems)
    ]

    staging.stage_json(input_dir, schemas.LOG_FIELDS, table, quarantine)
    assert rows_of(table.read().select("line_no", "ts")) == [(1, 1)]


def test_jsonpaths_file_requires_one_path_per_column(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "logs/day.json": '{"ts":1}',
            "paths.json": '{"jsonpaths": ["$.ts", "$.page"]}',
        },
    )
    quarantine = warehouse.table(schemas.QUARANTINE)
    table = warehouse.table(TableSpec("narrow", {"ts": "bigint"}))
    with pytest.raises(ValueError, match="2 JSON paths cannot fill 1 columns"):
        staging.stage_json_by_paths(
            f"{input_dir}/logs", f"{input_dir}/paths.json", table, quarantine
        )
