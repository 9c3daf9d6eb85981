"""Bulk loads from files into staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmart.errors import RejectedRecordsError
from trackmart.functions.text import is_blank
from trackmart.operators.merge import first_per_key
from trackmart.schemas import ORIGIN_COLUMNS, Field
from trackmart.sources.csv_records import CsvFormat, read_csv
from trackmart.sources.json_records import (
    fields_from_paths,
    parse_json,
    read_json_paths,
)
from trackmart.sources.lines import read_lines
from trackmart.sources.records import IS_INVALID, quarantine_invalid_records
from trackmart.storage import Table, temporary_steps

JSON_SUFFIX = ".json"


def stage(
    records: DataFrame, table: Table, quarantine: Table, strict: bool = False
) -> None:
    """Append valid records to the table and quarantine invalid ones. Valid records are parsed and written only once.

    In strict mode, any invalid record fails the load before the table changes. The quarantine table holds the reasons.
    """
    handle_rejected = (
        partial(refuse_any, quarantine=quarantine) if strict else quarantine.append
    )
    table.append_except(
        records,
        IS_INVALID,
        lambda invalid_df: handle_rejected(quarantine_invalid_records(invalid_df)),
    )


def refuse_any(rejected: DataFrame, quarantine: Table) -> None:
    """If there are rejected rows, quarantine them and raise `RejectedRecordsError` with their location."""
    if not rejected.isEmpty():
        quarantine.append(rejected)
        raise RejectedRecordsError(
            f"{rejected.count()} records cannot be loaded; see {quarantine.data_folder()}"
        )


@temporary_steps()
def stage_json(
    location: str,
    fields: Sequence[Field],
    table: Table,
    quarantine: Table,
    strict: bool = False,
) -> None:
    """Stage every `.json` file under a location."""
    stage(
        parse_json(read_lines(table.spark, location, JSON_SUFFIX), fields),
        table,
        quarantine,
        strict,
    )


def stage_json_by_paths(
    location: str,
    paths_file: str,
    table: Table,
    quarantine: Table,
    strict: bool = False,
) -> None:
    """Stage `.json` files using a JSONPaths file, whose paths map to the table's data columns by position."""
    columns = {
        name: data_type
        for name, data_type in table.spec.columns.items()
        if name not in ORIGIN_COLUMNS
    }
    fields = fields_from_paths(read_json_paths(table.spark, paths_file), columns)
    stage_json(location, fields, table, quarantine, strict)


@temporary_steps()
def stage_csv(
    location: str,
    fields: Sequence[Field],
    table: Table,
    quarantine: Table,
    csv_format: CsvFormat = CsvFormat(),
    strict: bool = False,
) -> None:
    """Stage every delimited file under a location."""
    stage(
        read_csv(table.spark, location, fields, csv_format), table, quarantine, strict
    )


def first_nonblank_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file."""
    return first_per_key(
        lines.filter(~is_blank(col("line"))), ["file_path"], ["line_no"]
    )
