"""Table load strategies: append, replace, insert-ignore, upsert and partition rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from trackmart.functions.times import date_in_filter
from trackmart.operators.conform import conform_to_schema
from trackmart.operators.merge import new_keys, apply_upsert
from trackmart.session import create_literal_df
from trackmart.storage import Table, TableSpec, materialize_measured, temporary_steps
from trackmart.storage.files import Folder
from trackmart.storage.rewrites import Transform, rewrite_files
from trackmart.storage.table import FILE_COLUMN

LoadMode = Literal["replace", "append"]


def _resolve_query(table: Table, query: DataFrame | str) -> DataFrame:
    """Return the query as a DataFrame.

    DataFrame columns match the table by name. SQL columns match by position, as in `INSERT INTO ... SELECT`.
    """
    if isinstance(query, str):
        return conform_to_schema(
            table.spark.sql(query), table.spec.columns, by="position", strict=True
        )
    return query


def load_fact(table: Table, query: DataFrame | str) -> None:
    """Append the query result to a fact table. Facts are historical records, so there is no replace mode."""
    table.append(_resolve_query(table, query))


def load_dimension(
    table: Table, query: DataFrame | str, mode: LoadMode = "replace"
) -> None:
    """Overwrite a dimension table with the query result, even if it is empty, or append the result."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    write = table.replace if mode == "replace" else table.append
    write(_resolve_query(table, query))


def insert_ignore(table: Table, rows: DataFrame, order: Sequence[str]) -> None:
    """Append the first row of each key that is not yet in the table. Existing rows are never updated."""
    table.append(new_keys(table.read(), rows, table.spec.key, order))


def upsert(
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    update: Sequence[str] | None = None,
) -> None:
    """Insert new keys and overwrite the `update` columns (by default all non-key columns) of existing keys."""
    merge_by_key(
        table,
        rows,
        lambda existing: apply_upsert(existing, rows, table.spec.key, order, update),
    )


@temporary_steps()
def merge_by_key(table: Table, rows: DataFrame, merge: Transform) -> None:
    """Replace the existing rows with `merge(existing)`, which must change only the keys that occur in `rows`.

    For a clustered table, only the files containing those keys are rewritten. They are found by scanning just the key
    columns, pruned to the range of the leading key column in `rows`.
    """
    if not (table.spec.cluster_by and table.is_written):
        table.replace(merge(table.read()))
        return
    leading_key = table.spec.key[0]
    key_hash = xxhash64(*table.spec.key).alias("key_hash")
    keys = conform_to_schema(
        rows, {name: table.spec.columns[name] for name in table.spec.key}
    )
    keys, bounds = materialize_measured(
        keys.select(leading_key, key_hash).distinct(),
        low=F.min(leading_key),
        high=F.max(leading_key),
    )
    candidates = table.read(with_file=True).filter(
        col(leading_key).between(bounds["low"], bounds["high"]) | isnull(leading_key)
    )
    rewrite_files(
        table,
        candidates.select(FILE_COLUMN, key_hash).join(keys, "key_hash", "left_semi"),
        merge,
    )


def get_next_id(table: Table, column: str, first: int = 1, step: int = 1) -> int:
    """Return the next sequential id after the table's maximum, or `first` if the table is empty.

    Ids increase with each load, so the full table is scanned only if the latest load has no rows.
    """
    for since in (table.last_load, 0) if table.is_written else ():
        max_id = table.read(since=since).agg(F.max(column)).first()[0]
        if max_id is not None:
            return max_id + step
    return first


class DatePartitionRewriter:
    """Rewrites selected date partitions from their existing rows, exactly once per load number.

    A load is committed once its new rows are in a write-ahead journal. If copying them into the table is interrupted,
    the next call finishes the copy instead of reapplying the load to partitions that it has already changed.
    """

    _COPIED = "_COPIED"

    def __init__(self, table: Table):
        self.table = table
        self._date = table.spec.partition_by
        # The journal also holds one marker row per date, so it records partitions that end up empty.
        spec = TableSpec("journal", {**table.spec.columns, "_date_only": "boolean"})
        self._journal = Table(table.spark, f"{table.location}_journal", spec)

    def recover(self) -> int:
        """Finish any interrupted load and return the latest load number."""
        if self._journal.is_written and not self._entry().glob(self._COPIED):
            date_markers = (
                self._journal.read()
                .filter("_date_only")
                .selectExpr(f"string({self._date})")
            )
            self._copy([day for (day,) in date_markers.collect()])
        return max(self.table.last_load, self._journal.last_load)

    def apply(
        self,
        load_no: int,
        dates: Sequence[date | str],
        rewrite: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows for `dates` with the result of `rewrite` on them, unless this load was already applied."""
        if load_no <= self.recover():
            return
        rewritten = rewrite(self.table.read().filter(date_in_filter(self._date, dates)))
        if not self.table.is_written:
            self.table.replace(rewritten, load_no)
            return
        marker_schema = {self._date: "date", "_date_only": "boolean"}
        date_markers = create_literal_df(
            self.table.spark, [(day, True) for day in dates], marker_schema
        )
        self._journal.replace(
            rewritten.unionByName(date_markers, allowMissingColumns=True), load_no
        )
        self._copy(dates)

    def _entry(self) -> Folder:
        return Folder(self.table.spark, self._journal.data_folder())

    def _copy(self, dates: Sequence[date | str]) -> None:
        self.table.replace_partitions(
            self._journal.read().filter("_date_only IS NULL"), dates
        )
        self._entry().touch(self._COPIED)
