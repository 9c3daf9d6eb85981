"""A Parquet table with atomic commits, so that a failed job cannot leave a partial write.

Each append or overwrite is a single Spark write to a draft directory that is invisible to readers. Once the write has
finished, passed its audit and received a commit marker, the directory is renamed to
`<location>/v<version>/load=<number>`. The table consists of the committed directories of the highest version.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trackmart.functions.sql_text import sql_literal, sql_name
from trackmart.storage.files import Folder, OwnedFolder, escape_glob

COMMIT_MARKER = "_COMPLETE"
COMMIT_MARKER_GLOB = f"v[0-9]*/load=[0-9]*/{COMMIT_MARKER}"
# Optional column added by `Table.read` that holds each row's source file.
FILE_COLUMN = "_file"
# Parquet readers ignore directories whose names start with an underscore.
_DRAFTS = "_drafts"
_REPLACED = "_replaced"
_MOVES = "_MOVES"
# Marks a load that contains rows merged from earlier loads.
_MERGED = "_MERGED"

Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and physical layout.

    `columns` maps names to Spark SQL types. A write fails if a `required` column contains a null. `key` is the
    primary key; merges use it, and `trackmart.quality.constraints` validates it together with `max_text_bytes`.
    `partition_by` names the date or hour partition column. `cluster_by` sorts rows across and within files, so that
    a lookup on its leading columns skips nearly all files. `packed` rebalances the output of many small tasks into
    a few well-sized files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_text_bytes: int | None = None
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    packed: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{sql_name(name)} {data_type}" for name, data_type in self.columns.items()
        )


class _PendingWrite(NamedTuple):
    version: int
    load_no: int

    @property
    def folder(self) -> str:
        return f"v{self.version}/load={self.load_no}"


def _path_prefixes(path: str) -> list[str]:
    """Return the ancestors of a relative path, outermost first, followed by the path itself."""
    return [*map(str, reversed(PurePosixPath(path).parents[:-1])), path]


class Table:
    """A single-writer table at a storage location. Reads return no rows until the first write.

    A restartable job passes its own increasing `load_no` with each write. Retrying a write with the same number
    replaces the earlier attempt, and `read(as_of=...)` excludes loads after a given number. An `audit` callback
    validates a write's rows before they are published, and rejects them by raising.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._home = Folder(spark, location)
        self.location = self._home.location
        self._own: dict[str, OwnedFolder] = {}

    @property
    def is_written(self) -> bool:
        """Whether any write has been committed, even an empty one."""
        return bool(self._complete())

    @property
    def last_load(self) -> int:
        """The number of the latest committed load, or 0 if there is none."""
        return max((write.load_no for write in self._current()), default=0)

    def read(
        self, as_of: int | None = None, since: int = 0, with_file: bool = False
    ) -> DataFrame:
        """Read the table, optionally as of load `as_of`, or only the rows written from load `since` onwards."""
        folders = [
            write.folder for write in self._current(as_of) if write.load_no >= since
        ]
        df = (
            self._rows_of(folders[:1] if self.spec.partition_by else folders)
            if folders
            else self._no_rows()
        )
        if with_file:
            return df.withColumn(
                FILE_COLUMN,
                self._home.name_of(col("_metadata.file_path")) if folders else lit(""),
            )
        return df

    def files(self) -> DataFrame:
        """Return the name and `size` of each data file. The table must have a committed write."""
        folders = [
            escape_glob(self._home.path(write.folder)) for write in self._current()
        ]
        files_df = self.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
        return files_df.select(
            self._home.name_of(col("_metadata.file_path")).alias(FILE_COLUMN),
            F.expr("length AS size"),
        )

    def append(
        self, rows: DataFrame, load_no: int | None = None, audit: Audit | None = None
    ) -> None:
        """Append rows without modifying existing files.

        A partitioned table uses a single load directory, so its rows become visible as Spark commits them, and its
        appends cannot be numbered or audited.
        """
        current_writes = self._current()
        latest_write = max(current_writes, default=_PendingWrite(0, 0))
        if self.spec.partition_by and (load_no is not None or audit):
            raise ValueError(
                f"table {self.spec.name} is split by date, so its appends cannot be numbered or audited"
            )
        overlapping_writes = [
            write
            for write in current_writes
            if load_no is not None and write.load_no >= load_no
        ]
        for write in overlapping_writes:
            if (write.version and write == current_writes[0]) or self._home.exists(
                f"{write.folder}/{_MERGED}"
            ):
                raise ValueError(
                    f"table {self.spec.name} cannot keep load {load_no} apart from its other rows"
                )
        if self.spec.partition_by and current_writes:
            self._laid_out(rows).write.parquet(
                self._home.path(current_writes[0].folder),
                "append",
                self.spec.partition_by,
            )
            self._published()
        else:
            load_no = latest_write.load_no + 1 if load_no is None else load_no
            self.draft(rows, load_no, audit)
            self.publish(load_no)

    def append_except(
        self,
        rows: DataFrame,
        condition: str,
        on_excluded: Audit,
        load_no: int | None = None,
    ) -> None:
        """Pass the rows that match `condition` to `on_excluded`, which may reject the load, then append the rest.

        The rows are computed and written once, partitioned by the condition. Unless the table needs null checks, casts,
        partitioning or clustering, the non-matching partition is then committed with a rename instead of a rewrite.
        """
        spec = self.spec
        draft_path = f"{_DRAFTS}/{uuid.uuid4().hex}"
        draft_dir = OwnedFolder(self.spark, self._home.path(draft_path))
        flagged_df = (rows.hint("rebalance") if spec.packed else rows).withColumn(
            "is_aside", F.expr(condition)
        )
        try:
            flagged_df.write.parquet(draft_dir.location, partitionBy="is_aside")
            draft_df = self.spark.read.schema(flagged_df.schema).parquet(
                escape_glob(draft_dir.location)
            )
            on_excluded(draft_df.filter("is_aside"))
            if (
                spec.required
                or spec.partition_by
                or spec.cluster_by
                or not spec.columns.items() <= set(rows.dtypes)
            ):
                self.append(draft_df.filter("NOT is_aside"), load_no)
            else:
                draft_dir.touch(f"is_aside=false/{COMMIT_MARKER}")
                latest = max(self._current(), default=_PendingWrite(0, 0))
                self._move_in(
                    f"{draft_path}/is_aside=false",
                    _PendingWrite(latest.version, load_no or latest.load_no + 1),
                )
        finally:
            draft_dir.remove()

    def replace(
        self, rows: DataFrame, load_no: int | None = None, audit: Audit | None = None
    ) -> None:
        """Overwrite the table. `rows` may be derived from the current version, which stays readable throughout."""
        load_no = self.last_load if load_no is None else load_no
        self.draft(rows, load_no, audit)
        self.publish(load_no, replacing=True)

    def draft(
        self,
        rows: DataFrame,
        load_no: int,
        audit: Audit | None = None,
        gathered: bool = False,
    ) -> None:
        """Stage a load without publishing it. A job that updates several tables stages all of them first."""
        draft_path = f"{_DRAFTS}/{load_no}"
        writer = self._laid_out(rows, gathered=gathered).write
        writer.parquet(self._home.path(draft_path), "overwrite", self.spec.partition_by)
        if audit:
            audit(self._rows_of([draft_path]))
        self._home.touch(f"{draft_path}/{COMMIT_MARKER}")

    def publish(self, load_no: int, replacing: bool = False) -> None:
        """Commit a load's pending draft, if there is one, as an append or an overwrite.

        Superseded versions written by this instance are deleted, so that a stream does not retain a copy per batch.
        """
        draft_path = f"{_DRAFTS}/{load_no}"
        if not self._home.exists(f"{draft_path}/{COMMIT_MARKER}"):
            return
        version = (
            self._unused_version()
            if replacing
            else max(self._current(), default=_PendingWrite(0, 0)).version
        )
        self._move_in(draft_path, _PendingWrite(version, load_no))
        for old_version in self._old_versions() if replacing else ():
            self._remove_if_own(old_version)

    def swap_files(
        self,
        files: Sequence[str],
        rows: DataFrame,
        load_no: int | None = None,
        count: int = 0,
    ) -> None:
        """Replace only the given files of an existing table with new rows, written as `count` files if specified.

        The new files belong to load `load_no`, by default the latest. The swap is committed once its rename manifest is
        stored, and the next access to the table completes an interrupted swap. Old files are removed before new ones
        are added, so a direct reader of the directory may briefly miss rows, but never sees duplicates.
        """
        current_writes = self._current()
        swap_id = uuid.uuid4().hex
        partition_col = self.spec.partition_by
        target_write = _PendingWrite(
            current_writes[0].version, load_no or current_writes[-1].load_no
        )
        # A partitioned table keeps its data in one load directory. Later load directories only record the load number.
        data_write = current_writes[0] if partition_col else target_write
        draft_dir = OwnedFolder(self.spark, self._home.path(f"{_DRAFTS}/{swap_id}"))
        self._laid_out(rows, count).write.parquet(
            draft_dir.location, partitionBy=partition_col
        )
        targets = {
            file: f"{data_write.folder}/{file}"
            for file in draft_dir.glob("*/part-*" if partition_col else "part-*")
        }
        for marker in (_MERGED, COMMIT_MARKER):
            if not self._home.exists(f"{target_write.folder}/{marker}"):
                draft_dir.touch(marker)
                targets[marker] = f"{target_write.folder}/{marker}"
        for target in targets.values():
            self._claim(target)
        moves = [(file, f"{_REPLACED}/{swap_id}/{file}") for file in files]
        moves += [
            (f"{_DRAFTS}/{swap_id}/{file}", target) for file, target in targets.items()
        ]
        draft_dir.touch("_planned", json.dumps(moves))
        draft_dir.move("_planned", _MOVES)

        for file in files:
            self._remove_if_own(file)
        self._finish_swaps()
        draft_dir.remove()
        for write in set(current_writes) - {data_write, target_write}:
            if not self._home.glob(f"{write.folder}/part-*", limit=1):
                self._retire(write.folder)

    def replace_partitions(
        self, rows: DataFrame, dates: Iterable[date | str] = (), gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any other partitions listed in `dates`.

        All remaining partitions are unchanged. A failure can leave the affected partitions incomplete until the call is
        retried, so `rows` must not be derived from this table. Set `gathered` to skip the shuffle when the rows are
        already partitioned by date.
        """
        partition_col = self.spec.partition_by
        if not partition_col:
            raise ValueError(f"table {self.spec.name} is not partitioned")
        current_writes = self._current()
        if not current_writes:
            self.draft(rows, 0, gathered=gathered)
            self.publish(0, replacing=True)
            return
        folder = current_writes[0].folder
        # Spark generates new file names on each write, so a partition that still has an old file was not overwritten.
        partitions = (
            f"{folder}/{partition_col}={str(day).replace(':', '%3A')}" for day in dates
        )
        old_files = [
            file
            for partition in partitions
            for file in self._home.glob(f"{partition}/part-*", limit=1)
        ]
        writer = self._laid_out(rows, gathered=gathered).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._home.path(folder), "overwrite", partition_col)
        for file in old_files:
            if self._home.glob(file):
                self._no_rows().drop(partition_col).write.parquet(
                    self._home.path(file.rpartition("/")[0]), "overwrite"
                )
        self._published()

    def clear(self) -> None:
        """Truncate the table and reset its load numbers."""
        self._home.touch(
            f"{_PendingWrite(self._unused_version(), 0).folder}/{COMMIT_MARKER}"
        )
        self._published()

    def superseded(self) -> list[str]:
        """Return the directories of old versions and replaced files that a retention job can expire.

        Excludes the previous version, which readers may still be using, and the version current before the last load.
        """
        return [
            self._home.path(name)
            for name in [*self._old_versions(), *self._home.glob(f"{_REPLACED}/*")]
        ]

    def purge(self) -> list[str]:
        """Delete all old versions written by this instance, and return the directories that still hold stale data."""
        current_dirs = {f"v{write.version}" for write in self._current()}
        stale_dirs = [
            name
            for name in self._home.glob(f"{{v[0-9]*,{_DRAFTS},{_REPLACED}}}")
            if name not in current_dirs
        ]
        return [
            self._home.path(name)
            for name in stale_dirs
            if not self._remove_if_own(name) and self._home.size(name)
        ]

    def data_folder(self) -> str:
        """Return the directory from which any Parquet reader can read the current data."""
        current_writes = self._current()
        if len(current_writes) == 1 or (current_writes and self.spec.partition_by):
            return self._home.path(current_writes[0].folder)
        return (
            self._home.path(f"v{current_writes[0].version}")
            if current_writes
            else self.location
        )

    def _published(self) -> None:
        """Hook called after each change to the table's contents."""

    def _finish_swaps(self) -> None:
        for manifest in self._home.glob(f"{_DRAFTS}/*/{_MOVES}"):
            for source, target in [
                *json.loads(self._home.read_text(manifest)),
                (manifest, f"{manifest}_DONE"),
            ]:
                self._home.move_if_there(source, target)
            self._published()

    def _complete(self) -> list[_PendingWrite]:
        self._finish_swaps()
        return [
            _PendingWrite(*map(int, re.findall(r"\d+", marker)))
            for marker in self._home.glob(COMMIT_MARKER_GLOB)
        ]

    def _current(self, as_of: int | None = None) -> list[_PendingWrite]:
        writes = [
            write
            for write in self._complete()
            if as_of is None or write.load_no <= as_of
        ]
        latest_version = max((write.version for write in writes), default=0)
        return sorted(write for write in writes if write.version == latest_version)

    def _unused_version(self) -> int:
        return 1 + max(
            (int(folder[1:]) for folder in self._home.glob("v[0-9]*")), default=0
        )

    def _old_versions(self) -> list[str]:
        versions = sorted({write.version for write in self._complete()})
        previous_load_versions = {
            write.version for write in self._current(as_of=self.last_load - 1)
        }
        return [
            f"v{version}"
            for version in versions[:-2]
            if version not in previous_load_versions
        ]

    def _rows_of(self, folders: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.spec.ddl).parquet(
            *(escape_glob(self._home.path(name)) for name in folders)
        )
        return (
            df.selectExpr(*map(sql_name, self.spec.columns))
            if self.spec.partition_by
            else df
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {sql_name(name)}"
            for name, data_type in self.spec.columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _move_in(self, draft_path: str, write: _PendingWrite) -> None:
        if self._home.exists(write.folder):
            self._retire(write.folder)
        self._claim(write.folder)
        self._home.move(draft_path, write.folder)
        self._published()

    def _claim(self, path: str) -> None:
        """Take ownership of the outermost path that writing to `path` will create. Only owned paths are ever deleted."""
        for prefix in _path_prefixes(path):
            if prefix not in self._own and not self._home.exists(prefix):
                self._own[prefix] = OwnedFolder(self.spark, self._home.path(prefix))
            if prefix in self._own:
                return

    def _remove_if_own(self, path: str) -> bool:
        for prefix in self._own.keys() & _path_prefixes(path):
            self._own[prefix].remove(path[len(prefix) + 1 :])
            self._own.pop(path, None)
            return True
        return False

    def _retire(self, path: str) -> None:
        if not self._remove_if_own(path):
            self._home.move(path, f"{_REPLACED}/{uuid.uuid4().hex}/{path}")

    def _laid_out(
        self, rows: DataFrame, count: int = 0, gathered: bool = False
    ) -> DataFrame:
        spec = self.spec
        rows = rows.selectExpr(*(self._checked_column(name) for name in spec.columns))
        partition_cols = [spec.partition_by] if spec.partition_by else []
        if spec.cluster_by:
            sort_cols = [*partition_cols, *spec.cluster_by]
            return rows.repartitionByRange(
                *([count] if count else []), *sort_cols
            ).sortWithinPartitions(*sort_cols)
        if count:
            return rows.repartition(count)
        return (
            rows.hint("rebalance", *partition_cols)
            if (partition_cols or spec.packed) and not gathered
            else rows
        )

    def _checked_column(self, name: str) -> str:
        expr = f"CAST({sql_name(name)} AS {self.spec.columns[name]})"
        if name in self.spec.required:
            message = sql_literal(f"{self.spec.name}.{name} must not be null")
            expr = f"coalesce({expr}, raise_error({message}))"
        return f"{expr} AS {sql_name(name)}"
