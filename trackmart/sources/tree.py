"""Recursive text scans of a directory tree, including files that Spark treats as hidden.

Spark skips names that start with `_` or `.`. Hidden directories are passed to it as additional root paths. Hidden
files cannot be read directly, so they are copied to scratch storage under a different name and read from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace

from trackmart.errors import MissingInputError
from trackmart.storage.files import Folder, escape_glob, list_scan_files
from trackmart.storage.scratch import create_scratch_folder

_HIDDEN_NAME_PATTERN = re.compile(r"(?:\A|/)(?:_[^/=]*|\.[^/]*)\Z")


def require_input(spark: SparkSession, location: str) -> Folder:
    """Return the input folder or raise if missing, so a mistyped or unmounted path is not taken for an empty day."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise MissingInputError(f"the input {folder.location} does not exist")
    return folder


class FileTree:
    """The files under a directory, filtered by path `suffix` and optional `prefixes`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        suffix: str = "",
        prefixes: Sequence[str] | None = None,
    ):
        self._spark, self._suffix = spark, suffix
        folder, roots, hidden_files = require_input(spark, location), [""], []
        if prefixes is not None:
            roots = sorted(
                {
                    name
                    for prefix in prefixes
                    for name in folder.glob(f"{escape_glob(prefix)}*")
                }
            )
        for name in [
            name for root in roots for name in _iter_hidden_entries(folder, root)
        ]:
            (roots if folder.is_folder(name) else hidden_files).append(name)
        self._places = [(folder, sorted(set(roots) - set(hidden_files)), False)]
        if files_to_copy := [name for name in hidden_files if name.endswith(suffix)]:
            scratch_dir = Folder(spark, create_scratch_folder(spark))
            for name in files_to_copy:
                folder.copy(name, scratch_dir, re.sub("(^|/)", r"\1x", name))
            self._places.append((scratch_dir, [""], True))

    def scan(self, whole_files: bool) -> DataFrame:
        """Return one `text` row per file or per line, with its `file_path`, `file_size` and `block` start offset."""
        columns = (
            "_metadata.file_size",
            expr("_metadata.file_block_start AS block"),
            expr("value AS text"),
        )
        scans = self._scans(whole_files, col("_metadata.file_path"))
        return reduce(
            DataFrame.union, (text_df.select(path, *columns) for text_df, path in scans)
        )

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file, including empty files. May contain duplicates."""
        scans = self._scans(True, col("uri"))
        return reduce(
            DataFrame.union,
            (list_scan_files(text_df).select(path) for text_df, path in scans),
        )

    def _scans(
        self, whole_files: bool, uri: Column
    ) -> Iterator[tuple[DataFrame, Column]]:
        for folder, roots, is_renamed in self._places:
            text_df = self._spark.read.text(
                [escape_glob(folder.path(root)) for root in roots],
                wholetext=whole_files,
                lineSep="\n",
                pathGlobFilter=f"*{escape_glob(self._suffix)}",
                recursiveFileLookup=True,
            )
            path = (
                regexp_replace(folder.name_of(uri), "(^|/)x", "$1")
                if is_renamed
                else folder.name_of(uri)
            )
            yield text_df, path.alias("file_path")


def _iter_hidden_entries(folder: Folder, root: str) -> Iterator[str]:
    """Find hidden files and directories at or under `root`, globbing level by level to avoid fetching other entries."""
    candidates = [root]
    level_glob = f"{escape_glob(root)}/" if root else ""
    while folder.glob(f"{level_glob}*", limit=1):
        candidates += folder.glob(f"{level_glob}[_.]*")
        level_glob += "*/"
    return filter(_HIDDEN_NAME_PATTERN.search, candidates)
