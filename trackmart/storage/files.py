"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import re
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file, including empty ones. The listing goes to the executors, bypassing Python."""
    spark = scan_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    dataset = spark._jsparkSession.createDataset(
        uris.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def name_of(self, uri: Column) -> Column:
        """Convert a file URI reported by Spark to a decoded path relative to this folder."""
        decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
        return substr(
            regexp_replace(decoded, r"^(\w+):///", "$1:/"), lit(len(self.location) + 2)
        )

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the folder itself."""
        return self._fs.exists(self._new_path(self.path(name)))

    def is_folder(self, name: str) -> bool:
        """Return whether an entry is a folder rather than a file."""
        return self._fs.getFileStatus(self._new_path(self.path(name))).isDirectory()

    def glob(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return the sorted entries that match a glob pattern. `limit` selects an arbitrary subset before sorting."""
        statuses = (
            self._fs.globStatus(
                self._new_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
        return sorted(
            status.getPath().toString()[len(self.location) + 1 :]
            for status in islice(statuses, limit)
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._new_path(self.location))

    def touch(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent folders as needed."""
        stream = self._fs.create(self._new_path(self.path(name)))
        stream.write(text.encode())
        stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._new_path(self.path(name)))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder."""
        target_path = self._new_path(self.path(new_name))
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._new_path(self.path(name)), target_path):
            raise OSError(f"cannot move {self.path(name)} to {new_name}")

    def move_if_there(self, name: str, new_name: str) -> None:
        """Rename an entry if it still exists; a previous attempt or another process may already have moved it."""
        try:
            if self.exists(name):
                self.move(name, new_name)
        except (OSError, Py4JJavaError):
            if self.exists(name):
                raise

    def copy(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file into another folder."""
        source_path = self._new_path(self.path(name))
        target_path = self._new_path(target.path(new_name))
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._fs, source_path, target._fs, target_path, False, self._fs.getConf()
        )

    def size(self, name: str = "") -> int:
        """Return the size of an entry in bytes, including all files under it."""
        return self._fs.getContentSummary(self._new_path(self.path(name))).getLength()


class OwnedFolder(Folder):
    """A folder that the current run will write and that must not exist yet. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(self.location)

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry. Defaults to the folder itself."""
        self._fs.delete(self._new_path(self.path(name)), True)
