"""Folder operations, metadata files and safe overwrites on any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from staylens.schema import InputError

# Holds previous outputs until their owner expires them. Readers skip underscore-prefixed names.
BACKUP_FOLDER = "_replaced"

# Entries Spark writes to an output folder: part files, markers, checksums and partition folders.
_OUTPUT_ENTRY = re.compile(
    r"part-|_SUCCESS$|_temporary$|\..*\.crc$|\.spark-staging|\w+="
)
# Subfolders that are read as part of an input: a data folder's tables, and partitions.
_INPUT_TABLE_PATTERN = r"(?:[^/]*\.parquet/|\w+=)"


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a JVM array to strings in bulk, avoiding one Py4J call per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


class Folder:
    """A folder on HDFS, an object store or local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, with a trailing slash."""
        return self._files.makeQualified(self._at("")).toString().rstrip("/") + "/"

    def exists(self) -> bool:
        return self.has("")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        statuses = self._files.listStatus(self._at("")) if self.exists() else None
        return sorted(path.rpartition("/")[2] for path in self._paths_of(statuses))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/notes.txt``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._paths_of(statuses)
        )

    def _paths_of(self, statuses) -> list[str]:
        if statuses is None:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return _java_array_to_strings(self._spark, paths)

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._at("")).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"{name} in {self.path} could not be renamed")

    def set_aside(self, names: Sequence[str]) -> None:
        """Move entries to a new subfolder of ``BACKUP_FOLDER``, hiding them from readers."""
        if names:
            backup_dir = f"{BACKUP_FOLDER}/{uuid.uuid4().hex}"
            self._files.mkdirs(self._at(backup_dir))
            for name in names:
                self.rename(name, f"{backup_dir}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders this run created for its own use."""
        self._files.delete(self._at(""), True)

    def write_note(self, name: str, text: str = "") -> None:
        """Write a new text file via a temp file and rename, so readers never see partial data."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> str | None:
        if not self.has(name):
            return None
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def overwrite_writer(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrameWriter:
    """Move any previous output to a backup folder and return a writer for its replacement.

    Raises ``InputError`` if the folder contains anything other than job output, or if ``df`` reads
    from it. If ``partition_col`` is given, the output is partitioned by that column.
    """
    folder = Folder(df.sparkSession, path)
    if names := [name for name in folder.names() if name != BACKUP_FOLDER]:
        for name in names:
            if not _OUTPUT_ENTRY.match(name):
                raise InputError(
                    f"{path} is not replaced, because {name} in it is no job's output"
                )
        input_files = _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())
        output_uri = folder.address()
        if any(
            unquote(file).replace(":///", ":/", 1).startswith(output_uri)
            for file in input_files
        ):
            raise InputError(f"the output cannot replace the input {path}")
    folder.set_aside(names)
    writer = df.write.mode("append")
    return writer.partitionBy(partition_col) if partition_col else writer


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_dir: str
) -> None:
    """Raise ``InputError`` if the output equals or contains the input, or is inside its tables."""
    source, target = (
        Folder(spark, path).address() for path in (input_path, output_dir)
    )
    if source.startswith(target) or re.match(
        f"{re.escape(source)}{_INPUT_TABLE_PATTERN}", target
    ):
        raise InputError(f"the output cannot replace the input {input_path}")
