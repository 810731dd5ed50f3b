"""Versioned storage for models and tables, with atomic commits so readers never see partial writes.

Each update goes to a new numbered subfolder and becomes visible only once its commit marker is
written, so a failed write leaves the previous version readable. Concurrent writers to one location
are not supported. Old versions are never deleted here, because a running job may still be reading
them; :meth:`Versions.superseded` lists the versions eligible for cleanup.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import small_table
from staylens.sources.folders import Folder

# Version kinds: a full snapshot, a single update's delta, or all deltas since the last snapshot.
SNAPSHOT = "whole"
DELTA = "changes"
MERGED = "merged"

# Group later versions into subfolders of this size, so finding the latest avoids a full listing.
VERSIONS_PER_SHELF = 1000

_COMMIT_MARKER = "_COMMITTED"
_VERSION_GROUP_PATTERN = re.compile("shelf-[0-9]{6}")
_VERSION_PATTERN = re.compile(
    rf"(?:{_VERSION_GROUP_PATTERN.pattern}/)?([0-9]{{9}})-(?:{SNAPSHOT}|{DELTA}|{MERGED})"
)
_BUCKETS_PATTERN = re.compile("buckets-([0-9]+)")


class Versions:
    """Manages the numbered versions stored under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def _started(self) -> Iterator[re.Match]:
        """Yield all versions, committed or not, newest first. Version groups are listed lazily."""
        for name in reversed(self._folder.names()):
            entries = [name]
            if _VERSION_GROUP_PATTERN.fullmatch(name):
                group_folder = Folder(self._spark, f"{self._folder.path}/{name}")
                entries = [
                    f"{name}/{entry}" for entry in reversed(group_folder.names())
                ]
            yield from filter(None, map(_VERSION_PATTERN.fullmatch, entries))

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for version in self._started():
            if self._folder.has(f"{version[0]}/{_COMMIT_MARKER}"):
                yield f"{self._folder.path}/{version[0]}"

    def newest(self) -> str | None:
        return next(self.newest_first(), None)

    def newest_number(self) -> int:
        """Return the latest committed version number (monotonically increasing), or 0 if none."""
        return int((self.newest() or "0").rpartition("/")[2].partition("-")[0])

    def live(self) -> list[str]:
        """Return the versions a reader needs, oldest first, based on the latest commit marker."""
        for version in self._started():
            if (
                manifest := self._folder.read_note(f"{version[0]}/{_COMMIT_MARKER}")
            ) is not None:
                return [
                    f"{self._folder.path}/{name}"
                    for name in (*manifest.split(), version[0])
                ]
        return []

    def superseded(self) -> list[str]:
        """Return the committed versions that new readers no longer need and the owner can expire."""
        committed = list(self.newest_first())
        live = self.live()
        return [version for version in committed if version not in live]

    @contextmanager
    def adding(self, kind: str = SNAPSHOT) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        version_number = next((int(version[1]) for version in self._started()), 0) + 1
        group_number = version_number // VERSIONS_PER_SHELF
        name = (
            f"shelf-{group_number:06d}/" * (group_number > 0)
            + f"{version_number:09d}-{kind}"
        )
        base_versions = (
            [] if kind == SNAPSHOT else self.live()[: 1 if kind == MERGED else None]
        )
        yield f"{self._folder.path}/{name}"
        manifest = "\n".join(
            path.removeprefix(f"{self._folder.path}/") for path in base_versions
        )
        self._folder.write_note(f"{name}/{_COMMIT_MARKER}", manifest)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only supports bucketing for catalog tables.

    The table is dropped on exit, but its data files are kept.
    """
    name = f"staylens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class KeyedTable:
    """A versioned Parquet table with one row per key.

    Every version is bucketed by the key, so only incoming keys are shuffled, never stored rows.
    An upsert writes the changed rows as a delta. After ``max_changes`` upserts the deltas are
    compacted into one version; the snapshot is rewritten only once they reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 8,
    ):
        self.versions = Versions(spark, path)
        self.key = tuple(key)
        self._spark = spark
        self._empty = small_table(spark, [], schema)
        # Wrap the key columns in a struct to make joins null-safe.
        self._key = F.struct(*key).alias("_key")
        self._max_changes = max_changes

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._empty.schema).select(self._key, "*")

    def _scan(self, version: str) -> DataFrame:
        (bucket_match,) = filter(
            None, map(_BUCKETS_PATTERN.fullmatch, Folder(self._spark, version).names())
        )
        location = Folder(self._spark, f"{version}/{bucket_match[0]}").address()
        location = re.sub(r"['\\]", r"\\\g<0>", location)
        with _temp_table_name(self._spark) as name:
            self._spark.sql(
                f"""CREATE TABLE {name} ({self._keyed(self._empty).schema.toNullable().toDDL()})
                USING parquet CLUSTERED BY (_key) INTO {bucket_match[1]} BUCKETS LOCATION '{location}'"""
            )
            return self._spark.table(name)

    def _write(self, rows: DataFrame, kind: str) -> None:
        n_buckets = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), 100_000
        )
        partitioned_df = self._keyed(rows.select(*self._empty.columns)).repartition(
            n_buckets, "_key"
        )
        with self.versions.adding(kind) as path, _temp_table_name(
            rows.sparkSession
        ) as name:
            location = Folder(self._spark, f"{path}/buckets-{n_buckets}").address()
            partitioned_df.write.bucketBy(n_buckets, "_key").saveAsTable(
                name, "parquet", path=location
            )

    def _current(
        self, versions: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge the versions, keeping the latest row per key, optionally filtered to ``keys_df``."""
        scans = [self._scan(version) for version in versions]
        if keys_df is not None:
            scans = [scan.join(keys_df, "_key", "left_semi") for scan in scans]
        parts = [self._empty]
        for next_index, scan in enumerate(scans, 1):
            if newer_keys := [df.select("_key") for df in scans[next_index:]]:
                scan = scan.join(
                    reduce(DataFrame.union, newer_keys), "_key", "left_anti"
                )
            parts.append(scan.drop("_key"))
        return reduce(DataFrame.union, parts)

    def read(self) -> DataFrame:
        """Return the current contents of the table, which is empty before the first write."""
        return self._current(self.versions.live())

    def rows_for(self, incoming_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``incoming_df``."""
        keys_df = (
            self._keyed(incoming_df.select(self._key).select("_key.*"))
            .select("_key")
            .distinct()
        )
        return self._current(self.versions.live(), keys_df)

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, SNAPSHOT)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. ``rows`` must contain at most one row per key."""
        self._write(rows, DELTA if self.versions.live() else SNAPSHOT)
        snapshot, *deltas = live = self.versions.live()
        if len(deltas) >= self._max_changes:
            snapshot_bytes, *delta_bytes = (
                Folder(self._spark, path).n_bytes() for path in live
            )
            if 2 * sum(delta_bytes) < snapshot_bytes:
                self._write(self._current(deltas), MERGED)
            else:
                self.replace(self._current([snapshot, *deltas]))


class AppendOnlyTable:
    """An append-only Parquet table made of numbered parts, each committed at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = small_table(spark, [], schema)

    def _attempts(self, part_name: str) -> Versions:
        return Versions(self._spark, f"{self._folder.path}/{part_name}")

    def append_once(self, rows: DataFrame, part_id: int) -> None:
        """Append a part idempotently, skipping the write if an earlier attempt was committed."""
        attempts = self._attempts(f"part-{part_id:09d}")
        if attempts.newest() is None:
            with attempts.adding() as path:
                rows.select(*self._empty.columns).write.parquet(path)

    def read(self) -> DataFrame:
        markers = self._folder.matching(f"part-*/*/{_COMMIT_MARKER}")
        paths = [
            f"{self._folder.path}/{marker.removesuffix(_COMMIT_MARKER)}"
            for marker in markers
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )
