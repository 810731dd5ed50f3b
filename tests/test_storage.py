"""Tests for the shared folder and for tables that stay consistent after a failed write."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staylens.schema import InputError
from staylens.sources import versioned
from staylens.sources.folders import BACKUP_FOLDER, Folder
from staylens.sources.tables import write_table
from staylens.sources.text_files import write_csv
from staylens.sources.versioned import AppendOnlyTable, KeyedTable, Versions
from staylens.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from tests.compare import get_executed_plan, collect_rows

SCHEMA = "k string, v int"


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "v", F.raise_error(F.lit("stopped on purpose")).cast("int")
    )


def test_scratch_paths_and_checkpoints_use_configured_folder(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert new_scratch_path(spark, "a").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_writers_only_overwrite_previous_output(table, tmp_path):
    df = table([("a", 1)], SCHEMA)
    write_table(df, f"{tmp_path}/out", folder_per="k")
    stored = write_table(df, f"{tmp_path}/out")
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_table, write_csv):
        for path in (tmp_path, tmp_path / "notes.txt"):
            with pytest.raises(InputError, match="notes.txt"):
                write(df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert collect_rows(stored) == [("a", 1)]


def test_overwritten_output_is_backed_up_and_hidden_from_readers(
    spark, table, tmp_path
):
    for value in range(3):
        stored = write_table(table([("a", value)], SCHEMA), str(tmp_path))
    assert collect_rows(stored) == [("a", 2)]
    backups = [
        collect_rows(spark.read.parquet(str(path)))
        for path in (tmp_path / BACKUP_FOLDER).iterdir()
    ]
    assert sorted(backups) == [[("a", 0)], [("a", 1)]]


def test_upserts_are_merged_and_compacted(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], max_changes=3)
    assert target.read().isEmpty()
    expected = {}
    for step in range(6):
        changes = {None: step, f"key {step}": step, f"key {step // 2}": -step}
        target.upsert(table(changes.items(), SCHEMA).coalesce(1))
        expected |= changes
        assert sorted(collect_rows(target.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(target.read().inputFiles()) <= 3 * 8


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    target.upsert(table([("a", 1)], SCHEMA))
    for write in (target.upsert, target.replace):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(with_failing_column(table([("a", 2)], SCHEMA)))
        assert collect_rows(target.read()) == [("a", 1)]
    snapshot = target.read()
    target.replace(table([("b", 3)], SCHEMA))
    assert (collect_rows(snapshot), collect_rows(target.read())) == (
        [("a", 1)],
        [("b", 3)],
    )


def test_append_once_is_idempotent_and_atomic(spark, table, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    target.append_once(table([("a", 1)], SCHEMA), 0)
    target.append_once(table([("a", 2)], SCHEMA), 0)
    table([("half-written", 0)], SCHEMA).write.parquet(
        f"{tmp_path}/part-000000001/000000001-whole"
    )
    assert collect_rows(target.read()) == [("a", 1)]
    target.append_once(table([("b", 3)], SCHEMA), 1)
    assert sorted(collect_rows(target.read())) == [("a", 1), ("b", 3)]


def test_write_cannot_overwrite_its_own_input(table, tmp_path):
    stored = write_table(table([("a", 1)], SCHEMA), f"{tmp_path}/my table")
    with pytest.raises(InputError, match="cannot replace the input"):
        write_csv(stored.filter("v > 0"), f"{tmp_path}/my table")
    assert collect_rows(stored) == [("a", 1)]


def test_small_upserts_neither_shuffle_nor_rewrite_the_table(
    spark, table, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    target = KeyedTable(spark, f"{tmp_path}/it's here", SCHEMA, ["k"], max_changes=2)
    target.upsert(spark.range(20_000).selectExpr("string(id) AS k", "0 AS v"))
    for step in (1, 2):
        target.upsert(table([(str(step), step), (None, step)], SCHEMA))
    assert [version.rpartition("/")[2] for version in target.versions.live()] == [
        "000000001-whole",
        "000000004-merged",
    ]
    matched = target.rows_for(table(zip(["1", "1", "7", None, "absent"]), "k string"))
    for query in (matched, target.read()):
        exchange_inputs = re.findall(r"Exchange .*\n(.*)", get_executed_plan(query))
        assert "SortMergeJoin" in get_executed_plan(query)
        assert all("Aggregate" in line for line in exchange_inputs)
    assert sorted(collect_rows(matched), key=str) == [("1", 1), ("7", 0), (None, 2)]
    assert collect_rows(target.read().agg(F.count("*"), F.sum("v"))) == [(20_001, 5)]


def test_latest_version_lookup_lists_only_root_and_last_subfolder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SHELF", 4)
    versions = Versions(spark, str(tmp_path))
    listed_paths = []
    list_names = Folder.names
    for _ in range(13):
        with versions.adding():
            pass
    assert len(versions.superseded()) == 12
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )
    assert versions.newest_number() == 13
    assert listed_paths == [str(tmp_path), f"{tmp_path}/shelf-000003"]
