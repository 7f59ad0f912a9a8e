"""Tests for the output store, incremental tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lendloom import runtime
from lendloom.sources import files
from lendloom.sources.growing_tables import AppendOnlyTable, KeyedTable
from lendloom.sources.store import Store
from tests.support import assert_same_table

SCHEMA = "key bigint, x int"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_overwrites_table(store, table, file_format):
    store.write_table("t", table([(1, 1), (2, 2)], SCHEMA), file_format)
    replacement_df = table([(3, None)], SCHEMA)
    store.write_table("t", replacement_df, file_format)
    assert_same_table(store.read_table("t"), replacement_df)


def test_job_cannot_resume_with_different_settings(store):
    store.pin_settings(folds=5, columns=("a", "b"))
    store.pin_settings(folds=5, columns=("a", "b"))
    with pytest.raises(ValueError, match="other settings"):
        store.pin_settings(folds=3, columns=("a", "b"))


def get_scanned_buckets(df):
    return {Path(uri).parent.name for uri in df.inputFiles()}


def test_upserts_keep_latest_record_across_compactions(store, table):
    keyed_table = KeyedTable(store, "t", "key", buckets=1)
    expected = {}
    for batch_id, keys in enumerate(
        [range(20), range(6), [0], [0, 20], range(5, 30), []]
    ):
        updates = {key: None if key == 1 else batch_id for key in keys}
        keyed_table.upsert(table(updates.items(), SCHEMA), batch_id)
        expected |= updates
        assert dict(keyed_table.read().collect()) == expected
        (stack,) = store.latest("t").notes["stacks"].values()
        row_counts = [row_count for _, row_count in stack]
        assert (
            row_counts
            == [[20], [20, 6], [20, 6, 1], [20, 6, 1, 2], [20, 7, 25], [30]][batch_id]
        )
    assert keyed_table.deliveries() == list(range(6))
    assert keyed_table.read(keys=table([(0, 0), (99, 0)], SCHEMA)).collect() == [(0, 3)]


def test_single_key_batch_reads_and_rewrites_one_bucket(store, table):
    keyed_table = KeyedTable(store, "t", "key", buckets=8)
    single_key_df = table([(5, -1)], SCHEMA)
    keyed_table.upsert(table([(key, 0) for key in range(200)], SCHEMA))
    for _ in range(3):
        keyed_table.upsert(single_key_df)
    assert len(get_scanned_buckets(keyed_table.read())) == 8
    (bucket,) = get_scanned_buckets(keyed_table.read(keys=single_key_df))
    incremental_paths = [
        path
        for path in Path(store.path("t")).glob("v*/*=*")
        if path.parent.name != "v00001"
    ]
    assert [path.name for path in incremental_paths] == [bucket] * 4
    assert store.spark.read.parquet(*map(str, incremental_paths)).count() == 4


def test_upsert_filesystem_call_count_is_unchanged_after_1000_versions(
    store, table, monkeypatch
):
    keyed_table = KeyedTable(store, "t", "key", buckets=1)
    calls = []
    original_locate = files._locate
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )

    def count_upsert_fs_calls():
        keyed_table.exists()
        calls.clear()
        keyed_table.upsert(table([(1, 1)], SCHEMA))
        assert (store.spark, store.path("t")) not in calls
        return len(calls)

    for _ in range(2):
        keyed_table.upsert(table([(1, 0)], SCHEMA))
    baseline_call_count = count_upsert_fs_calls()
    commit_json = Path(store.latest("t").path, "_commit.json").read_text()
    for version in range(5, 1001):
        Path(store.version_path("t", version)).mkdir()
        Path(store.version_path("t", version), "_commit.json").write_text(commit_json)
    assert count_upsert_fs_calls() == baseline_call_count
    assert Store(store.spark, store.root).latest("t").number == 1002


def test_incremental_table_read_before_and_after_empty_first_batch(store, table):
    keyed_table = KeyedTable(store, "t", "key")
    for incremental_table in (keyed_table, AppendOnlyTable(store, "t")):
        with pytest.raises(FileNotFoundError, match="no finished output"):
            incremental_table.read()
    keyed_table.upsert(table([], SCHEMA))
    assert_same_table(keyed_table.read(), table([], SCHEMA))


def test_replayed_or_uncommitted_batch_is_not_appended_twice(store, table):
    append_only_table = AppendOnlyTable(store, "t")
    for batch_id in (0, 1, 1, 2):
        append_only_table.append(table([(batch_id, 0)], SCHEMA), batch_id)
        uncommitted_path = store.version_path("t", store.last_number("t") + 1)
        table([(batch_id + 1, 0)], SCHEMA).write.parquet(uncommitted_path)
    assert sorted(row.key for row in append_only_table.read().collect()) == [0, 1, 2]


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = Path(runtime.create_scratch_folder(spark))
    assert folder.is_dir()
    assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    assert (
        runtime.map_concurrently(spark, sc.getLocalProperty, ["owner"] * 3)
        == ["tests"] * 3
    )
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_single_partition_csv_is_split_for_parallel_reads(spark, store, monkeypatch):
    monkeypatch.setattr("lendloom.sources.store.MAX_CSV_FILE_CELLS", 200, raising=False)
    source_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "concat(id, '\\n') AS note"
    )
    store.write_table("rows", source_df, "csv")
    loaded_df = store.read_table("rows")
    assert len(loaded_df.inputFiles()) == 10
    assert loaded_df.rdd.getNumPartitions() > 1
    assert sorted(loaded_df.collect()) == source_df.collect()
