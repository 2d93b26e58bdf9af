"""Check that table commits are atomic and scratch data goes to the session's shared directory."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cinefold.storage import folders
from cinefold.storage.scratch import (
    LoopState,
    materialize,
    scratch_scope,
    shared_folder,
)
from cinefold.storage.store import (
    Append,
    SideOutput,
    Layout,
    Replace,
    Upsert,
    open_store,
)
from tests.plans import explain_plan


@pytest.fixture
def rows(spark):
    def make_df(**values):
        columns = pa.array(values.keys(), pa.string()), pa.array(
            values.values(), pa.int32()
        )
        return spark.createDataFrame(pa.table(columns, ["id", "value"]))

    return make_df


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_upsert_updates_inserts_and_deletes(store, rows):
    store.commit(Replace("t", rows(a=1, b=1, c=1), ["id"]))
    store.commit(Upsert("t", rows(b=2, d=2), ["id"]))
    store.commit(Upsert("t", rows(d=3), ["id"], touched=rows(c=0, d=0)))
    assert collect_sorted_rows(store.read("t")) == [("a", 1), ("b", 2), ("d", 3)]


def test_upsert_preserves_existing_files_and_reader_snapshots(store, rows):
    store.commit(Replace("t", rows(a=1, b=1), ["id"]))
    snapshot_df = store.read("t")
    store.commit(Upsert("t", rows(a=2), ["id"]))
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1)]
    assert set(snapshot_df.inputFiles()) < set(store.read("t").inputFiles())


def test_failed_commit_publishes_no_tables(spark, store, rows):
    store.commit(Replace("first", rows(a=1)), Replace("second", rows(a=1)))
    failing_df = rows(a=2).withColumn("value", F.raise_error("disk full").cast("int"))
    with pytest.raises(SparkRuntimeException):
        store.commit(Replace("first", rows(a=2)), Replace("second", failing_df))
    reopened_store = open_store(spark, store.folder.uri)
    assert (
        collect_sorted_rows(reopened_store.read("first"))
        == collect_sorted_rows(reopened_store.read("second"))
        == [("a", 1)]
    )


def test_concurrent_writer_is_rejected(spark, store, rows):
    concurrent_store = open_store(spark, store.folder.uri)
    store.commit(Replace("t", rows(a=1)))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(Replace("t", rows(a=2)))


def test_quarantined_row_does_not_overwrite_and_is_cleared_once_fixed(store, rows):
    def upsert(**values):
        annotated_df = rows(**values).withColumn("why", F.lit("negative"))
        store.commit(
            Upsert(
                "t",
                annotated_df,
                ["id"],
                SideOutput("bad", F.col("value") < 0, ["why"]),
            )
        )

    upsert(a=1)
    upsert(a=-1)
    assert (
        collect_sorted_rows(store.read("t")),
        collect_sorted_rows(store.read("bad")),
    ) == ([("a", 1)], [("a", -1, "negative")])
    upsert(a=2)
    assert (
        collect_sorted_rows(store.read("t")),
        collect_sorted_rows(store.read("bad")),
    ) == ([("a", 2)], [])


def test_small_writes_are_merged_and_can_be_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(folders, "MAX_FOLDERS", 3)
    store.commit(Replace("t", rows(a=0, b=0, gone=0), ["id"]))
    store.commit(Upsert("t", rows(), ["id"], touched=rows(gone=0)))
    for step in range(1, 6):
        store.commit(Upsert("t", rows(a=step), ["id"]), Append("log", rows(a=step)))
    assert len({Path(file).parent for file in store.read("log").inputFiles()}) <= 3
    assert collect_sorted_rows(store.read("log")) == [
        ("a", step) for step in range(1, 6)
    ]
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("b", 0)]

    store.compact()
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("b", 0)]
    [active_folder] = {Path(file).parent.name for file in store.read("t").inputFiles()}
    unused_folders = [Path(location.uri).name for location in store.unused_folders()]
    assert unused_folders and active_folder not in unused_folders


def test_repeated_upserts_trigger_auto_compaction(store, rows):
    store.commit(Replace("t", rows(a=0, b=0), ["id"]))
    for step in range(1, folders.COMPACT_AFTER_UPSERTS + 1):
        store.commit(Upsert("t", rows(a=step).coalesce(1), ["id"]))
    assert "Join" not in explain_plan(store.read("t"))
    assert collect_sorted_rows(store.read_versioned("t")) == [
        ("a", step, step + 1),
        ("b", 0, 1),
    ]


def make_first_letter_layout(num_buckets: int = 0) -> Layout:
    return Layout(F.left("id", F.lit(1)), num_buckets)


def test_upserts_with_matching_bucket_counts_are_read_without_shuffle_or_sort(
    shuffling, tmp_path
):
    def make_df(start: int, end: int, value: int):
        return shuffling.range(start, end).selectExpr(
            "string(id) AS id", f"{value} AS value"
        )

    store = open_store(shuffling, str(tmp_path / "it's here"))
    store.commit(
        Replace("t", make_df(10, 30, 1), ["id"], layout=make_first_letter_layout(4))
    )
    store.commit(
        Upsert(
            "t",
            make_df(25, 35, 2),
            ["id"],
            None,
            make_df(20, 35, 0),
            layout=make_first_letter_layout(4),
        )
    )
    assert not re.search("Exchange|Sort", explain_plan(store.read("t")))

    store.commit(
        Upsert("t", make_df(10, 12, 3), ["id"], layout=make_first_letter_layout(8))
    )
    assert not re.search(r"Exchange\nInput .*value", explain_plan(store.read("t")))
    expected_df = make_df(10, 12, 3).union(make_df(12, 20, 1)).union(make_df(25, 35, 2))
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(expected_df)
    assert not [
        table for table in shuffling.catalog.listTables() if "cinefold" in table.name
    ]


def test_large_upsert_into_single_bucket_table_avoids_single_partition_shuffle(
    store, rows
):
    store.commit(Replace("t", rows(a=1, b=1), ["id"], layout=Layout(buckets=1)))
    store.commit(Upsert("t", rows(b=2, c=2), ["id"], layout=Layout(buckets=16)))
    joined_df = store.read_with("t", rows(a=7).toDF("id", "fact")).drop("_version")
    plans = explain_plan(store.read("t")) + explain_plan(joined_df)
    assert not re.search(r"SinglePartition|partitioning\(id#\d+, 1\)", plans)
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, 7),
        ("b", 2, None),
        ("c", 2, None),
    ]
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(
        joined_df.drop("fact")
    )


@pytest.mark.parametrize("buckets", [0, 2])
def test_compacts_only_partition_that_reaches_upsert_threshold(
    store, rows, monkeypatch, buckets
):
    monkeypatch.setattr(folders, "COMPACT_AFTER_UPSERTS", 2)
    store.commit(
        Replace(
            "t",
            rows(a1=0, a2=0, b1=0),
            ["id"],
            layout=make_first_letter_layout(buckets),
        )
    )
    untouched_files = store.read("t", partitions=["b"]).inputFiles()
    for step in (1, 2):
        store.commit(
            Upsert("t", rows(a1=step), ["id"], layout=make_first_letter_layout(buckets))
        )
        assert "Join" not in explain_plan(store.read("t", partitions=["b"]))
    assert "Join" not in explain_plan(store.read("t"))
    assert store.read("t", partitions=["b"]).inputFiles() == untouched_files
    assert collect_sorted_rows(store.read("t")) == [("a1", 2), ("a2", 0), ("b1", 0)]
    unused_prefixes = sorted(
        Path(folder.uri).name[:2] for folder in store.unused_folders()
    )
    assert unused_prefixes == ["_p", "v2", "v3"]


@pytest.mark.parametrize("buckets", [0, 2])
def test_partitioned_table_matches_reference_dict_across_folder_merges(
    store, rows, monkeypatch, buckets
):
    monkeypatch.setattr(folders, "MAX_FOLDERS", 3)
    monkeypatch.setattr(folders, "COMPACT_AFTER_UPSERTS", 99)
    rng, ids, expected = (
        random.Random(buckets),
        [a + b for a in "ab" for b in "123"],
        {},
    )
    for step in range(7):
        affected_ids = rng.sample(ids, 3)
        upserts = dict.fromkeys(affected_ids[:2], step)
        expected = {
            key: value for key, value in expected.items() if key not in affected_ids
        } | upserts
        keys_df = rows(**dict.fromkeys(affected_ids, 0))
        store.commit(
            Upsert(
                "t",
                rows(**upserts),
                ["id"],
                None,
                keys_df,
                layout=make_first_letter_layout(buckets),
            )
        )
    assert collect_sorted_rows(
        open_store(store.spark, store.folder.uri).read("t")
    ) == sorted(expected.items())
    with pytest.raises(ValueError, match="partitioned"):
        store.commit(Upsert("t", rows(a1=0), ["id"]))


def test_staged_write_is_visible_only_in_preview_until_committed(store, rows):
    store.commit(Replace("t", rows(a=1), ["id"]))
    staged = store.stage(Upsert("t", rows(a=2), ["id"]))
    assert collect_sorted_rows(store.read("t")) == [("a", 1)]
    assert collect_sorted_rows(store.preview(staged).read("t")) == [("a", 2)]
    store.commit(staged)
    assert collect_sorted_rows(store.read("t")) == [("a", 2)]


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.read("t", "id string").collect() == []
    with pytest.raises(KeyError):
        store.read("t")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState()
    first_df = state.advance(spark.range(3))
    file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert state.advance(first_df.union(first_df)).count() == 6 and not file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
