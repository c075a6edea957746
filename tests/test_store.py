from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.support import recorded_plans
from tillhouse.cluster import files, scratch
from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.sources.store import MissingTableError, TableStore


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_transaction_is_not_committed(spark, store):
    store.replace("first", spark.range(1))
    with pytest.raises(InterruptedError), store.change() as transaction:
        transaction.replace("first", spark.range(2))
        transaction.replace("second", spark.range(2))
        raise InterruptedError
    for reader in (store, TableStore(spark, store.root)):
        assert reader.names() == ["first"]
        assert ids(reader.read("first")) == [0]
    with pytest.raises(MissingTableError, match="no finished table 'second'"):
        store.read("second")


def test_reader_has_snapshot_isolation(spark, store):
    store.replace("numbers", spark.range(1))
    reader = TableStore(spark, store.root)
    store.replace("numbers", spark.range(2))
    assert ids(reader.read("numbers")) == [0]
    assert ids(TableStore(spark, store.root).read("numbers")) == [0, 1]
    assert store.unused_folders() == [
        f"{store.root}/{folder}" for folder in reader.folders("numbers")
    ]


def test_writer_deletes_only_its_own_expired_versions(spark, store):
    store.replace("numbers", spark.range(1))
    (previous_run_folder,) = store.folders("numbers")
    writer = TableStore(spark, store.root, kept_versions=2)
    writer.replace("steady", spark.range(9))
    *_, previous_df, current_df = (
        writer.replace("numbers", spark.range(size)) for size in (2, 3, 4)
    )
    assert (previous_df.count(), current_df.count(), writer.read("steady").count()) == (
        3,
        4,
        9,
    )
    assert len(writer.unused_folders()) == 2
    assert f"{store.root}/{previous_run_folder}" in writer.unused_folders()
    assert len(files.list_names(spark, f"{store.root}/_manifests")) == 3
    with pytest.raises(FileExistsError):
        store.replace("numbers", spark.range(1))


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = TableStore(spark, store.root)
    store.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace("numbers", spark.range(2))


def test_concurrent_transactions_from_one_writer_all_commit(spark, store):
    run_concurrently(
        spark,
        lambda: store.replace("a", spark.range(1)),
        lambda: store.replace("b", spark.range(1)),
    )
    assert TableStore(spark, store.root).names() == ["a", "b"]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    with store.change() as transaction:
        transaction.replace("numbers", spark.range(6), col("id") % 3)
    unchanged_folder = store.folders("numbers")[0]
    with store.change() as transaction:
        transaction.replace_partitions(
            "numbers", spark.range(7, 8), col("id") % 3, {"1", "2"}
        )
    assert ids(store.read("numbers")) == [0, 3, 7]
    assert ids(store.read("numbers", {"1"})) == [7]
    assert unchanged_folder in store.folders("numbers")


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = scratch.stage(spark.range(2))
    with scratch.scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: scratch.stage(spark.range(2)))
        staged_path = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert staged_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not staged_path.exists()
    assert ids(unscoped_df) == [0, 1]


def test_result_over_inline_limit_is_computed_once_without_truncation(spark):
    size = scratch.MOST_PINNED_ROWS + 5
    with recorded_plans(spark) as plans:
        result_df, row_count = scratch.materialize_or_inline(spark.range(size))
    assert not result_df.isLocal()
    assert sum("Range (0" in plan for plan in plans) == 1
    assert row_count == size
    assert ids(result_df) == list(range(size))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(files, "qualified", lambda _, path: path)
    checkpoint_dirs = ["file:/local"]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://shared/scratch"}
    )
    assert (
        scratch.get_shared_folder(session)
        == scratch.get_shared_folder(session)
        == "hdfs://shared/scratch"
    )
    assert len(checkpoint_dirs) == 2
