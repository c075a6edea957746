"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tillhouse.cluster import files
from tillhouse.cluster.files import ManagedFolder, ManagedPath
from tillhouse.cluster.sizes import row_size_bytes

MOST_PINNED_ROWS = 20_000
MAX_INLINE_BYTES = 8 * 2**20
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[list[ManagedPath] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(files.qualified(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique scratch path under the shared folder."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    if (cleanup_paths := _scope.get()) is not None:
        cleanup_paths.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints created inside the block.

    Use it for work that writes all its results before exiting, such as a load or a micro-batch.
    """
    cleanup_paths: list[ManagedPath] = []
    token = _scope.set(cleanup_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in cleanup_paths:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning and order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (cleanup_paths := _scope.get()) is not None:
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        cleanup_paths.append(ManagedPath(rows.sparkSession, checkpoint_path))
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block, such as a loop. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stage(
    rows: DataFrame,
    reader_session: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back in ``reader_session``, or by default its own session.

    Unlike a checkpoint, this supports column pruning and gives the planner the actual size, so
    prefer it for large results and join inputs. ``codec`` overrides the session's compression
    codec.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder, compression=codec)
    return (
        (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(folder)
    )


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int


def materialize_or_inline(rows: DataFrame) -> MaterializedResult:
    """Materialize a result that is usually small, such as a model.

    A small result is inlined into the plan as a local relation, which later steps can use without an
    extra Spark job. A larger result stays entirely in its checkpoint.
    """
    checkpointed_df = materialize(rows)
    head_df = checkpointed_df.coalesce(1).limit(MOST_PINNED_ROWS + 1)
    partition_window = Window.partitionBy(spark_partition_id())
    within_row_limit = count("*").over(partition_window) <= MOST_PINNED_ROWS
    within_byte_limit = (
        F.sum(row_size_bytes(rows.schema)).over(partition_window) <= MAX_INLINE_BYTES
    )
    # The task returns either all rows or none to the driver.
    arrow_table = (
        head_df.withColumn("_fits", within_row_limit & within_byte_limit)
        .filter("_fits")
        .drop("_fits")
        .toArrow()
    )
    if not arrow_table.num_rows:
        return MaterializedResult(checkpointed_df, checkpointed_df.count())
    return MaterializedResult(
        rows.sparkSession.createDataFrame(arrow_table, rows.schema),
        arrow_table.num_rows,
    )
