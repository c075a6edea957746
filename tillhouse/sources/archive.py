"""Read source files from a folder or an archive table of (file_name, content).

Some file names are unsafe on a filesystem, and Spark's readers skip names starting with ``_`` or ``.``.
These files are read under a short alias, and the original name is restored with a join.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
)

from tillhouse.cluster import files
from tillhouse.cluster.scratch import new_scratch_folder
from tillhouse.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ._-]{0,199}\.(csv|json)\z"
_ALIASES = "_aliases"
_ALIAS_SCHEMA = "alias string, file_name string"
# Marker, checksum and temporary files left by Hadoop jobs and in-progress uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|.*\.(crc|draft|part|tmp|_COPYING_)", re.DOTALL
)
#: File extensions that Spark recognizes as compressed.
COMPRESSION_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)"
_NAMES_PER_LOG_LINE = 50


class SourceFolder:
    """A folder of source files, or a single file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        hidden_entries = files.list_hidden_entries(spark, path)
        #: Names of source files that Spark would skip as hidden.
        self.hidden = [
            name
            for name, is_file in hidden_entries
            if is_file and not _IGNORED_FILE_PATTERN.fullmatch(name)
        ]
        self._aliases = []
        if (_ALIASES, False) in hidden_entries:
            stored_aliases = spark.read.schema(_ALIAS_SCHEMA).parquet(
                f"{path}/{_ALIASES}"
            )
            if not stored_aliases.coalesce(1).isEmpty():
                self._aliases.append(stored_aliases.distinct())

    def readable_paths(self) -> list[str]:
        """Return input paths covering all source files, copying hidden files so Spark can read them."""
        return [self._path, *([self.reveal(self.hidden)] if self.hidden else [])]

    def reveal(self, hidden_names: Sequence[str]) -> str:
        """Copy the given hidden files to a new shared scratch folder under aliases and return its path."""
        scratch_dir = new_scratch_folder(self._spark, "revealed")
        aliases = {_hash_file_name(name): name for name in hidden_names}
        for alias, name in aliases.items():
            files.copy(self._spark, f"{self._path}/{name}", f"{scratch_dir}/{alias}")
        self._aliases.append(
            create_local_dataframe(self._spark, list(aliases.items()), _ALIAS_SCHEMA)
        )
        return scratch_dir

    def named(self, df: DataFrame) -> DataFrame:
        """Add a ``file_name`` column derived from ``uri``, resolving aliases to their original names."""
        base_name = url_decode(
            replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
        )
        result = df.withColumn("file_name", base_name)
        for aliases in self._aliases:
            result = result.withColumnRenamed("file_name", "alias").join(
                aliases, "alias", "left"
            )
            result = result.select(
                *df.columns, coalesce("file_name", "alias").alias("file_name")
            )
        return result


def _hash_file_name(name: str) -> str:
    return (
        sha256(name.encode()).hexdigest()
        + re.search(f"({COMPRESSION_SUFFIX_PATTERN})?$", name)[0]
    )


def read_as_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or single file as an archive table. Each file is one row, so it must be under 2 GB."""
    folder = SourceFolder(spark, path)
    scan = spark.read.format("binaryFile").load(folder.readable_paths())
    non_empty_files = folder.named(
        scan.selectExpr("_metadata.file_path AS uri", "content")
    ).drop("uri")
    # The reader returns no rows for empty files, so recover them from the file listing.
    empty_files = folder.named(files.list_scanned_files(scan)).join(
        non_empty_files.select("file_name"), "file_name", "anti"
    )
    return empty_files.selectExpr("file_name", "X'' AS content").unionByName(
        non_empty_files
    )


def restore_files(archive: DataFrame, output_dir: str | None = None) -> str:
    """Extract an archive byte for byte to ``output_dir`` or a new shared scratch folder and return its path.

    Executors write each file under a temporary name and rename it when complete. Existing files are
    skipped, so task retries and repeated calls are idempotent.
    """
    spark = archive.sparkSession
    output_dir = (
        files.qualified(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, "files")
    )
    uri = quote(output_dir.replace("s3a://", "s3://", 1), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["alias"].to_pylist(), batch["content"]):
                if not filesystem.get_file_info(f"{path}/{name}").is_file:
                    temp_path = f"{path}/_{uuid4().hex}.draft"
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_py())
                    filesystem.move(temp_path, f"{path}/{name}")
            yield batch.select(["alias", "file_name"])

    file_name = col("file_name")
    alias = when(file_name.rlike(_SAFE_FILE_NAME_PATTERN), file_name).otherwise(
        sha2(file_name, 256)
    )
    written_files = archive.select(
        alias.alias("alias"), file_name, col("content").cast("binary")
    ).mapInArrow(write_files, _ALIAS_SCHEMA)
    written_files.filter("alias != file_name").write.parquet(
        f"{output_dir}/{_ALIASES}", "append"
    )
    return output_dir


def log_file_warnings(invalid_files: DataFrame, message: str) -> None:
    """Log batched warnings listing every ``file_name`` in an already materialized DataFrame."""
    names = (
        row.file_name
        for row in invalid_files.select("file_name")
        .orderBy("file_name")
        .toLocalIterator()
    )
    for batch in batched(names, _NAMES_PER_LOG_LINE):
        log.warning("%d file(s) %s: %s", len(batch), message, ", ".join(batch))
