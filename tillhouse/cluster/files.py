"""Small-file I/O and folder listings on any Hadoop file system available to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Return ``(name, is_file)`` for each folder entry whose name starts with ``_`` or ``.``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    hidden_statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*")
    )
    return sorted(
        (status.getPath().getName(), status.isFile()) for status in hidden_statuses
    )


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, including empty files, which yield no rows.

    This reuses Spark's file listing for the scan and keeps it in the JVM.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = (
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_whole(spark: SparkSession, path: str, text: str) -> ManagedPath:
    """Atomically create a small UTF-8 file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _draft(spark, path, text)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
    return ManagedPath(spark, path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small UTF-8 file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _draft(spark, path, text)
    if not fs.rename(temp_path, hadoop_path):
        # HDFS requires the OVERWRITE option to rename over an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, hadoop_path, options)


def _draft(spark: SparkSession, path: str, text: str):
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    return temp_path


class ManagedPath:
    """A file or folder created by this run. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class ManagedFolder(ManagedPath):
    """A new, uniquely named folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
