"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the path's own file system (local, HDFS, ...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options that make a file stream source read the table at ``path``.

    A table stored as a folder of files is streamed as it is; a table stored as one file is
    streamed from its folder, restricted to that file name.
    """
    if is_directory(spark, path):
        return path, {}
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or "/", {"pathGlobFilter": name}
