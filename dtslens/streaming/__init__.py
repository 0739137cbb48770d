"""Structured Streaming jobs over landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dtslens.sources.landing import FILE_COLUMNS


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is such a file or folder; a storage error is raised, not taken for a missing path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def any_file(spark: SparkSession, pattern: str) -> bool:
    """True if a file or folder fits the pattern; a storage error is raised, not taken for a missing file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_table_stream(spark: SparkSession, source_folder: str, table: str, files_per_batch: int = 1,
                      bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of ``<source_folder>/<table>.parquet``.

    A table written as a folder of part files is streamed file by file, oldest
    first, ``files_per_batch`` files per micro-batch, so rows arrive in landing
    order when each landing appends a file.  With ``bytes_per_batch``, a batch takes
    files up to that size instead, and at least one.  A table stored as one file is read
    from its folder with a name filter and arrives as one batch.
    """
    location = f"{source_folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(location).select(*FILE_COLUMNS).schema
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_directory(spark, location):
        return reader.parquet(location).select(*FILE_COLUMNS)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_folder).select(*FILE_COLUMNS)
