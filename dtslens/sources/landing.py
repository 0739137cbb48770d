"""Landing tables: one Parquet table per delivered file kind and per lookup list."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File tables share one layout: one row per delivered file version.
FILE_TABLES = ("package_files", "param_files", "connection_files", "procedure_files", "job_manifests")
FILE_COLUMNS = ("path", "modified_at", "landed_at", "length", "content")

LOOKUP_COLUMNS = {
    "executable_weights": ("executable_type", "difficulty"),
    "effort_bands": ("lo_score", "hi_score", "hours_per_point"),
    "scope_seeds": ("list_name", "seed"),
    "procedure_catalog": ("proc_name", "database_name"),
}


class Landing:
    """Reads the tables of one landing folder.

    Each table is ``<folder>/<name>.parquet``.  Reads are lazy, so column
    pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        cols = FILE_COLUMNS if name in FILE_TABLES else LOOKUP_COLUMNS.get(name)
        return df.select(*cols) if cols else df

    def package_files(self) -> DataFrame:
        return self.table("package_files")

    def param_files(self) -> DataFrame:
        return self.table("param_files")

    def connection_files(self) -> DataFrame:
        return self.table("connection_files")

    def procedure_files(self) -> DataFrame:
        return self.table("procedure_files")

    def job_manifests(self) -> DataFrame:
        return self.table("job_manifests")

    def weights(self) -> DataFrame:
        return self.table("executable_weights")

    def effort_bands(self) -> DataFrame:
        return self.table("effort_bands")

    def scope_seeds(self) -> DataFrame:
        return self.table("scope_seeds")

    def procedure_catalog(self) -> DataFrame:
        return self.table("procedure_catalog")


# Which files of a folder tree belong to which file table.
FILE_PATTERNS = {"package_files": "*.dtsx", "param_files": "*.params", "connection_files": "*.conmgr", "procedure_files": "*.sql",
                 "job_manifests": "*.json"}


def files_from_disk(spark: SparkSession, root: str, glob: str | None = None, keywords: Collection[str] = ()) -> DataFrame:
    """Read a folder tree of files into the file-table layout.

    ``path`` starts at ``root``, with a '/'.  With ``keywords``, only files whose
    path contains one of them in any case are read: the filter is on the file's
    own path, so Spark applies it when it lists the files and never opens the others.
    ``landed_at`` is the read time.  The binary file source skips empty files and
    names starting with '_' or '.', so those never appear.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full_root = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    if keywords:
        # The file's own path is written as a URI, in which '+' is literal.
        encoded = F.replace(F.substring("_metadata.file_path", len(_uri(full_root)) + 1, 2**31 - 1), F.lit("+"), F.lit("%2B"))
        path = F.lower(F.url_decode(encoded))
        files = files.filter(reduce(Column.__or__, [path.contains(k.lower()) for k in keywords]))
    return files.select(
        F.substring("path", len(full_root.toString()) + 1, 2**31 - 1).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.localtimestamp().alias("landed_at"),
        F.col("length"),
        F.col("content"),
    )


def _uri(path) -> str:
    """A Hadoop path as file metadata writes it: three slashes after ``file:``, odd characters encoded."""
    uri = path.toUri().toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


class FolderTree(Landing):
    """File tables read from a tree of files; lookup lists are given as tables.

    With ``keywords``, only package, parameter and connection files whose path below the
    root contains one of them count.  Scripts and job manifests always do.
    """

    def __init__(self, spark: SparkSession, root: str, keywords: Collection[str] = (), **lookups: DataFrame):
        super().__init__(spark, root)
        self.keywords, self.lookups = keywords, lookups

    def table(self, name: str) -> DataFrame:
        if name in self.lookups:
            return self.lookups[name]
        keywords = () if name in ("procedure_files", "job_manifests") else self.keywords
        return files_from_disk(self.spark, self.folder, FILE_PATTERNS[name], keywords)
