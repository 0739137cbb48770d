"""CSV exchange: flat reports written for spreadsheets, and per-package inventory files read back.

SQL text keeps its quotes, line breaks and leading or trailing spaces through
a round trip: fields are quoted with '"' and escaped by doubling, white space
is never trimmed, and reads allow records that span lines.  Parquet remains
the format between stages; CSV is for people and for files from older runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.functions import text as tx

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}

# Columns of one inventory file; the package is named by the file.
INVENTORY_FILE_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in (
        "ref_id", "executable_type", "object_name", "component_class_id",
        "contact_info", "description", "component_name", "sql_text")
])


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as headed CSV under ``path``; one folder per value of ``partition_by`` if given.

    NULL and the empty string both read back as NULL.  The inventory never
    holds empty strings (they are NULL by rule), so its files round-trip exactly.
    """
    w = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by ``write_csv`` (or by hand) with an explicit schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)


def write_inventory_files(inventory: DataFrame, folder: str) -> None:
    """Write the inventory as one CSV folder per package, ``package=<package id>``."""
    write_csv(inventory.select(F.col("package_id").alias("package"), *INVENTORY_FILE_SCHEMA.names),
              folder, partition_by="package")


def _has_package_folders(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.isDirectory() and st.getPath().getName().startswith("package=") for st in fs.listStatus(p))


def read_inventory_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stack per-package inventory CSV files under ``folder`` into one table.

    A folder written by ``write_inventory_files`` holds ``package=<id>``
    subfolders; Spark's partition discovery reads the id back, unescaped.
    Otherwise every ``.csv`` file below ``folder`` is one package, named by the
    file name without ``.csv``.
    """
    if _has_package_folders(spark, folder):
        schema = T.StructType(INVENTORY_FILE_SCHEMA.fields + [T.StructField("package", T.StringType())])
        df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(folder)
        return df.select(F.col("package").alias("package_id"), *INVENTORY_FILE_SCHEMA.names)
    df = spark.read.options(**_READ_OPTIONS).schema(INVENTORY_FILE_SCHEMA).option(
        "recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(folder)
    # File names in the metadata are URI-encoded; '+' is literal there, so it is
    # protected before decoding.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(tx.strip_suffix(name, ".csv").alias("package_id"), *INVENTORY_FILE_SCHEMA.names)
