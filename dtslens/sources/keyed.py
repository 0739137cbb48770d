"""A Parquet table with one row for each path, kept up to date without rewriting all of it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.session import cut_lineage, short_lived_shuffles

#: Hash buckets of a table; fixed for as long as the table lives.
BUCKETS = 128


class KeyedTable:
    """Rows dealt by their path's hash into buckets, one folder each.

    An update reads and replaces only the buckets that its rows fall into.  It is
    complete once Spark has committed it; if the application dies on the way, repeating the
    update gives the same table, as long as ``merge`` gives the same for rows it has seen.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder = spark, folder
        self.schema = T.StructType([f for f in schema if f.name != "bucket"])

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField("bucket", T.IntegerType())])
        if not self.exists():
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        return self.spark.read.schema(schema).parquet(self.folder)

    def read(self) -> DataFrame:
        return self._stored().drop("bucket")

    def beside(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all buckets that ``rows`` fall into."""
        buckets = [r[0] for r in rows.select(F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int")).distinct().collect()]
        return self._stored().filter(F.col("bucket").isin(buckets)).drop("bucket")

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``rows`` in; ``merge`` picks one row for each path from stored and new ones."""
        self._write(cut_lineage(merge(self.beside(rows).unionByName(rows.select(self.schema.names)))))

    def put(self, rows: DataFrame, complete: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``rows`` in, one for each path, in place of the stored rows of these paths.

        ``complete`` adds the columns that they lack.  In a new table it does so after rows are dealt, so
        that only what was given is sent.
        """
        if self.exists():
            # Written apart first, as this reads the folders that are replaced.
            rows = cut_lineage(complete(rows).select(self.schema.names))
            stored, paths = self.beside(rows), rows.select(F.col("path").alias("_path"))
            rows = cut_lineage(stored.join(paths, F.col("path").eqNullSafe(F.col("_path")), "left_anti").unionByName(rows))
            self._write(rows)
        else:
            self._write(rows, complete)

    def _write(self, rows: DataFrame, complete: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        dealt = complete(rows.withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int")).repartition("bucket"))
        dealt = dealt.select(*self.schema.names, "bucket")
        with short_lived_shuffles(self.spark):
            dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.folder)
