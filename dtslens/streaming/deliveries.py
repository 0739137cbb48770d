"""Streaming monitor of file deliveries: rows and late rows per landing day.

A row is late when it landed more than 24 hours after its modification time.
Each micro-batch writes what it adds to each UTC day of ``landed_at`` under its
batch id; a batch that runs again replaces its own figures.  The report adds
them up, so the order, number and size of the table's files don't matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dtslens.session import checkpoint_dir
from dtslens.streaming import file_table_stream, path_exists

LATE_AFTER_HOURS = 24
_MICROS_PER_HOUR = 3_600_000_000


def delivery_counts(files: DataFrame) -> DataFrame:
    """Per landing day: rows, late rows and the largest lag in microseconds."""
    lag = F.expr("timestampdiff(MICROSECOND, modified_at, landed_at)")
    return files.select(F.col("landed_at").cast("date").alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("lag") > LATE_AFTER_HOURS * _MICROS_PER_HOUR).alias("n_late"),
        F.max("lag").alias("max_lag"))


def all_batches(counts: DataFrame) -> DataFrame:
    """The figures of all batches together."""
    return counts.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"),
        (F.max("max_lag") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lag_hours"))


def run_late_deliveries(spark: SparkSession, source_folder: str, table: str = "package_files",
                        sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the monitor over everything available in ``<source_folder>/<table>.parquet`` and
    return the final per-day report.  Pass the same ``sink`` and ``checkpoint`` to resume."""
    run = uuid.uuid4().hex
    base = f"{checkpoint_dir(spark).rstrip('/')}/dtslens-streams/late_deliveries/{run}"
    sink = sink or f"{base}/result"
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = file_table_stream(spark, source_folder, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        delivery_counts(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, sink):  # the table has no files
        return spark.createDataFrame([], "day date, n_rows bigint, n_late bigint, max_lag_hours double")
    return all_batches(spark.read.parquet(sink))


# SQL stating the final report over the whole landing table.
LATE_DELIVERIES_SQL = """
SELECT CAST(landed_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(modified_at) > 86400000000) AS BIGINT) AS n_late,
       max(epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000.0 AS max_lag_hours
FROM package_files
GROUP BY 1
"""
