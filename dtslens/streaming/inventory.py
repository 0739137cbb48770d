"""Streaming task inventory kept current as package file versions land.

Every micro-batch picks, per path, its best version (greatest modified_at,
then landed_at, then content) and keeps only those that beat the version
already recorded for the path, so a late row with an older modified_at never
replaces a newer one and a repeated delivery changes nothing.  For each new
winner the batch writes, all but the last into folders named by batch id:

* ``versions``   the winning version keys and content,
* ``inventory``  the inventory rows of that version, tagged with its key,
* ``quarantine`` winners that do not decode or parse, with the reason,
* ``current``    one table with the key of every path's winner, updated last.

A batch looks up its paths in ``current`` alone, so its work doesn't grow with the
number of earlier batches.  It overwrites its own folders and takes winners that it
recorded itself for new ones, so a replay after a failure gives the same result
without doubles.  The current inventory is the tagged rows of each path's winner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators import documents as docs
from dtslens.operators import inventory as inv
from dtslens.session import checkpoint_dir, cut_lineage, small_document_batches
from dtslens.sources.keyed import KeyedTable
from dtslens.streaming import any_file, file_table_stream

_KEY = ["path", "modified_at", "landed_at", "digest"]


def _read_state(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of the batches written so far, or None before the first; a storage error is raised."""
    return spark.read.parquet(folder) if any_file(spark, f"{folder}/batch_id=*/_SUCCESS") else None


def winners_table(batch: DataFrame, state: str) -> KeyedTable:
    schema = batch.select("path", "modified_at", "landed_at", F.lit("").alias("digest"), F.lit(0).cast("long").alias("batch_id")).schema
    return KeyedTable(batch.sparkSession, f"{state}/current", schema)


def beats_recorded(best: DataFrame, winners: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Rows of ``best`` that beat the recorded winner of their path, or are it, if this batch recorded it before.

    Versions are ordered by modified_at, then landed_at, then content bytes.
    The timestamps decide almost always; recorded contents are read only if some
    candidate ties a winner on both with other bytes, and then of those winners' batches alone.
    """
    old = winners.select("path", F.struct("modified_at", "landed_at").alias("_old"), F.col("digest").alias("_digest"), F.col("batch_id").alias("_batch"))
    new = F.struct("modified_at", "landed_at")
    j = best.join(old, "path", "left")
    keep = j.filter(F.col("_old").isNull() | (new > F.col("_old")) | ((F.col("digest") == F.col("_digest")) & (F.col("_batch") == batch_id)))
    ties = j.filter((new == F.col("_old")) & (F.col("digest") != F.col("_digest")))
    batches = [r[0] for r in ties.select("_batch").distinct().collect()]
    if batches:
        recorded = best.sparkSession.read.parquet(f"{state}/versions").filter(F.col("batch_id").isin(batches)).select(
            "path", F.col("digest").alias("_digest"), F.col("batch_id").alias("_batch"), F.col("content").alias("_content"))
        keep = keep.unionByName(ties.join(recorded, ["path", "_digest", "_batch"]).filter("content > _content").drop("_content"))
    return keep.select(best.columns)


def apply_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Fold one micro-batch of file rows into the state folders.

    Each new winner is stored first and read back by the later steps, so contents are merged
    once and parsed once.  The table of winners is updated last: that applies the batch for
    readers.  A replay of the batch rewrites all its folders.
    """
    spark = batch.sparkSession
    found = docs.latest_rows(batch).select("path", "modified_at", "landed_at", "content")
    found = cut_lineage(found.withColumn("digest", F.sha2("content", 256)))
    winners = winners_table(found, state)
    versions = f"{state}/versions/batch_id={batch_id}"
    beats_recorded(found, winners.beside(found), state, batch_id).write.mode("overwrite").parquet(versions)
    best = spark.read.schema(found.schema).parquet(versions)

    scoped = best.filter(docs.in_scope("path"))
    with small_document_batches(spark):
        nodes = cut_lineage(docs.xml_nodes(scoped.select("path", tx.decoded_text("content").alias("text")), inv.INVENTORY_TAGS))
    inv.inventory(nodes).join(best.select(*_KEY), "path").write.mode("overwrite").parquet(f"{state}/inventory/batch_id={batch_id}")
    # Every document that parses has a root; only the others are looked at again, for the reason.
    unparsed = cut_lineage(scoped.select("path").join(nodes.filter("node_id = 0").select("path"), "path", "left_anti"))
    problem = F.when(F.length("content") == 0, F.lit("empty")).otherwise(docs.xml_problem_udf(tx.decoded_text("content")))
    with small_document_batches(spark):
        scoped.join(unparsed, "path", "left_semi").select(*_KEY, problem.alias("reason")).write.mode("overwrite").parquet(
            f"{state}/quarantine/batch_id={batch_id}")
    key = F.struct("modified_at", "landed_at", "digest", "batch_id")
    winners.upsert(best.withColumn("batch_id", F.lit(batch_id).cast("long")), lambda rows: rows.groupBy("path").agg(
        F.max_by(key, "batch_id").alias("key")).select("path", "key.*"))


def current_inventory(spark: SparkSession, state: str) -> DataFrame:
    """Inventory rows of every path's current version."""
    versions = _read_state(spark, f"{state}/versions")
    rows = _read_state(spark, f"{state}/inventory")
    if versions is None or rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in inv.INVENTORY_COLUMNS))
    current = winners_table(versions, state).read().select(*_KEY)
    return rows.join(current, _KEY, "left_semi").select(*inv.INVENTORY_COLUMNS)


def run_incremental_inventory(spark: SparkSession, source_folder: str, table: str = "package_files",
                              state: str | None = None, checkpoint: str | None = None,
                              files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream ``<source_folder>/<table>.parquet`` files into the state folders until
    everything available is read, then return the current inventory."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/dtslens-streams/incremental_inventory/{uuid.uuid4().hex}"
    state = state or f"{base}/state"
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = file_table_stream(spark, source_folder, table, files_per_batch, bytes_per_batch)
    q = (stream.writeStream.foreachBatch(lambda df, i: apply_batch(df, i, state))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_inventory(spark, state)
