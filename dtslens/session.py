"""Session helpers: checkpoint folder lookup and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of documents that a Python worker gets at once; a single larger document still comes whole.
DOCUMENT_BATCH_BYTES = 4 << 20

#: Folders of the stage tables written so far, or since the innermost ``final_stage`` began.
_stages: ContextVar[list[str]] = ContextVar("stages", default=[])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir`` or the context's checkpoint
    directory.  Only a local-mode session with neither setting gets a fresh
    private folder, so unit runs work without configuration; a cluster session
    without one is refused, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="dtslens-ckpt-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that run inside see ``value`` for the setting ``name``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside remove their shuffle files when they end.

    Otherwise the files stay until the driver next collects garbage, so a job of many
    steps keeps those of all steps on disk.
    """
    return _setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def small_document_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside hand documents to Python in small batches.

    A worker holds a batch several times over while it parses, so with Spark's default of
    64 MB its memory would grow with the table until every batch is full.
    """
    return _setting(spark, ARROW_BATCH_CONF, str(DOCUMENT_BATCH_BYTES))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used where one parsed table feeds several branches of a plan, and after
    every round of an iterative graph walk, so a lost executor replays at most
    one step instead of the whole lineage.  A Parquet table, unlike an RDD
    checkpoint, keeps column pruning and filter pushdown for every reader: a
    report that needs two columns of the inventory reads only those two.
    Each call writes a fresh folder, so a retried job never reads a partial
    table of an earlier attempt.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/dtslens-stages/{uuid.uuid4().hex}"
    _stages.get().append(folder)
    with short_lived_shuffles(spark):
        df.write.parquet(folder)
    return spark.read.parquet(folder)


def final_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, written as one stage table; those that ``build`` wrote on the way are removed.

    For jobs with many intermediate tables and a small result, which then depends on none of them.
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        result = build()
        folder = f"{checkpoint_dir(spark).rstrip('/')}/dtslens-stages/{uuid.uuid4().hex}"
        with short_lived_shuffles(spark):
            result.write.parquet(folder)
    finally:
        _stages.reset(token)
        for stage in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _stages.get().append(folder)
    return spark.read.parquet(folder)


def checkpoint_round(df: DataFrame) -> DataFrame:
    """Materialise one round of an iterative job into the reliable checkpoint folder.

    Rounds of graph walks are narrow tables that the next round reads whole,
    so a reliable RDD checkpoint (no table commit per round) is the cheaper cut.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
