import time

import pyarrow as pa
from pyspark.sql import functions as F

from dtslens.plans import jobs
from dtslens.plans.corpus import Corpus
from dtslens.session import SHUFFLE_CLEANUP_CONF, cut_lineage


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}


def test_stage_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    table = cut_lineage(spark.range(1000).repartition(3, "id"))
    end = time.time() + 10  # files are removed in the background
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting


def test_written_tables_of_a_job_leave_no_shuffle_files(spark, tmp_path):
    before, rows = shuffle_files(spark), spark.range(1000).repartition(3, "id")
    jobs._write_parquet(rows, f"{tmp_path}/table")
    jobs._write_json(rows, f"{tmp_path}/records")
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert list((tmp_path / "records").glob("*.json.gz")) and spark.read.json(f"{tmp_path}/records").count() == 1000


def test_python_gets_documents_in_small_batches(spark):
    """The texts are made up: 24 of 1 MB, in one partition."""
    texts = spark.range(24, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    sizes = Corpus(spark, "unused")._once("sizes", lambda: texts.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")).toPandas()["n"]
    assert sizes.sum() >= 24 << 20 and sizes.max() <= 8 << 20
