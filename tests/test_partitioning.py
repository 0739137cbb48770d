"""Results do not depend on how many shuffle partitions or input splits a run uses."""

from collections import Counter

import pytest

from dtslens.plans import reports


@pytest.mark.parametrize("report", [reports.package_scores, reports.transitive_calls, reports.activity_tree,
                                    reports.similar_packages, reports.current_packages])
def test_same_result_for_any_partitioning(spark, odd, report):
    results = []
    for parts, split in [("1", "1g"), ("13", "64k")]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            results.append(Counter(tuple(r) for r in report(spark, odd).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
