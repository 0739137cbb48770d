"""Packages and jobs are made up for the tests."""

import pytest
from handmade import call, landing, package, rows, sql

from dtslens.operators import graph
from dtslens.plans import reports
from dtslens.plans.corpus import Corpus

WANTED = {
    "call_depth": [("/p/Top.dtsx", 3, 2)],
    "migration_scope": [("l", "/p/B.dtsx", "called", None), ("l", "/p/C.dtsx", "called", None), ("l", "/p/A.dtsx", "seed", "p_a")],
    "impact_analysis": [("/p/A.dtsx", None, False), ("/p/B.dtsx", None, False), ("/p/C.dtsx", None, True), ("/p/Top.dtsx", None, False),
                        ("/p/A.dtsx", "J", False)],
    "job_effort": [("/j.json", "J", "/p/A.dtsx", 10, 10)],
}


@pytest.mark.parametrize("report", WANTED)
def test_only_what_is_asked_for_is_walked(spark, tmp_path, monkeypatch, report):
    """A cycle of two packages below a root; no report may build all pairs of packages that reach each other."""
    folder = landing(
        tmp_path / "in",
        package_files={"/p/Top.dtsx": package(call("a", "A.dtsx")), "/p/A.dtsx": package(call("a", "B.dtsx"), call("b", "C.dtsx")),
                       "/p/B.dtsx": package(call("a", "A.dtsx")), "/p/C.dtsx": package(sql("a", "SELECT * FROM dbo.calendar"))},
        job_manifests={"/j.json": {"J": {"package_name": "p_A.dtsx"}}})
    spark.createDataFrame([("l", "P/A.dtsx")], "list_name string, seed string").write.parquet(f"{folder}/scope_seeds.parquet")
    spark.createDataFrame([(0, None, 1.0)], "lo_score long, hi_score long, hours_per_point double").selectExpr(
        "lo_score", "hi_score", "cast(hours_per_point as decimal(4,2)) hours_per_point").write.parquet(f"{folder}/effort_bands.parquet")

    def all_pairs(_corpus):
        raise AssertionError("all pairs")
    monkeypatch.setattr(Corpus, "reach", all_pairs)
    got = rows(getattr(reports, report)(spark, folder))
    assert [row[:5] for row in got] == sorted(WANTED[report], key=repr)


def test_nodes_with_the_same_labels_are_one_group(spark):
    reach = [("x", 1), ("y", 1), ("y", 2), ("x", 2), ("x", 3), (None, 3), (None, 4)]
    nodes, labels = graph.by_labels(spark.createDataFrame(reach, "label string, node int"), "label", "node")
    group = {r.node: r.group for r in nodes.collect()}
    assert group[1] == group[2] and len(set(group.values())) == 3
    assert sorted(((r.label, r.node) for r in nodes.join(labels, "group").collect()), key=repr) == sorted(reach, key=repr)
