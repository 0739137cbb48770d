"""Packages, scripts, connections and lists are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from handmade import call, landing, managers, package, rows, sql, task

from dtslens.plans import jobs


def with_lists(folder, *seeds):
    """Adds migration lists and rate bands to a landing folder."""
    names, texts = zip(*seeds)
    pq.write_table(pa.table({"list_name": names, "seed": texts}), f"{folder}/scope_seeds.parquet")
    pq.write_table(pa.table({"lo_score": [0], "hi_score": pa.array([None], pa.int64()), "hours_per_point": [2.0]}), f"{folder}/effort_bands.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    handler = task("Microsoft.ExecuteSQLTask", "Package.EventHandlers[x]", '<DTS:ObjectData><S:SqlTaskData xmlns:S="s" '
                   'S:SqlStatementSource="exec SPLOG"/></DTS:ObjectData>')
    return landing(
        tmp_path_factory.mktemp("moves") / "in",
        package_files={"/p/Top.dtsx": package(call("a", "Below.dtsx"), call("b", "Gone.dtsx"), handler),
                       "/p/Below.dtsx": package(sql("a", "INSERT INTO dbo.Facts SELECT 1 FROM stage.raw; EXEC spNone", "{A}")),
                       "/p/Feeds.dtsx": package(sql("a", "INSERT stage.raw VALUES (1)"), sql("b", "TRUNCATE TABLE stage.raw")),
                       "/p/Report.dtsx": package(sql("a", "SELECT 1 FROM DBO.facts, edw.dbo.facts, dbo.[log]"))},
        procedure_files={"/s/spLog.sql": "EXEC SpInner -- EXEC spHidden", "/s/spinner.sql": "INSERT dbo.log VALUES ('FROM dbo.x')",
                         "/s/spHidden.sql": "SELECT 1 FROM dbo.hidden"},
        connection_files={"/p/Below.conmgr": managers(A="Data Source=SRV1;Initial Catalog=x")})


def test_what_a_list_needs(spark, folder, tmp_path):
    with_lists(folder, ("first", "P\\top"), ("first", " p_Top.dtsx"), ("first", "typo"), ("none", "typo"))
    got = jobs.migration_checklist(spark, folder, out=str(tmp_path))
    assert got.columns == ["list_name", "kind", "name", "available", "hours"]
    assert rows(got) == sorted([
        ("first", "package", "/p/Top.dtsx", True, 12), ("first", "package", "/p/Below.dtsx", True, 2), ("first", "package", "/p/Gone.dtsx", False, None),
        ("first", "procedure", "splog", True, None), ("first", "procedure", "spinner", True, None), ("first", "procedure", "spnone", False, None),
        ("first", "table", "dbo.facts", None, None), ("first", "table", "stage.raw", None, None), ("first", "table", "dbo.log", None, None),
        ("first", "server", "srv1", None, None)], key=repr)
    assert rows(spark.read.parquet(str(tmp_path / "unmatched_seeds"))) == [("first", "typo"), ("none", "typo")]


def test_tables_between_moved_and_other_packages(spark, folder, tmp_path):
    everything = [("all", f"p/{name}") for name in ("Top", "Feeds", "Report")]
    with_lists(folder, ("first", "p/Top"), ("last", "p/Report"), ("none", "typo"), *everything)
    got = jobs.bridge_tables(spark, folder, out=str(tmp_path))
    assert rows(got) == sorted([
        ("first", "stage.raw", "in", 1, 1), ("first", "dbo.facts", "out", 1, 1), ("first", "dbo.log", "out", 1, 1),
        ("last", "dbo.facts", "in", 1, 1), ("last", "dbo.log", "in", 1, 1)], key=repr)
