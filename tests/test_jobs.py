"""Whole jobs: the extraction job upserts into an earlier run, and written side outputs match the reports."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq

from dtslens.plans import jobs, reports
from dtslens.sources import keyed
from handmade import landing, package


def _landing(folder, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, "package_files.parquet"))
    return folder


def test_upsert_equals_full_build(spark, odd, tmp_path):
    t = pq.read_table(os.path.join(odd, "package_files.parquet"))
    idx = list(range(t.num_rows))
    random.Random(3).shuffle(idx)
    half = len(idx) // 2
    first = _landing(str(tmp_path / "first"), t.take(sorted(idx[:half])))
    second = _landing(str(tmp_path / "second"), t.take(sorted(idx[half:])))
    jobs.extract_inventory(spark, first, out=str(tmp_path / "run1"))
    got = jobs.extract_inventory(spark, second, out=str(tmp_path / "run2"), previous=str(tmp_path / "run1"))
    want = reports.inventory(spark, odd)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    table = spark.read.parquet(str(tmp_path / "run2" / "packages"))
    cols = ["path", "project", "file_name", "package_id", "modified_at", "landed_at", "length", "versions",
            "in_scope", "parse_ok"]
    assert Counter(tuple(r) for r in table.select(*cols).collect()) == \
        Counter(tuple(r) for r in reports.current_packages(spark, odd).select(*cols).collect())
    docs = spark.read.schema(jobs.DOCUMENT_SCHEMA).json(str(tmp_path / "run2" / "documents"))
    corpus = reports.current_packages(spark, odd).filter("in_scope and parse_ok")
    assert sorted(r.path for r in docs.select("path").collect()) == sorted(r.path for r in corpus.collect())
    nodes = docs.selectExpr("path", "size(nodes) AS n")
    counts = reports.xml_nodes(spark, odd).groupBy("path").count()
    assert {tuple(r) for r in nodes.collect()} == {tuple(r) for r in counts.collect()}


def test_package_table_is_updated_by_later_deliveries(spark, odd, tmp_path):
    t = pq.read_table(os.path.join(odd, "package_files.parquet"))
    rows = list(range(t.num_rows))
    random.Random(4).shuffle(rows)
    parts = [_landing(str(tmp_path / str(k)), t.take(rows[k::3])) for k in range(3)]
    for part in [*parts, parts[0]]:
        got = jobs.current_packages(spark, part, table=str(tmp_path / "table"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, reports.current_packages(spark, odd).collect()))
    text = spark.read.parquet(f"{tmp_path}/table/packages").filter("parse_ok AND text IS NULL")
    assert text.count() == 0


def test_scoring_job_writes_ordered_reports(spark, odd, tmp_path):
    from dtslens.sources.csv import read_csv

    effort = jobs.migration_scoring(spark, odd, out=str(tmp_path / "score"))
    want = Counter(tuple(r) for r in reports.effort_estimate(spark, odd).collect())
    assert Counter(tuple(r) for r in effort.collect()) == want
    csv = read_csv(spark, str(tmp_path / "score" / "csv" / "effort_estimate"),
                   "path string, package_id string, score long, hours long, days decimal(12,1)")
    rows = csv.collect()
    assert Counter(tuple(r) for r in rows) == want
    # Part files in name order hold the rows in report order.
    import csv as pycsv
    folder = tmp_path / "score" / "csv" / "effort_estimate"
    ordered = []
    for part in sorted(folder.glob("part-*.csv")):
        with open(part, newline="") as fh:
            ordered.extend((-int(r["score"]), r["package_id"], r["path"]) for r in pycsv.DictReader(fh))
    assert ordered == sorted(ordered) and len(ordered) == len(rows)


def test_unusable_files_are_written_to_a_quarantine_table(spark, odd, tmp_path):
    got = jobs.file_validation(spark, odd, str(tmp_path)).collect()
    written = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert got and sorted(map(str, got)) == sorted(map(str, written))
    assert sorted(map(str, got)) == sorted(map(str, reports.file_validation(spark, odd).collect()))


def test_a_new_package_table_is_written_once(spark, tmp_path, monkeypatch):
    """Contents go straight into the table; what is written on the way has keys and times alone."""
    written, cut, table = [], keyed.cut_lineage, str(tmp_path / "table")
    for module in (keyed, jobs):
        monkeypatch.setattr(module, "cut_lineage", lambda rows: (written.append(set(rows.columns)), cut(rows))[1])
    first = landing(tmp_path / "first", package_files=[("/p/a.dtsx", 0, 0, package()), ("/p/a.dtsx", 2, 2, "<cut"), ("/p/b.dtsx", 1, 1, package())])
    later = landing(tmp_path / "later", package_files=[("/p/a.dtsx", 1, 3, package()), ("/p/b.dtsx", 2, 2, "<cut"), ("/p/c.dtsx", 0, 0, package())])

    def found(folder):
        return {(r.path, r.modified_at.day, r.versions, r.parse_ok) for r in jobs.current_packages(spark, folder, table=table).collect()}

    assert found(first) == {("/p/a.dtsx", 3, 2, False), ("/p/b.dtsx", 2, 1, True)}
    assert written and not any({"content", "text"} & columns for columns in written)
    for _ in range(2):
        assert found(later) == {("/p/a.dtsx", 3, 3, False), ("/p/b.dtsx", 3, 2, False), ("/p/c.dtsx", 1, 1, True)}
