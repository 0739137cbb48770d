"""Reports that plain SQL can state, compared with that SQL run by DuckDB over the same tables."""

from collections import Counter

import duckdb
import pytest

from dtslens.operators.files import FILE_CATALOG_SQL, IDENTICAL_CONTENT_SQL, SCAN_FILES_SQL
from dtslens.operators.jobs import JOB_ROWS_SQL
from dtslens.plans import reports
from dtslens.streaming.deliveries import LATE_DELIVERIES_SQL

TABLES = ["package_files", "param_files", "procedure_files", "job_manifests", "executable_weights",
          "effort_bands", "scope_seeds", "procedure_catalog"]

CASES = [
    (reports.scan_files, SCAN_FILES_SQL),
    (reports.file_catalog, FILE_CATALOG_SQL),
    (reports.identical_content, IDENTICAL_CONTENT_SQL),
    (reports.late_deliveries, LATE_DELIVERIES_SQL),
    (reports.job_rows, JOB_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_sql(spark, folder, report, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = report(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
