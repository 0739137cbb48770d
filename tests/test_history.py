"""Packages are made up for the tests."""

import datetime

import pyarrow.parquet as pq
from handmade import landing, package, rows, sql

from dtslens.plans import reports


def tasks(n):
    return package(*[sql(str(k)) for k in range(n)])


def test_months_count_what_had_landed(spark, tmp_path):
    files = [("/x/p/A.dtsx", 0, 5, tasks(1)), ("/x/p/A.dtsx", 9, 70, tasks(3)), ("/x/p/A.dtsx", 9, 70, tasks(3)),
             ("/x/p/A.dtsx", 8, 100, tasks(7)),  # older than what had landed before it
             ("/x/p/B.dtsx", 3, 40, tasks(2)), ("/x/p/B.dtsx", 60, 130, "<broken"), ("/x/Archive/C.dtsx", 0, 160, tasks(9)),
             ("/x/q/D.dtsx", 100, 101, package())]
    got = reports.score_history(spark, landing(tmp_path, package_files=files))
    want = {"p": {1: (1, 1), 2: (2, 3), 3: (2, 5), 4: (2, 5), 5: (1, 3), 6: (1, 3)}, "q": {4: (1, 0), 5: (1, 0), 6: (1, 0)}}
    assert rows(got) == sorted([(datetime.date(2026, m, 1), p, *v) for p, months in want.items() for m, v in months.items()], key=repr)


def test_each_month_equals_a_summary_of_its_deliveries(spark, odd, tmp_path):
    history = reports.score_history(spark, odd).collect()
    table = pq.read_table(f"{odd}/package_files.parquet")
    last = max(r.month for r in history)
    for end in (datetime.datetime(2026, 5, 1), datetime.datetime(last.year + last.month // 12, last.month % 12 + 1, 1)):
        folder = tmp_path / str(end.date())
        landing(folder)
        landed = [x.as_py().replace(tzinfo=None) < end for x in table["landed_at"]]
        pq.write_table(table.filter(landed), folder / "package_files.parquet")
        pq.write_table(pq.read_table(f"{odd}/executable_weights.parquet"), folder / "executable_weights.parquet")
        month = (end - datetime.timedelta(days=1)).date().replace(day=1)
        want = reports.project_summary(spark, str(folder)).select("project", "n_packages", "score")
        assert sorted((r.project, r.n_packages, r.score) for r in history if r.month == month) == sorted(map(tuple, want.collect()))
