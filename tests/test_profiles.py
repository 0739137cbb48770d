"""Inventory profiles, scoring steps, the SQL corpus and the lineage union against plain rules."""

from collections import Counter, defaultdict

import pytest

import brute
from dtslens.plans import jobs, reports

INV_COLS = ["path", "package_id", "ref_id", "executable_type", "object_name", "component_class_id",
            "contact_info", "description", "component_name", "sql_text"]


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def inv(folder):
    return brute.inventory(folder)


def test_sizes_types_and_parents(spark, folder, inv):
    sizes = Counter()
    for r in inv:
        sizes[(r[0], r[1])] += r[3] is not None
    assert {(r.path, r.package_id): r.rows for r in reports.package_sizes(spark, folder).collect()} == dict(sizes)
    counts = brute.type_counts(inv)
    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    assert set(_rows(reports.score_by_type(spark, folder))) == {
        (p, i, t, weights[t], n, weights[t] * n) for (p, i, t), n in counts.items() if t in weights}
    assert set(_rows(reports.parent_packages(spark, folder))) == {
        (p, i, n) for (p, i, t), n in counts.items() if t == "Microsoft.ExecutePackageTask"}
    chosen = {k: n for k, n in counts.items() if "parentpackage" in k[0].split("/")[-1].lower()}
    totals = Counter()
    for (p, _, _), n in chosen.items():
        totals[p] += n
    assert set(_rows(reports.parent_profile(spark, folder))) == \
        {(p, t, n) for (p, _, t), n in chosen.items()} | {(p, None, n) for p, n in totals.items()}


def test_type_matrix_and_project_summary(spark, folder, inv):
    groups = {"Microsoft.ExecuteSQLTask": 0, "Microsoft.Pipeline": 1, "Microsoft.ExecutePackageTask": 2,
              "STOCK:SEQUENCE": 3, "STOCK:FOREACHLOOP": 3}
    matrix = defaultdict(lambda: [0] * 5)
    for r in inv:
        matrix[r[0].split("/")[-2]][groups.get(r[3], 4)] += 1
    assert {r[0]: list(r[1:]) for r in _rows(reports.type_matrix(spark, folder))} == dict(matrix)
    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    scores = brute.package_scores(inv, weights)
    summary = defaultdict(lambda: [0, 0, 0, 0])
    for p in brute.corpus(folder):
        summary[p.split("/")[-2]][0] += 1
    for r in inv:
        summary[r[0].split("/")[-2]][1] += 1
    for a, _, _, _ in brute.package_calls(folder):
        summary[a.split("/")[-2]][2] += 1
    for (p, _), s in scores.items():
        summary[p.split("/")[-2]][3] += s
    assert {r[0]: list(r[1:]) for r in _rows(reports.project_summary(spark, folder))} == dict(summary)


def test_distinct_values_and_usage(spark, folder, inv):
    assert Counter(_rows(reports.distinct_executable_types(spark, folder))) == Counter((t,) for t in {r[3] for r in inv})
    assert Counter(_rows(reports.distinct_sql_statements(spark, folder))) == Counter((s,) for s in {r[9] for r in inv})
    n = len({r[9] for r in inv if r[9] is not None and "exec" in r[9].lower()})
    assert _rows(reports.exec_statement_count(spark, folder)) == [(n,)]
    usage = defaultdict(lambda: [0] * 7)
    for r in inv:
        if r[2] is None or r[9] is None:
            continue
        for i, v in enumerate((r[0], r[3], r[4], r[5], r[6], r[7], r[8])):
            usage[(r[2], r[9])][i] += v is not None
    got = {(r[0], r[1]): list(r[2:]) for r in _rows(reports.statement_usage(spark, folder))}
    assert got == dict(usage)


def test_inventory_jobs_and_sql_corpus(spark, folder, inv):
    assert Counter(_rows(jobs.extract_inventory(spark, folder), INV_COLS)) == Counter(inv)
    corpus = Counter((r[0], r[1], "task", r[9]) for r in inv)
    corpus.update((r[0], r[1], "property", r[4]) for r in brute.component_properties(folder))
    assert Counter(_rows(reports.sql_corpus(spark, folder))) == corpus


def test_current_packages_versions(spark, folder):
    stamps = defaultdict(set)
    for r in brute.rows(folder, "package_files"):
        stamps[r["path"]].add(r["modified_at"])
    got = {r.path: (r.versions, r.project, r.file_name, r.package_id)
           for r in reports.current_packages(spark, folder).collect()}
    assert got == {p: (len(s), p.split("/")[-2], p.split("/")[-1], brute.package_id(p)) for p, s in stamps.items()}


def test_lineage_union(spark, folder, inv):
    want = set()
    texts = [(r[0], r[1], r[9]) for r in inv] + [(r[0], r[1], r[4]) for r in brute.component_properties(folder)]
    for path, pid, text in texts:
        for hit, db in brute.sql_references(text):
            want.add((path, pid, "direct", None, hit, db))
    bodies = defaultdict(list)
    for path, _, name, text in brute.procedure_bodies(folder):
        if name is not None:
            bodies[name].append((path, text))
    for path, pid, name in brute.procedure_calls(inv):
        if name in bodies:
            for hit, db in brute.sql_references(max(bodies[name])[1]):
                want.add((path, pid, "procedure", name, hit, db))
    got = _rows(jobs.lineage_report(spark, folder))
    assert len(got) == len(set(got)) and set(got) == want
    mig = {r.path: (r.score, r.hours, r.days) for r in jobs.migration_scoring(spark, folder).collect()}
    eff = {r.path: (r.score, r.hours, r.days) for r in reports.effort_estimate(spark, folder).collect()}
    assert mig == eff


def test_xpath_values_default_path(spark, folder):
    got = Counter((r.path, r.value) for r in reports.xpath_values(spark, folder).collect())
    want = Counter(
        (path, value) for path, (_, root) in brute.corpus(folder).items() for el in root.iter() if brute.local(el.tag) == "SqlTaskData"
        for name, value in el.attrib.items() if brute.local(name) == "Connection")
    assert want and got == want


def test_xpath_values_of_component_properties(spark, folder):
    # Every property of the sample packages lies in a component.
    got = Counter((r.path, r.label, r.value) for r in reports.xpath_values(
        spark, folder, "//*[local-name()='property']/text()").collect())
    want = Counter((path, brute.package_id(path), text) for path, _, _, _, text in brute.component_properties(folder))
    assert got == want
