"""Spark reports against plain-Python statements of the same rules, on the small folders."""

from collections import Counter

import pytest

import brute
from dtslens.plans import reports


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_inventory(spark, folder):
    got = Counter(_rows(reports.inventory(spark, folder)))
    want = Counter(brute.inventory(folder))
    assert got == want


def test_package_scores(spark, folder):
    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    want = brute.package_scores(brute.inventory(folder), weights)
    got = {(r.path, r.package_id): r.score for r in reports.package_scores(spark, folder).collect()}
    assert got == want


def test_type_counts(spark, folder):
    want = dict(brute.type_counts(brute.inventory(folder)))
    got = {(r.path, r.package_id, r.executable_type): r.total for r in reports.type_counts(spark, folder).collect()}
    assert got == want


def test_package_calls(spark, folder):
    got = sorted(_rows(reports.package_calls(spark, folder), ["parent_path", "pos", "child_path", "child_known"]))
    assert got == sorted(brute.package_calls(folder))


def test_procedure_calls(spark, folder):
    got = set(_rows(reports.procedure_calls(spark, folder)))
    assert got == brute.procedure_calls(brute.inventory(folder))


def test_transitive_calls(spark, folder):
    edges = {(a, c) for a, _, c, _ in brute.package_calls(folder)}
    want = brute.reach(edges)
    got = {(r.root_path, r.descendant_path): r.min_depth for r in reports.transitive_calls(spark, folder).collect()}
    assert got == want


def test_current_packages(spark, folder):
    cur = brute.current(folder)
    got = {r.path: r for r in reports.current_packages(spark, folder).collect()}
    assert set(got) == set(cur)
    for path, row in cur.items():
        g = got[path]
        assert g.modified_at == row["modified_at"] and g.landed_at == row["landed_at"]
        assert g.in_scope == brute.in_scope(path)
        assert g.parse_ok == (brute.parse(brute.decode(row["content"])) is not None)
