"""More reports against plain-Python statements of their rules, on the small and odd folders."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

import brute
from dtslens.plans import reports


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_executables(spark, folder):
    cols = ["path", "pos", "ref_id", "executable_type", "object_name", "parent_ref_id", "depth"]
    assert sorted(_rows(reports.executables(spark, folder), cols), key=repr) == \
        sorted(brute.executables(folder), key=repr)


def test_precedence_edges(spark, folder):
    got = sorted(_rows(reports.precedence_edges(spark, folder), ["path", "pos", "from_ref", "to_ref"]), key=repr)
    assert got == sorted(brute.precedence_edges(folder), key=repr)


def test_activity_predecessors(spark, folder):
    want = brute.activity_predecessors(brute.precedence_edges(folder))
    got = {(r.path, r.ref_id): (r.depends_on, list(r.predecessors))
           for r in reports.activity_predecessors(spark, folder).collect()}
    assert got == want


def test_activity_tree(spark, folder):
    cols = ["path", "pos", "package_name", "depth", "kind", "label", "parent_label", "depends_on"]
    got = sorted(_rows(reports.activity_tree(spark, folder), cols), key=repr)
    assert got == sorted(brute.activity_tree(folder), key=repr)


def test_execution_stages(spark, folder):
    got = {(r.path, r.ref_id): r.stage for r in reports.execution_stages(spark, folder).collect()}
    assert got == brute.execution_stages(folder)


def test_project_parameters(spark, folder):
    cols = ["path", "project", "parameter_name", "value", "sensitive", "data_type"]
    got = Counter(_rows(reports.project_parameters(spark, folder), cols))
    assert got == Counter(brute.project_parameters(folder))


def test_parameter_tokens(spark, folder):
    got = Counter(_rows(reports.parameter_tokens(spark, folder), ["path", "parameter_name", "pos", "token"]))
    assert got == Counter(brute.parameter_tokens(brute.project_parameters(folder)))


def test_connection_catalog(spark, folder):
    got = {(r.project, r.server, r.catalog, r.provider): r.n_parameters
           for r in reports.connection_catalog(spark, folder).collect()}
    assert got == dict(brute.connection_catalog(brute.project_parameters(folder)))


def test_procedure_bodies(spark, folder):
    got = sorted(_rows(reports.procedure_bodies(spark, folder), ["path", "file_name", "procedure_name", "sql_text"]))
    assert got == sorted(brute.procedure_bodies(folder))


def test_match_and_missing_procedures(spark, folder):
    calls = brute.procedure_calls(brute.inventory(folder))
    bodies = defaultdict(list)
    for path, _, name, text in brute.procedure_bodies(folder):
        if name is not None:
            bodies[name].append((path, text))
    want = set()
    for path, pid, name in calls:
        found = max(bodies[name]) if name in bodies else None
        want.add((path, pid, name, found is not None, found[1] if found else None))
    got = set(_rows(reports.match_procedures(spark, folder),
                    ["path", "package_id", "procedure_name", "matched", "sql_text"]))
    assert got == want
    callers = defaultdict(set)
    for path, _, name in calls:
        if name is not None and name not in bodies:
            callers[name].add(path)
    got_missing = {r.procedure_name: r.n_packages for r in reports.missing_procedures(spark, folder).collect()}
    assert got_missing == {k: len(v) for k, v in callers.items()}


def test_component_properties(spark, folder):
    cols = ["path", "package_id", "pos", "property_name", "sql_text"]
    got = sorted(_rows(reports.component_properties(spark, folder), cols), key=repr)
    assert got == sorted(brute.component_properties(folder), key=repr)


def test_package_sql_references(spark, folder):
    want = set()
    texts = [(r[0], r[1], r[9]) for r in brute.inventory(folder)]
    texts += [(r[0], r[1], r[4]) for r in brute.component_properties(folder)]
    for path, pid, text in texts:
        for hit, db in brute.sql_references(text):
            want.add((path, pid, hit, db))
    got = _rows(reports.package_sql_references(spark, folder), ["path", "package_id", "extracted", "db"])
    assert len(got) == len(set(got))
    assert set(got) == want


def test_statement_fingerprints(spark, folder):
    texts = [(r[0], r[9]) for r in brute.inventory(folder)]
    texts += [(r[0], r[4]) for r in brute.component_properties(folder)]
    paths, counts = defaultdict(set), defaultdict(int)
    for path, text in texts:
        if text is None:
            continue
        fp = brute.statement_fingerprint(text)
        if fp:
            paths[fp].add(path)
            counts[fp] += 1
    want = {fp: (len(paths[fp]), counts[fp]) for fp in counts}
    got = {r.fingerprint: (r.n_packages, r.n_rows) for r in reports.statement_fingerprints(spark, folder).collect()}
    assert got == want


def test_similar_packages_against_all_pairs(spark, folder):
    sets = defaultdict(set)
    texts = [(r[0], r[9]) for r in brute.inventory(folder)]
    texts += [(r[0], r[4]) for r in brute.component_properties(folder)]
    for path, text in texts:
        if text is not None and brute.statement_fingerprint(text):
            sets[path].add(brute.statement_fingerprint(text))
    keys = sorted(p for p, s in sets.items() if len(s) >= 3)
    want = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            shared = len(sets[a] & sets[b])
            j = Fraction(shared, len(sets[a] | sets[b]))
            if j >= Fraction(4, 5):
                want[(a, b)] = (float(j), shared)
    got = {(r.path_a, r.path_b): (r.jaccard, r.shared) for r in reports.similar_packages(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (j, shared) in want.items():
        assert got[k][1] == shared and abs(got[k][0] - j) < 1e-12


def test_job_rows(spark, folder):
    cols = ["manifest", "job_name", "package_name", "depends_on", "source"]
    got = sorted((m, j, p, list(d), s) for m, j, p, d, s in _rows(reports.job_rows(spark, folder), cols))
    assert got == sorted(brute.job_rows(folder))


def test_job_audit(spark, folder):
    jobs = brute.job_rows(folder)
    names = {j for _, j, _, _, _ in jobs}
    deps = defaultdict(set)
    self_dep = defaultdict(bool)
    for _, j, _, d, _ in jobs:
        for x in d:
            if x == j:
                self_dep[j] = True
            deps[j].add(x)
    state = {}

    def level(j):
        if j in state:
            return None if state[j] == "visiting" else state[j]
        state[j] = "visiting"
        vals = [level(x) for x in deps[j] if x in names and x != j]
        state[j] = None if any(v is None for v in vals) else (1 + max(vals) if vals else 0)
        return state[j]

    got = {r.job_name: r for r in reports.job_audit(spark, folder).collect()}
    assert set(got) == names
    for j in names:
        assert got[j].self_dep == self_dep[j]
        assert list(got[j].unknown_deps) == sorted(x for x in deps[j] if x not in names and x is not None)
        assert got[j].level == level(j)


def test_call_cycles(spark, folder):
    edges = {(a, c) for a, _, c, _ in brute.package_calls(folder)}
    reach = brute.reach(edges)
    want = {}
    members = defaultdict(set)
    for (a, b) in reach:
        if (b, a) in reach:
            members[a].add(b)
    for a, group in members.items():
        want[a] = (min(group), len(group))
    got = {r.path: (r.cycle_id, r.size) for r in reports.call_cycles(spark, folder).collect()}
    assert got == want


def test_root_packages_and_depth(spark, folder):
    calls = brute.package_calls(folder)
    paths = set(brute.corpus(folder))
    called = {c for a, _, c, _ in calls if a != c}
    n_children = Counter(a for a, _, _, _ in calls)
    want = {p: n_children.get(p, 0) for p in paths if p not in called}
    got = {r.path: r.n_children for r in reports.root_packages(spark, folder).collect()}
    assert got == want
    reach = brute.reach({(a, c) for a, _, c, _ in calls})
    depth = {}
    for root in want:
        ds = [d for (r, x), d in reach.items() if r == root and x != root]
        depth[root] = (len(ds), max(ds) if ds else 0)
    got_depth = {r.path: (r.n_reached, r.max_depth) for r in reports.call_depth(spark, folder).collect()}
    assert got_depth == depth


def test_effort_estimate(spark, folder):
    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    scores = brute.package_scores(brute.inventory(folder), weights)
    bands = brute.rows(folder, "effort_bands")
    want = {}
    for (path, pid), score in scores.items():
        band = [b for b in bands if b["lo_score"] <= score and (b["hi_score"] is None or score < b["hi_score"])]
        if not band:
            want[path] = (score, None, None)
            continue
        hours = int(Decimal(repr(score * band[0]["hours_per_point"])).quantize(Decimal(1), ROUND_HALF_UP))
        days = max(Decimal("0.5"), (Decimal(hours) / 6).quantize(Decimal("0.1"), ROUND_HALF_UP))
        want[path] = (score, hours, days)
    got = {r.path: (r.score, r.hours, r.days) for r in reports.effort_estimate(spark, folder).collect()}
    assert got == want


def test_migration_scope(spark, folder):
    import re

    def norm(s):
        s = s.strip(" ").lower()
        s = s[:-5] if s.endswith(".dtsx") else s
        return re.sub(r"[/\\|_ ]+", "_", s)

    paths = set(brute.corpus(folder))
    by_key = defaultdict(set)
    for p in paths:
        by_key[norm(brute.package_id(p))].add(p)
    reach = brute.reach({(a, c) for a, _, c, _ in brute.package_calls(folder)})
    want = set()
    seeds = {(r["list_name"], norm(r["seed"])) for r in brute.rows(folder, "scope_seeds")}
    hits = defaultdict(set)
    for lst, seed in seeds:
        if by_key.get(seed):
            for p in by_key[seed]:
                want.add((lst, p, "seed", seed))
                hits[lst].add(p)
        else:
            want.add((lst, None, "unmatched", seed))
    for lst, roots in hits.items():
        for (r, d) in reach:
            if r in roots and d in paths and d not in roots:
                want.add((lst, d, "called", None))
    got = _rows(reports.migration_scope(spark, folder), ["list_name", "path", "reason", "seed"])
    assert len(got) == len(set(got))
    assert set(got) == want


def test_xml_nodes(spark, folder):
    want = []
    for path, (_, root) in brute.corpus(folder).items():
        ids = {}
        for i, (el, parent, anc) in enumerate(brute.walk(root)):
            ids[id(el)] = i
            text = el.text if el.text is not None and el.text.strip() != "" else None
            want.append((path, i, ids[id(parent)] if parent is not None else None, len(anc),
                         brute.ns_of(el.tag), brute.local(el.tag), tuple(sorted(brute.attrs(el).items())), text))
    got = [(p, n, par, d, ns, tag, tuple(sorted(a.items())), t)
           for p, n, par, d, ns, tag, a, t in _rows(reports.xml_nodes(spark, folder))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_file_validation(spark, folder):
    import json

    def reason(r, check):
        raw = r["content"]
        if r["length"] == 0:
            return "empty"
        if r["length"] != len(raw):
            return "length_mismatch"
        if raw[:2] in (b"\xff\xfe", b"\xfe\xff") and (len(raw) - 2) % 2 == 1:
            return "undecodable"
        if check == "xml" and brute.parse(brute.decode(raw)) is None:
            return "malformed"
        if check == "json":
            try:
                ok = isinstance(json.loads(brute.decode(raw)), dict)
            except ValueError:
                ok = False
            if not ok:
                return "malformed"
        return None

    order = ["empty", "length_mismatch", "undecodable", "malformed"]
    want = {}
    for table, check in [("package_files", "xml"), ("param_files", "xml"),
                         ("procedure_files", None), ("job_manifests", "json")]:
        for r in brute.rows(folder, table):
            why = reason(r, check)
            if why is None:
                continue
            key = (table, r["path"], r["modified_at"])
            if key not in want or order.index(why) < order.index(want[key]):
                want[key] = why
    got = {(r.source, r.path, r.modified_at): r.reason for r in reports.file_validation(spark, folder).collect()}
    assert got == want


def test_migration_waves(spark, folder):
    paths = set(brute.corpus(folder))
    children = defaultdict(set)
    for a, _, c, _ in brute.package_calls(folder):
        if c in paths and c != a:
            children[a].add(c)
    state = {}

    def wave(p):
        if p in state:
            return None if state[p] == "visiting" else state[p]
        state[p] = "visiting"
        vals = [wave(c) for c in children[p]]
        state[p] = None if any(v is None for v in vals) else (1 + max(vals) if vals else 0)
        return state[p]

    got = {r.path: r.wave for r in reports.migration_waves(spark, folder).collect()}
    assert got == {p: wave(p) for p in paths}


def test_table_usage_counts_lineage(spark, folder):
    readers, writers = defaultdict(set), defaultdict(set)
    for r in reports.table_lineage(spark, folder).collect():
        key = tuple(None if v is None else v.lower() for v in (r.database, r.schema, r.table))
        (readers if r.access == "read" else writers)[key].add(r.path)
    want = {k: (len(readers[k]), len(writers[k])) for k in set(readers) | set(writers)}
    got = {(r.database, r.schema, r.table): (r.n_readers, r.n_writers)
           for r in reports.table_usage(spark, folder).collect()}
    assert got == want


def test_wide_parameter_values(spark, folder):
    from dtslens.operators.parameters import wide_values
    from dtslens.plans.corpus import Corpus

    params = [p for p in brute.project_parameters(folder) if p[3] is not None and not p[4]]
    widest = max((len(p[3].split(";")) for p in params), default=0)
    want = Counter((p[0], p[2], *(p[3].split(";") + [None] * widest)[:widest]) for p in params)
    df = wide_values(Corpus(spark, folder).parameters())
    assert df.columns[3:] == [f"value_{i + 1}" for i in range(widest)]
    assert Counter((r[0], r[2], *r[3:]) for r in df.collect()) == want
