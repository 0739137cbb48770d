"""Further reports against plain-Python statements of their rules, on the small and odd folders."""

import math
import re
from collections import Counter, defaultdict

import pytest

import brute
from dtslens.plans import reports


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_revision_changes(spark, folder):
    want = set()
    for path, versions in brute.versions_by_rank(folder).items():
        if not brute.in_scope(path) or len(versions) < 2:
            continue
        new = brute.parse(brute.decode(versions[0]["content"]))
        old = brute.parse(brute.decode(versions[1]["content"]))
        if new is None or old is None:
            continue
        a, b = brute.exec_set(new), brute.exec_set(old)
        want |= {(path, r, t, "added") for r, t in a - b}
        want |= {(path, r, t, "removed") for r, t in b - a}
    got = _rows(reports.revision_changes(spark, folder), ["path", "ref_id", "executable_type", "change"])
    assert len(got) == len(set(got)) and set(got) == want


def test_dangling_constraints(spark, folder):
    refs = defaultdict(set)
    for path, (_, root) in brute.corpus(folder).items():
        for el in root.iter():
            if brute.is_executable(el) and brute.attrs(el).get("refId") is not None:
                refs[path].add(brute.attrs(el)["refId"])
    want = set()
    for path, pos, frm, to in brute.precedence_edges(folder):
        bad_from = frm is None or frm not in refs[path]
        bad_to = to is None or to not in refs[path]
        if bad_from or bad_to:
            want.add((path, pos, "both" if bad_from and bad_to else "from" if bad_from else "to"))
    assert set(_rows(reports.dangling_constraints(spark, folder))) == want


def test_find_nodes(spark, folder):
    name, up = "PackageName", 3
    want = []
    for path, (_, root) in brute.corpus(folder).items():
        walked = brute.walk(root)
        ids = {id(el): i for i, (el, _, _) in enumerate(walked)}
        for i, (el, _, anc) in enumerate(walked):
            a = brute.attrs(el)
            if brute.local(el.tag) != name and name not in a:
                continue
            value = a[name] if name in a else (el.text if el.text and el.text.strip() else None)
            chain = anc + [el]
            target = chain[-1 - up] if len(chain) > up else None
            want.append((path, i, value, ids[id(target)] if target is not None else None,
                         brute.local(target.tag) if target is not None else None,
                         brute.attrs(target).get("refId") if target is not None else None))
    got = _rows(reports.find_nodes(spark, folder, name, up))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_task_sql_and_event_handler_tasks(spark, folder):
    ex = brute.executables(folder)
    got = _rows(reports.task_sql(spark, folder), ["path", "pos", "ref_id", "executable_type", "sql_text"])
    by_pos = {(r[0], r[1]): r for r in ex}
    for path, pos, ref, typ, _ in got:
        assert by_pos[(path, pos)][2:4] == (ref, typ)
    assert Counter((p, r, t, s) for p, _, r, t, s in got) == Counter(brute.task_rows(folder))
    got_eh = Counter(_rows(reports.event_handler_tasks(spark, folder)))
    want_eh = Counter()
    for path, (_, root) in brute.corpus(folder).items():
        for el in root.iter():
            if not brute.is_executable(el):
                continue
            ref = brute.nz(brute.attrs(el).get("refId"))
            if ref is None or ".EventHandlers" not in ref:
                continue
            sql = None
            for od in el:
                if brute.local(od.tag) == "ObjectData":
                    for st in od:
                        if brute.local(st.tag) == "SqlTaskData" and sql is None:
                            sql = brute.nz(brute.attrs(st).get("SqlStatementSource"))
            want_eh[(path, ref, brute.nz(brute.attrs(el).get("ExecutableType")), sql)] += 1
    assert got_eh == want_eh


def test_dataflow_components(spark, folder):
    got = Counter(_rows(reports.dataflow_components(spark, folder)))
    assert got == Counter(brute.dataflow_components(folder))


def test_procedure_call_graph(spark, folder):
    edges = set()
    pattern = re.compile(r"\bexec(ute)?\s+(\[?dbo\]?\.)?\[?(sp[a-zA-Z_]+)", re.IGNORECASE | re.ASCII)
    for _, _, name, text in brute.procedure_bodies(folder):
        if name is None or text is None:
            continue
        for m in pattern.finditer(text):
            edges.add((name, m.group(3)))
    got = {(r.caller, r.callee): r.min_depth for r in reports.procedure_call_graph(spark, folder).collect()}
    assert got == brute.reach(edges)


def test_rolled_up_scores(spark, folder):
    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    scores = {p: s for (p, _), s in brute.package_scores(brute.inventory(folder), weights).items()}
    paths = set(brute.corpus(folder))
    reach = brute.reach({(a, c) for a, _, c, _ in brute.package_calls(folder)})
    want = {}
    for p, s in scores.items():
        desc = {d for (r, d) in reach if r == p and d != p and d in paths}
        want[p] = (s, s + sum(scores.get(d, 0) for d in desc), len(desc))
    got = {r.path: (r.own_score, r.total_score, r.n_descendants)
           for r in reports.rolled_up_scores(spark, folder).collect()}
    assert got == want


def test_call_graph_tables(spark, folder):
    calls = brute.package_calls(folder)
    paths = set(brute.corpus(folder))
    adj = defaultdict(list)
    for a, pos, c, _ in sorted(calls):
        adj[a].append(c)
    got = {r.path: (list(r.children) if r.children is not None else None, r.n_children)
           for r in reports.call_adjacency(spark, folder).collect()}
    assert got == {p: (adj[p] if adj.get(p) else None, len(adj.get(p, []))) for p in paths}
    kids = defaultdict(set)
    for a, _, c, _ in calls:
        kids[a].add(c)
    tree = {(a, c, g) for a in kids for c in kids[a] for g in (kids.get(c) or {None})}
    assert set(_rows(reports.dependency_tree(spark, folder))) == tree
    nodes = {a for a, _, _, _ in calls} | {c for _, _, c, _ in calls}
    assert set(_rows(reports.graph_nodes(spark, folder))) == {(n, n in paths) for n in nodes}
    missing = defaultdict(list)
    for a, _, c, known in calls:
        if not known:
            missing[c].append(a)
    assert set(_rows(reports.missing_children(spark, folder))) == {
        (c, len(set(v)), len(v)) for c, v in missing.items()}
    roots = {p for p in paths if p not in {c for a, _, c, _ in calls if a != c}}
    build = set(_rows(reports.call_graph_build(spark, folder)))
    assert build == {t for t in tree if t[0] in roots} | {(r, None, None) for r in roots if not kids.get(r)}


def test_job_contents(spark, folder):
    jobs = brute.job_rows(folder)
    paths = set(brute.corpus(folder))
    by_flat = defaultdict(list)
    for p in paths:
        parts = p.split("/")
        by_flat[f"{parts[-2]}_{parts[-1]}"].append(p)
    tree = brute.activity_tree(folder)
    acts, leaf = Counter(), Counter()
    for row in tree:
        (acts if row[4] == "activity" else leaf)[row[0]] += 1
    want = set()
    for m, j, pkg, deps, _ in jobs:
        target = max(by_flat[pkg]) if pkg in by_flat else None
        want.add((m, j, pkg, tuple(deps), target, acts[target] if target else None, leaf[target] if target else None))
    got = {(m, j, p, tuple(d), t, a, c) for m, j, p, d, t, a, c in _rows(reports.job_contents(spark, folder))}
    assert got == want


def test_impact_analysis(spark, folder):
    table = "calendar"
    refs = defaultdict(set)
    for r in reports.lineage_report(spark, folder).collect():
        refs[r.path].add(r.extracted)
    touching = set()
    for p, vals in refs.items():
        for v in vals:
            x = v.lower().replace("[", "").replace("]", "")
            if x == table or x.endswith("." + table):
                touching.add(p)
    reach = brute.reach({(a, c) for a, _, c, _ in brute.package_calls(folder)})
    affected = touching | {r for (r, d) in reach if d in touching}
    want = Counter((p, None, p in touching) for p in affected)
    for r in reports.job_contents(spark, folder).collect():
        if r.package_path in affected:
            want[(r.package_path, r.job_name, r.package_path in touching)] += 1
    assert Counter(_rows(reports.impact_analysis(spark, folder, table))) == want


def test_parameter_audits(spark, folder):
    params = brute.project_parameters(folder)
    secret = Counter()
    for path, _, name, value, sensitive, _ in params:
        if value is None or sensitive:
            continue
        keys = {t.split("=", 1)[0].strip(" ").lower() for t in value.split(";") if "=" in t}
        if keys & {"pwd", "password"}:
            secret[(path, name)] += 1
    assert Counter(_rows(reports.sensitive_value_audit(spark, folder))) == secret
    want = Counter()
    for path, root in brute.parameter_docs(folder).items():
        parts = path.split("/")
        pid = f"{parts[-2]}_{parts[-1][:-7] if parts[-1].endswith('.params') else parts[-1]}"
        for el in root.iter(f"{{{brute.SSIS}}}Parameter"):
            props = brute._properties(el)
            if len(props) >= 7 and props[6].text:
                want[(path, pid, props[6].text)] += 1
    assert Counter(_rows(reports.positional_parameter_values(spark, folder))) == want


def test_procedure_name_reports(spark, folder):
    calls = brute.procedure_calls(brute.inventory(folder))
    named = [(p, n) for p, _, n in calls if n is not None]
    users = defaultdict(set)
    for p, n in named:
        users[n].add(p)
    usage = {n: (len(v), len({x.split("/")[-2] for x in v})) for n, v in users.items()}
    assert {r.procedure_name: (r.n_packages, r.n_projects)
            for r in reports.procedure_usage(spark, folder).collect()} == usage
    ranked = sorted(usage.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:10]
    assert _rows(reports.top_procedures(spark, folder).orderBy("rank")) == [
        (i + 1, n, v[0]) for i, (n, v) in enumerate(ranked)]
    called = {n.lower() for _, n in named}
    catalog = {r["proc_name"].lower() for r in brute.rows(folder, "procedure_catalog") if r["proc_name"] is not None}
    assert set(_rows(reports.reconcile_names(spark, folder))) == {
        (n, n in called, n in catalog) for n in called | catalog}


def test_quantiles_and_approximate_counts(spark, folder):
    inv = brute.inventory(folder)
    sizes = Counter(r[0] for r in inv if r[3] is not None)
    for r in inv:
        sizes.setdefault(r[0], 0)
    values = sorted(sizes.values())
    n = len(values)
    got = {r.q: r.value for r in reports.package_size_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[q]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
    exact = defaultdict(set)
    for r in reports.lineage_report(spark, folder).collect():
        exact[r.path.split("/")[-2]].add(r.extracted)
    approx = {r.project: r.approx_tables for r in reports.approx_tables_per_project(spark, folder).collect()}
    assert set(approx) == set(exact)
    for p, vals in exact.items():
        k = len(vals)
        assert abs(approx[p] - k) <= (1 if k < 20 else 0.05 * k)


def test_job_effort(spark, folder):
    from decimal import ROUND_HALF_UP, Decimal

    weights = {r["executable_type"]: r["difficulty"] for r in brute.rows(folder, "executable_weights")}
    scores = {p: s for (p, _), s in brute.package_scores(brute.inventory(folder), weights).items()}
    paths = set(brute.corpus(folder))
    reach = brute.reach({(a, c) for a, _, c, _ in brute.package_calls(folder)})
    bands = brute.rows(folder, "effort_bands")
    want = {}
    for r in reports.job_contents(spark, folder).collect():
        p = r.package_path
        if p is None:
            want[(r.manifest, r.job_name)] = (None, None, None, None)
            continue
        members = {p} | {d for (x, d) in reach if x == p and d in paths}
        total = sum(scores.get(m, 0) for m in members)
        band = [b for b in bands if b["lo_score"] <= total and (b["hi_score"] is None or total < b["hi_score"])]
        if band:
            hours = int(Decimal(repr(total * band[0]["hours_per_point"])).quantize(Decimal(1), ROUND_HALF_UP))
            days = max(Decimal("0.5"), (Decimal(hours) / 6).quantize(Decimal("0.1"), ROUND_HALF_UP))
        else:
            hours = days = None
        want[(r.manifest, r.job_name)] = (p, total, hours, days)
    got = {(r.manifest, r.job_name): (r.package_path, r.total_score, r.hours, r.days)
           for r in reports.job_effort(spark, folder).collect()}
    assert got == want


def test_reconcile_sides(spark, folder):
    from dtslens.operators import lineage
    from dtslens.plans.corpus import Corpus

    c = Corpus(spark, folder)
    full = set(_rows(lineage.reconcile_names(c.procedure_calls(), c.landing.procedure_catalog())))
    for how, keep in [("right", lambda r: r[2]), ("left", lambda r: r[1]), ("missing", lambda r: r[1] and not r[2])]:
        got = set(_rows(lineage.reconcile_names(c.procedure_calls(), c.landing.procedure_catalog(), how)))
        assert got == {r for r in full if keep(r)}
