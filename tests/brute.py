"""Plain-Python statements of the reports, for comparing with the Spark plans.

Everything here works on whole lists in one process and is only meant for the
small test folders.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

DTS = "www.microsoft.com/SqlServer/Dts"
SSIS = "www.microsoft.com/SqlServer/SSIS"


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def decode(raw: bytes):
    if raw[:2] == b"\xff\xfe":
        body = raw[2:]
        return body.decode("utf-16-le") if len(body) % 2 == 0 else None
    if raw[:2] == b"\xfe\xff":
        body = raw[2:]
        return body.decode("utf-16-be") if len(body) % 2 == 0 else None
    body = raw[3:] if raw[:3] == b"\xef\xbb\xbf" else raw
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def current(folder, table="package_files"):
    best = {}
    for r in rows(folder, table):
        key = (r["modified_at"], r["landed_at"], r["content"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: v[1] for p, v in best.items()}


def in_scope(path, ext=".dtsx"):
    return path.endswith(ext) and "Archive" not in path.rsplit("/", 1)[0]


def parse(text):
    if not text:
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def corpus(folder):
    out = {}
    for p, r in current(folder).items():
        if not in_scope(p):
            continue
        text = decode(r["content"])
        root = parse(text)
        if root is not None:
            out[p] = (text, root)
    return out


def local(name):
    return name.split("}", 1)[1] if name.startswith("{") else name


def ns_of(name):
    return name[1:].split("}", 1)[0] if name.startswith("{") else None


def attrs(el):
    plain, spaced = {}, {}
    for k, v in el.attrib.items():
        (spaced if k.startswith("{") else plain)[local(k)] = v
    plain.update(spaced)
    return plain


def package_id(path, ext=".dtsx"):
    parts = path.split("/")
    name = parts[-1][: -len(ext)] if parts[-1].endswith(ext) else parts[-1]
    return f"{parts[-2]}_{name}"


def nz(v):
    return None if v == "" else v


def is_executable(el):
    return el.tag == f"{{{DTS}}}Executable" and "ExecutableType" in attrs(el)


def inventory(folder):
    out = []
    for path, (_, root) in corpus(folder).items():
        for el in root.iter():
            if not is_executable(el):
                continue
            a = attrs(el)
            ref = nz(a.get("refId"))
            if ref is not None and ".EventHandlers" in ref:
                continue
            typ, name = nz(a.get("ExecutableType")), nz(a.get("ObjectName"))
            data = [c for c in el if c.tag == f"{{{DTS}}}ObjectData"]
            base = (path, package_id(path), ref, typ, name)
            if typ is not None and typ.lower() == "microsoft.pipeline" and data:
                for od in data:
                    for pl in od:
                        if local(pl.tag) != "pipeline":
                            continue
                        for comps in pl:
                            if local(comps.tag) != "components":
                                continue
                            for comp in comps:
                                if local(comp.tag) != "component":
                                    continue
                                ca = attrs(comp)
                                out.append(base + (nz(ca.get("componentClassID")), nz(ca.get("contactInfo")),
                                                   nz(ca.get("description")), nz(ca.get("name")), None))
                continue
            sql = None
            for od in data:
                for st in od:
                    if local(st.tag) == "SqlTaskData":
                        sql = nz(attrs(st).get("SqlStatementSource"))
                        break
                else:
                    continue
                break
            out.append(base + (None, None, None, None, sql))
    return out


def type_counts(inv):
    c = defaultdict(int)
    for r in inv:
        if r[3] is not None:
            c[(r[0], r[1], r[3])] += 1
    return c


def package_scores(inv, weights):
    s = defaultdict(int)
    seen = set()
    for (path, pid, typ), n in type_counts(inv).items():
        if typ in weights:
            s[(path, pid)] += weights[typ] * n
            seen.add((path, pid))
    return {k: s[k] for k in seen}


def package_calls(folder):
    cps = corpus(folder)
    out = []
    for path, (text, _) in cps.items():
        folder_part = path.rsplit("/", 1)[0]
        for i, m in enumerate(re.findall(r"<PackageName>(.*?)</PackageName>", text)):
            child = f"{folder_part}/{m}"
            out.append((path, i, child, child in cps))
    return out


def procedure_calls(inv):
    out = set()
    for r in inv:
        sql = r[9]
        if sql is not None and re.match(r'(?i)[" ]?Exec', sql):
            m = re.search(r"(?i)sp[a-zA-Z_]+", sql)
            out.add((r[0], r[1], m.group(0) if m else None))
    return out


def reach(edges):
    succ = defaultdict(set)
    for a, b in edges:
        succ[a].add(b)
    out = {}
    for root in list(succ):
        depth = {}
        frontier = [root]
        d = 0
        while frontier:
            d += 1
            nxt = []
            for n in frontier:
                for m in succ.get(n, ()):
                    if m not in depth:
                        depth[m] = d
                        nxt.append(m)
            frontier = nxt
        for m, dd in depth.items():
            out[(root, m)] = dd
    return out


# --- elements, walks and the precedence order -----------------------------------------

def walk(root):
    """(element, parent, ancestors) in document order; ancestors are outermost first."""
    out = []
    stack = [(root, None, [])]
    while stack:
        el, parent, anc = stack.pop()
        out.append((el, parent, anc))
        for child in reversed(list(el)):
            stack.append((child, el, anc + [el]))
    return out


def is_inventory_executable(el):
    if not is_executable(el):
        return False
    ref = nz(attrs(el).get("refId"))
    return ref is None or ".EventHandlers" not in ref


def executables(folder):
    out = []
    for path, (_, root) in corpus(folder).items():
        pos = 0
        for el, _, anc in walk(root):
            if not is_inventory_executable(el):
                continue
            enclosing = [a for a in anc if is_inventory_executable(a)]
            a = attrs(el)
            parent_ref = nz(attrs(enclosing[-1]).get("refId")) if enclosing else None
            out.append((path, pos, nz(a.get("refId")), nz(a.get("ExecutableType")), nz(a.get("ObjectName")),
                        parent_ref, len(enclosing)))
            pos += 1
    return out


def precedence_edges(folder):
    out = []
    for path, (_, root) in corpus(folder).items():
        pos = 0
        for el, parent, _ in walk(root):
            if parent is not None and parent.tag == f"{{{DTS}}}PrecedenceConstraints":
                a = attrs(el)
                out.append((path, pos, a.get("From"), a.get("To")))
                pos += 1
    return out


def activity_predecessors(edges):
    groups = defaultdict(list)
    for path, pos, frm, to in edges:
        if to is not None:
            groups[(path, to)].append((pos, frm))
    out = {}
    for key, items in groups.items():
        items.sort()
        out[key] = (items[-1][1], [f for _, f in items])
    return out


def child_executables(el):
    """Executables directly under ``el``'s Executables element."""
    out = []
    for holder in el:
        if holder.tag == f"{{{DTS}}}Executables":
            out.extend(c for c in holder if is_inventory_executable(c))
    return out


def activity_tree(folder):
    preds = activity_predecessors(precedence_edges(folder))
    out = []
    for path, (_, root) in corpus(folder).items():
        package_name = nz(attrs(root).get("ObjectName"))
        rows = []

        def visit(el, depth, parent_label):
            a = attrs(el)
            typ = nz(a.get("ExecutableType"))
            is_activity = depth == 1 or typ == "STOCK:SEQUENCE"
            ref = nz(a.get("refId"))
            label = ref if is_activity else nz(a.get("ObjectName"))
            dep = preds.get((path, ref), (None, None))[0] if is_activity else None
            rows.append((package_name, depth, "activity" if is_activity else "package", label, parent_label, dep))
            if depth == 1 or typ == "STOCK:SEQUENCE":
                for c in child_executables(el):
                    ctyp = nz(attrs(c).get("ExecutableType"))
                    if ctyp in ("STOCK:SEQUENCE", "Microsoft.ExecutePackageTask"):
                        visit(c, depth + 1, label)

        for top in child_executables(root):
            visit(top, 1, None)
        out.extend((path, i) + r for i, r in enumerate(rows))
    return out


def execution_stages(folder):
    edges = precedence_edges(folder)
    incoming = defaultdict(list)
    for path, _, frm, to in edges:
        if to is not None:
            incoming[(path, to)].append(frm)
    out = {}
    tasks_by_path = defaultdict(set)
    for path, _, ref, _, _, _, depth in executables(folder):
        if depth > 0 and ref is not None:
            tasks_by_path[path].add(ref)
    for path, tasks in tasks_by_path.items():
        state = {}

        def go(t):
            if t in state:
                return None if state[t] == "visiting" else state[t]
            state[t] = "visiting"
            preds = incoming.get((path, t), [])
            vals = [go(p) if p in tasks else 0 for p in preds]
            state[t] = None if any(v is None for v in vals) else (1 + max(vals) if vals else 0)
            return state[t]

        for t in tasks:
            out[(path, t)] = go(t)
    return out


# --- parameters ------------------------------------------------------------------------

def parameter_docs(folder):
    out = {}
    for r in rows(folder, "param_files"):
        root = parse(decode(r["content"]) if r["content"] else None)
        if root is not None:
            out[r["path"]] = root
    return out


def _properties(param):
    out = []
    for holder in param:
        if local(holder.tag) == "Properties":
            out.extend(p for p in holder if local(p.tag) == "Property")
    return out


def project_parameters(folder):
    out = []
    for path, root in parameter_docs(folder).items():
        for el in root.iter(f"{{{SSIS}}}Parameter"):
            props = {}
            for p in _properties(el):
                props.setdefault(attrs(p).get("Name"), p.text)
            sensitive = props.get("Sensitive") == "1"
            value = "***" if sensitive else nz(props.get("Value"))
            out.append((path, path.split("/")[-2], attrs(el).get("Name"), value, sensitive, props.get("DataType")))
    return out


def parameter_tokens(params):
    out = []
    for path, _, name, value, sensitive, _ in params:
        if value is None or sensitive:
            continue
        for i, tok in enumerate(value.split(";"), start=1):
            out.append((path, name, i, tok))
    return out


def connection_catalog(params):
    per_param = defaultdict(list)
    for idx, (path, project, name, value, sensitive, _) in enumerate(params):
        if value is None or sensitive:
            continue
        for tok in value.split(";"):
            if "=" in tok:
                k, v = tok.split("=", 1)
                per_param[(idx, project)].append((k.strip(" ").lower(), v.strip(" ")))
    counts = defaultdict(int)
    for (_, project), kvs in per_param.items():
        def first(keys):
            for k, v in kvs:
                if k in keys:
                    return v
            return None
        if not any(k in ("data source", "server") for k, _ in kvs):
            continue
        counts[(project, first(("data source", "server")), first(("initial catalog", "database")),
                first(("provider",)))] += 1
    return counts


# --- procedures and SQL references -----------------------------------------------------------

def procedure_bodies(folder):
    out = []
    for r in rows(folder, "procedure_files"):
        name = r["path"].split("/")[-1]
        m = re.search(r"sp[a-zA-Z_]+", name)
        out.append((r["path"], name, m.group(0) if m else None, decode(r["content"])))
    return out


_C = r"[ _@A-Za-z0-9.\[\]]+"
RE_SQL = re.compile(r"FROM[ \t\n\x0b\f\r]+" + _C + r"|join[ _A-Za-z0-9.\[\]]+|insert[ \t\n\x0b\f\r]+into[ \t\n\x0b\f\r]+"
                    + _C + r"|declare" + _C + r"|update[ \t\n\x0b\f\r]+" + _C, re.IGNORECASE | re.ASCII)


def sql_references(text):
    out = set()
    if text is None:
        return out
    for m in RE_SQL.finditer(text):
        hit = m.group(0)
        d = re.search(r"([a-zA-Z0-9_\[\]]+)\.", hit)
        out.add((hit, d.group(1) if d else "No db found"))
    return out


def component_properties(folder):
    out = []
    for path, (_, root) in corpus(folder).items():
        pos = 0
        for el, parent, anc in walk(root):
            if el.tag != "property" or parent is None or parent.tag != "properties":
                continue
            if len(anc) < 2 or anc[-2].tag != "component":
                continue
            if el.text:
                out.append((path, package_id(path), pos, attrs(el).get("name"), el.text))
                pos += 1
    return out


def statement_fingerprint(sql):
    s = sql.lower()
    s = re.sub(r"'[^']*'", "?", s)
    s = re.sub(r"(?<![A-Za-z0-9_])[0-9]+", "0", s)
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", s)
    return s.strip(" ")


# --- jobs --------------------------------------------------------------------------------

def job_rows(folder):
    import json
    out = []
    for r in rows(folder, "job_manifests"):
        try:
            obj = json.loads(decode(r["content"]) or "")
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for job, spec in obj.items():
            spec = spec if isinstance(spec, dict) else {}
            deps = spec.get("depends_on")
            deps = [] if deps is None else [deps] if isinstance(deps, str) else list(deps)
            pkg = spec.get("package_name")
            src = spec.get("source")
            out.append((r["path"], job, pkg if isinstance(pkg, str) else None, deps,
                        src if isinstance(src, str) else None))
    return out


# --- versions, components and lookups ------------------------------------------------------

def versions_by_rank(folder, table="package_files"):
    """Per path, the best row of each distinct modified_at, newest first."""
    best = defaultdict(dict)
    for r in rows(folder, table):
        key = (r["landed_at"], r["content"])
        cur = best[r["path"]].get(r["modified_at"])
        if cur is None or key > (cur["landed_at"], cur["content"]):
            best[r["path"]][r["modified_at"]] = r
    return {p: [v[m] for m in sorted(v, reverse=True)] for p, v in best.items()}


def exec_set(root):
    out = set()
    for el in root.iter():
        if is_inventory_executable(el):
            a = attrs(el)
            ref = nz(a.get("refId"))
            if ref is not None:
                out.add((ref, nz(a.get("ExecutableType"))))
    return out


def dataflow_components(folder):
    out = []
    for path, (_, root) in corpus(folder).items():
        for el in root.iter():
            if not is_inventory_executable(el):
                continue
            a = attrs(el)
            typ = nz(a.get("ExecutableType"))
            if typ is None or typ.lower() != "microsoft.pipeline":
                continue
            pos = 0
            for od in el:
                if local(od.tag) != "ObjectData":
                    continue
                for pl in od:
                    if local(pl.tag) != "pipeline":
                        continue
                    for comps in pl:
                        if local(comps.tag) != "components":
                            continue
                        for comp in comps:
                            if local(comp.tag) != "component":
                                continue
                            ca = attrs(comp)
                            out.append((path, nz(a.get("refId")), pos, nz(ca.get("componentClassID")),
                                        nz(ca.get("contactInfo")), nz(ca.get("description")), nz(ca.get("name"))))
                            pos += 1
    return out


def task_rows(folder):
    """(path, ref_id, executable_type, sql_text) of every executable that is not a pipeline with ObjectData."""
    out = []
    for path, (_, root) in corpus(folder).items():
        for el in root.iter():
            if not is_inventory_executable(el):
                continue
            a = attrs(el)
            typ = nz(a.get("ExecutableType"))
            data = [c for c in el if c.tag == f"{{{DTS}}}ObjectData"]
            if typ is not None and typ.lower() == "microsoft.pipeline" and data:
                continue
            sql = None
            for od in data:
                for st in od:
                    if local(st.tag) == "SqlTaskData" and sql is None:
                        sql = nz(attrs(st).get("SqlStatementSource"))
            out.append((path, nz(a.get("refId")), typ, sql))
    return out
