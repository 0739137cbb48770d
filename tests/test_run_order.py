"""Packages are made up for the tests."""

import random

from handmade import call, group, landing, package, rows, sql

from dtslens.plans import reports


def test_calls_wait_through_tasks_and_containers(spark, tmp_path):
    first = package(
        call("a", "A&amp;1.dtsx"), sql("s"), group("g", call("b", ""), group("h", call("c", "C.dtsx"), call("d", "D.dtsx"), order=[("c", "d")])),
        call("e", "E.dtsx"), call("a", "again.dtsx"), order=[("a", "s"), ("s", "g"), ("h", "e"), ("e", "h"), ("g", "g"), ("x", "e")])
    folder = landing(tmp_path, package_files={"/p/one.dtsx": first, "/p/two.dtsx": package(call("a", "A.dtsx"), sql("b"), order=[("a", "b")])})
    got = {r[1:] for r in rows(reports.package_run_order(spark, folder))}
    names = {"a": "A&1.dtsx", "b": None, "c": "C.dtsx", "d": "D.dtsx", "e": "E.dtsx"}
    pairs = [("a", "b"), ("a", "c"), ("a", "d"), ("c", "d"), ("c", "e"), ("d", "e"), ("e", "c"), ("e", "d")]
    assert got == {(a, b, names[a], names[b]) for a, b in pairs}


def test_random_packages_equal_a_plain_search(spark, tmp_path):
    random.seed(5)
    files, want = {}, set()
    for n in range(25):
        parents, kinds = {"Package": None}, {"Package": "group"}

        def build(parent, depth):
            parts = []
            for _ in range(random.randint(1, 4)):
                ref, kind = f"t{len(parents)}", random.choice(["call", "call", "sql", "group"] if depth < 3 else ["call", "sql"])
                parents[ref], kinds[ref] = parent, kind
                parts.append(call(ref, ref) if kind == "call" else sql(ref) if kind == "sql" else group(ref, *build(ref, depth + 1)))
            return parts

        tasks = build("Package", 0)
        edges = [tuple(random.choices(list(parents), k=2)) for _ in range(random.randint(0, len(parents)))]
        files[f"/p/{n}.dtsx"] = package(*tasks, order=edges)

        def around(ref):
            return {ref} | (around(parents[ref]) if parents[ref] else set())

        reach = set(edges)
        for _ in parents:
            reach |= {(a, d) for a, b in reach for c, d in edges if b == c}
        calls = [r for r, kind in kinds.items() if kind == "call"]
        want |= {(f"/p/{n}.dtsx", a, b, a, b) for a in calls for b in calls if a != b
                 and any(x in around(a) - around(b) and y in around(b) - around(a) for x, y in reach)}
    assert set(rows(reports.package_run_order(spark, landing(tmp_path, package_files=files)))) == want and len(want) > 30
