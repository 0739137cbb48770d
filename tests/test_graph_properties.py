"""Graph walks on random graphs (self-calls, cycles, diamonds) against plain searches."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from dtslens.operators import graph
from dtslens.operators.workflow import dag_levels

NODES = [f"n{i}" for i in range(8)]
edge_lists = st.lists(st.tuples(st.sampled_from(NODES), st.sampled_from(NODES)), min_size=0, max_size=16)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _levels(nodes, edges):
    preds = defaultdict(set)
    for n, p in edges:
        preds[n].add(p)
    state = {}

    def go(n):
        if n in state:
            return None if state[n] == "visiting" else state[n]
        state[n] = "visiting"
        vals = [go(p) for p in preds[n]]
        state[n] = None if any(v is None for v in vals) else (1 + max(vals) if vals else 0)
        return state[n]

    return {n: go(n) for n in nodes}


@SETTINGS
@given(edges=edge_lists)
def test_reachability_equals_breadth_first_search(spark, edges):
    df = spark.createDataFrame(edges or [("x", "x")], "parent string, child string")
    if not edges:
        df = df.filter("false")
    got = {(r.root_path, r.descendant_path): r.min_depth for r in graph.reachability(df).collect()}
    assert got == brute.reach(set(edges))


@SETTINGS
@given(edges=edge_lists)
def test_cycles_are_mutually_reachable_groups(spark, edges):
    df = spark.createDataFrame(edges + [("x", "y")], "parent string, child string")
    got = {r.path: (r.cycle_id, r.size) for r in graph.strongly_connected(df).collect()}
    reach = brute.reach(set(edges) | {("x", "y")})
    members = defaultdict(set)
    for a, b in reach:
        if (b, a) in reach:
            members[a].add(b)
    assert got == {a: (min(m), len(m)) for a, m in members.items()}


def test_components_behind_each_other_are_told_apart(spark):
    """Two rings joined one way, a member that calls itself, and a way in and out."""
    edges = [("in", "b1"), ("b1", "b2"), ("b2", "b1"), ("b2", "b2"), ("b2", "c1"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"),
             ("c3", "out"), ("out", "out"), ("in", None)]
    got = {tuple(r) for r in graph.strongly_connected(spark.createDataFrame(edges, "parent string, child string")).collect()}
    assert got == {("b1", "b1", 2), ("b2", "b1", 2), ("c1", "c1", 3), ("c2", "c1", 3), ("c3", "c1", 3), ("out", "out", 1)}


@SETTINGS
@given(edges=edge_lists)
def test_dependency_levels_end_on_cycles(spark, edges):
    rows = [(0, n, p) for n, p in edges]
    e = spark.createDataFrame(rows or [(0, "x", "x")], "_g int, node string, pred string")
    if not rows:
        e = e.filter("false")
    v = spark.createDataFrame([(0, n) for n in NODES], "_g int, node string")
    got = {r.node: r.level for r in dag_levels(v, e, ["_g"]).collect()}
    assert got == _levels(NODES, edges)
