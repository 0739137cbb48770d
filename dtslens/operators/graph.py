"""Package call graph: edges from PackageName references, adjacency, trees,
roots, reachability, cycles and depth.

Reachability is a breadth-first walk in rounds of joins.  Each round expands
only the frontier found in the round before, removes pairs already reached and
cuts lineage with a checkpoint, so the walk ends on cycles and a lost executor
replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators.joins import lookup, salted_join
from dtslens.operators.workflow import dag_levels
from dtslens.session import checkpoint_round, cut_lineage


def package_calls(docs: DataFrame, corpus_paths: DataFrame) -> DataFrame:
    """One edge per PackageName hit in the raw text, resolved in the caller's folder.

    ``docs`` has ``path`` and decoded ``text``; order and repeats are kept,
    hits in event handlers and comments count.  ``child_known`` tells whether
    the child is a corpus path.
    """
    hits = docs.select(
        F.col("path").alias("parent_path"),
        F.posexplode(F.regexp_extract_all("text", F.lit(tx.RE_CHILD), 1)).alias("pos", "child"),
    )
    edges = hits.select(
        "parent_path", F.col("pos").cast("long").alias("pos"),
        F.concat(tx.folder_of("parent_path"), F.lit("/"), F.col("child")).alias("child_path"),
    )
    known = corpus_paths.select(F.col("path").alias("child_path"), F.lit(True).alias("child_known"))
    joined = salted_join(edges, known, "child_path", how="left")
    return joined.select("parent_path", "pos", "child_path",
                         F.coalesce("child_known", F.lit(False)).alias("child_known"))


def distinct_edges(calls: DataFrame) -> DataFrame:
    """Distinct (parent, child) pairs of the call table."""
    return calls.select(F.col("parent_path").alias("parent"), F.col("child_path").alias("child")).distinct()


def call_adjacency(corpus_paths: DataFrame, calls: DataFrame) -> DataFrame:
    """Every corpus package with its children in call order, NULL for a leaf."""
    lists = calls.groupBy("parent_path").agg(
        F.sort_array(F.collect_list(F.struct("pos", "child_path"))).alias("_c"))
    out = corpus_paths.select("path").join(
        lists.withColumnRenamed("parent_path", "path"), "path", "left")
    children = F.transform("_c", lambda s: s["child_path"])
    return out.select("path", children.alias("children"),
                      F.coalesce(F.size(children), F.lit(0)).cast("long").alias("n_children"))


def dependency_tree(calls: DataFrame) -> DataFrame:
    """Distinct (path, child, grandchild) triples; grandchild NULL when the child calls nothing."""
    e = distinct_edges(calls)
    e2 = e.select(F.col("parent").alias("child"), F.col("child").alias("grandchild_path"))
    return e.join(e2, "child", "left").select(
        F.col("parent").alias("path"), F.col("child").alias("child_path"), "grandchild_path")


def root_packages(corpus_paths: DataFrame, calls: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Corpus paths that no other package calls; self-calls do not count."""
    called = calls.filter(F.col("parent_path") != F.col("child_path")).select(
        F.col("child_path").alias("path")).distinct()
    roots = corpus_paths.select("path").join(called, "path", "left_anti")
    return roots.join(adjacency.select("path", "n_children"), "path", "left").select(
        "path", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"))


def graph_nodes(corpus_paths: DataFrame, calls: DataFrame) -> DataFrame:
    """Every caller and every called path, flagged when it is a corpus path."""
    v = calls.select(F.col("parent_path").alias("path")).union(
        calls.select(F.col("child_path").alias("path"))).filter(F.col("path").isNotNull()).distinct()
    known = corpus_paths.select("path", F.lit(True).alias("is_known"))
    return v.join(known, "path", "left").select(
        "path", F.coalesce("is_known", F.lit(False)).alias("is_known"))


def missing_children(calls: DataFrame) -> DataFrame:
    """Called paths that are not in the corpus, with distinct callers and call rows."""
    return calls.filter(~F.col("child_known")).groupBy("child_path").agg(
        F.count_distinct("parent_path").alias("n_callers"), F.count("*").alias("n_calls"))


def reachability(edges: DataFrame, src: str = "parent", dst: str = "child") -> DataFrame:
    """All (root_path, descendant_path, min_depth) pairs reachable by one or more edges.

    Breadth-first in rounds: the frontier of round d holds the pairs first
    reached at depth d; joining it to the edges gives candidates for d + 1,
    from which pairs already reached are removed.  The walk stops when a round
    finds nothing new, so cycles end.
    """
    e = checkpoint_round(edges.select(F.col(src).alias("_via"), F.col(dst).alias("_next")).distinct())
    return _walk(e, e.select(F.col("_via").alias("root_path"), F.col("_next").alias("descendant_path")), 1)


def distances(edges: DataFrame, seeds: DataFrame, src: str = "parent", dst: str = "child") -> DataFrame:
    """All (label, node, min_depth) that labels reach along edges from their nodes in ``seeds``, these included at depth 0.

    Only what the seeds reach is walked, with one row per label and node.
    """
    e = checkpoint_round(edges.select(F.col(src).alias("_via"), F.col(dst).alias("_next")).distinct())
    return _walk(e, seeds.select(F.col("label").alias("root_path"), F.col("node").alias("descendant_path")).distinct(), 0).select(
        F.col("root_path").alias("label"), F.col("descendant_path").alias("node"), "min_depth")


def spread(edges: DataFrame, seeds: DataFrame, src: str = "parent", dst: str = "child") -> DataFrame:
    """All (label, node) pairs of ``distances``."""
    return distances(edges, seeds, src, dst).select("label", "node")


def by_labels(reach: DataFrame, label: str, node: str) -> tuple[DataFrame, DataFrame]:
    """``reach`` (label, node) in two tables: nodes with their ``group``, and groups with their labels.

    Nodes with the same labels are one group.  Packages that call each other in a cycle
    all have the same, so there are far fewer groups than nodes, and what nodes have can be
    summed up for each group before it is copied to the labels.
    """
    labels = F.sort_array(F.collect_set(F.struct(label))).alias("labels")
    sets = cut_lineage(reach.groupBy(node).agg(labels).withColumn("group", F.md5(F.to_json("labels"))))
    return sets.select(node, "group"), sets.groupBy("group").agg(F.any_value("labels").alias("labels")).select(
        "group", F.explode("labels").alias("label")).select("group", "label.*")


def _walk(edges: DataFrame, start: DataFrame, depth: int) -> DataFrame:
    """Breadth-first rounds from the pairs of ``start``, which are at ``depth``."""
    # The edge table is broadcast to the frontier when its size is proven small.
    via = lookup(edges)
    frontier = reached = checkpoint_round(start.withColumn("min_depth", F.lit(depth)))
    while True:
        depth += 1
        step = frontier.join(via, frontier.descendant_path == via._via).select(
            "root_path", F.col("_next").alias("descendant_path")).distinct()
        new = checkpoint_round(
            step.join(reached.select("root_path", "descendant_path"), ["root_path", "descendant_path"], "left_anti")
            .withColumn("min_depth", F.lit(depth)))
        if new.isEmpty():
            break
        # Every piece of the union is a checkpoint, so the plan stays one union deep per round.
        reached = reached.unionByName(new)
        frontier = new
    # One compact table instead of a union of one checkpoint per round, so the
    # many readers of the result scan it once.  Hashing on both columns keeps
    # partitions even when one root reaches a large share of the graph.
    return checkpoint_round(reached.repartition("root_path", "descendant_path"))


def strongly_connected(edges: DataFrame, src: str = "parent", dst: str = "child") -> DataFrame:
    """Members of cycles: ``path``, the smallest member of its component as ``cycle_id``, and its ``size``.

    Nodes that nothing leads to, or that lead nowhere, can't be on a cycle and go
    first.  Among the rest, each node takes the smallest node that leads to it as
    its label.  A node that keeps its own name is the smallest of its component,
    which is whatever leads back to it within the label.  These components are
    taken out, and the search goes on among edges inside one label.  No table has
    more rows than there are edges.  A node that calls itself is a component too.
    """
    edges = checkpoint_round(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct())
    found = edges.filter("a = b").select(F.col("a").alias("path"), F.col("a").alias("cycle_id"), F.lit(1).cast("long").alias("size"))
    live = _without_ends(edges.filter("a <> b"))
    while not live.isEmpty():
        labels = _smallest_leading_to(live)
        inside = live.join(labels.select(F.col("node").alias("a"), "label"), "a").join(
            labels.select(F.col("node").alias("b"), "label"), ["b", "label"]).select("a", "b")
        inside = checkpoint_round(inside)
        members = spread(inside, labels.filter("node = label"), src="b", dst="a")
        sizes = members.groupBy("label").agg(F.count("*").alias("size")).filter("size > 1")
        found = found.unionByName(members.join(sizes, "label").select(F.col("node").alias("path"), F.col("label").alias("cycle_id"), "size"))
        for end in "ab":
            inside = inside.join(members.select(F.col("node").alias(end)), end, "left_anti")
        live = _without_ends(inside.select("a", "b"))
    # A member of a larger component may call itself as well.
    return found.groupBy("path").agg(F.max_by("cycle_id", "size").alias("cycle_id"), F.max("size").alias("size"))


def _without_ends(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) without those that no cycle can use, as something leads to ``a`` and ``b`` leads on."""
    edges = checkpoint_round(edges)
    before, left = None, edges.count()
    while left and left != before:
        edges = checkpoint_round(
            edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
            .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
        before, left = left, edges.count()
    return edges


def _smallest_leading_to(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label``, the smallest node from which edges (a, b) lead to it, or itself."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = checkpoint_round(nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")))
    while not labels.filter("changed").isEmpty():
        # Only labels that changed in the last round can change others.
        sent = labels.filter("changed").select(F.col("node").alias("a"), "label").join(edges, "a")
        sent = sent.groupBy(F.col("b").alias("node")).agg(F.min("label").alias("sent"))
        labels = checkpoint_round(labels.join(sent, "node", "left").select(
            "node", F.least("label", "sent").alias("label"), F.coalesce(F.col("sent") < F.col("label"), F.lit(False)).alias("changed")))
    return labels


def call_depth(roots: DataFrame, reach: DataFrame) -> DataFrame:
    """Per root: distinct packages reached (itself excluded) and the deepest shortest distance."""
    r = reach.filter(F.col("root_path") != F.col("descendant_path")).groupBy("root_path").agg(
        F.count_distinct("descendant_path").alias("n_reached"), F.max("min_depth").alias("max_depth"))
    return roots.select("path").join(r.withColumnRenamed("root_path", "path"), "path", "left").select(
        "path", F.coalesce("n_reached", F.lit(0)).cast("long").alias("n_reached"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"))


def root_tree(tree: DataFrame, roots: DataFrame) -> DataFrame:
    """Two-hop tree rows of root packages, plus one empty row per root without children."""
    kept = tree.join(roots.select("path"), "path", "left_semi")
    bare = roots.join(tree.select("path").distinct(), "path", "left_anti").select(
        "path", F.lit(None).cast("string").alias("child_path"), F.lit(None).cast("string").alias("grandchild_path"))
    return kept.unionByName(bare)


def migration_waves(corpus_paths: DataFrame, calls: DataFrame) -> DataFrame:
    """Wave of each corpus package in a bottom-up migration order.

    A package that calls no other known package is wave 0; otherwise its wave is
    1 + the greatest wave among the known packages it calls, so everything a
    package needs has moved in an earlier wave.  Self-calls and calls to files
    outside the corpus do not hold a package back.  Packages on a call cycle,
    or calling into one, get NULL: the cycle has to move as one unit.
    Levels are settled in rounds of joins (see ``workflow.dag_levels``).
    """
    known = corpus_paths.select(F.col("path").alias("pred"))
    edges = calls.filter(F.col("child_known") & (F.col("parent_path") != F.col("child_path"))).select(
        F.lit(0).alias("_g"), F.col("parent_path").alias("node"), F.col("child_path").alias("pred"))
    edges = edges.join(known, "pred", "left_semi")
    vertices = corpus_paths.select(F.lit(0).alias("_g"), F.col("path").alias("node"))
    levels = dag_levels(vertices, edges, ["_g"])
    return levels.select(F.col("node").alias("path"), F.col("level").cast("int").alias("wave"))
