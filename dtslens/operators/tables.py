"""Clean table lineage and impact analysis.

Table lineage takes comments and strings out of SQL before matching, tells reads
from writes by the keyword in front of the name, and splits names into database,
schema and table.  Impact analysis follows a table back
to every package that touches it, directly, through a called procedure, or
through any package it calls, and to the jobs that run those packages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators import graph, jobs, lineage, workflow
from dtslens.operators import files as fl
from dtslens.operators.joins import salted_join
from dtslens.session import cut_lineage

# One name part: in brackets, in double quotes or plain; # and @ begin temporary tables and variables.
_PART = r"""(?:\[[^\]]+\]|"[^"]+"|[\p{L}_#@][\p{L}\p{N}_$#@]*)"""
# A name of parts; parts between two dots can be missing.  It is matched whole or not at all.
_NAME = rf"(?>{_PART}(?:\s*\.(?=\s*\.)|\s*\.\s*{_PART})*)"
# Words that can follow a table and aren't its alias.
_NO_ALIAS = (r"(?!(?:on|where|join|inner|left|right|full|cross|outer|group|order|set|union|when|select|values|having|output|option"
             r"|for|except|intersect|with|if|begin|end|else|return|exec|execute|declare|delete|update|insert|merge|truncate)\b)")
_ALIAS = rf"(?:\s+(?:as\s+)?{_NO_ALIAS}({_PART}))?"
# Words that can follow a writing keyword and aren't a table.
_NO_TARGET = r"(?!(?:set|from|into|when|output|values|default|statistics|join|table|no|cascade|select|exec|execute|top)\b)"
# Stands for a parenthesis whose inside is looked at on its own.
GROUP = "\u0001"
_TOP = rf"(?:top\s*(?:{GROUP}|\d+)\s*(?:percent\s+)?)?"
# Quoted names stay; strings, comments and table hints go.
RE_NOISE = r"""(\[[^\]]*\]|"[^"]*")|'[^']*+'|--[^\n]*|/\*(?s:.*?)\*/"""
RE_HINT = r"(?i)\(\s*(?:nolock|readpast|updlock|holdlock|tablockx?)\s*\)"
# A keyword, not part of a name.
_WORD = r"""(?<![\["\p{L}\p{N}_@#$.])"""
# A new statement also begins at a keyword that changes rows.
RE_CHANGE = rf"(?i){_WORD}(?=(?:insert|update|delete|merge(?!\s+join)|truncate)\b)"
RE_CHANGED = rf"(?i)^(?:update|delete)\s+{_TOP}(?:from\s+)?{_NO_TARGET}({_NAME})"
RE_FILLED = rf"(?i)\b(?:into|insert|merge|truncate\s+table)\s+{_TOP}{_NO_TARGET}({_NAME})"
# All that FROM or USING lists: up to the next clause or statement.
_CLAUSE_END = (r"where|group|order|having|union|except|intersect|select|set|values|output|option|for|into|from|using|exec|execute|declare"
               r"|if|while|begin|return|print|go|create|alter|drop|open|close|fetch|deallocate|commit|rollback|throw|raiserror")
RE_LISTED = rf"(?is){_WORD}(?:from|using)\b(.*?)(?={_WORD}(?:{_CLAUSE_END})\b|$)"
# A table of that list: first, or after a comma or JOIN.  Outside parentheses a comma has no other use there.  Functions have a parenthesis.
RE_ITEM = rf"(?i)(?:^|,|{_WORD}(?:join|apply)\b)\s*({_NAME})(?!\s*{GROUP}){_ALIAS}"
RE_CTE = rf"(?i)(?:\bwith|,)\s*({_PART})\s*(?:{GROUP}\s*)?as\s*{GROUP}"


def without_noise(sql: str | F.Column) -> F.Column:
    """SQL without comments, strings and table hints; a string can hold comment marks and a comment quotes."""
    return F.regexp_replace(F.regexp_replace(sql, RE_NOISE, "$1 "), RE_HINT, " ")


def plain_name(name: F.Column) -> F.Column:
    """A name in lower case without brackets, double quotes and the spaces around its dots."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"\s*\.\s*(?![^\[]*\])", "."), r'[\[\]"]', ""))


def without_groups(sql: str) -> F.Column:
    """``text``: SQL with a mark for each parenthesis; ``inner``: what stood in them, innermost first, marked in the same way."""
    def lift(state: F.Column, _: F.Column) -> F.Column:
        text, pattern = state["text"], r"\(([^()]*)\)"
        return F.when(text.contains("("), F.struct(
            F.regexp_replace(text, pattern, GROUP).alias("text"),
            F.concat(state["inner"], F.regexp_extract_all(text, F.lit(pattern), 1)).alias("inner"))).otherwise(state)

    start = F.struct(F.col(sql).alias("text"), F.array().cast("array<string>").alias("inner"))
    return F.aggregate(F.array_repeat(F.lit(0), F.regexp_count(F.col(sql), F.lit(r"\("))), start, lift)


def table_names(df: DataFrame, keys: list[str], temporary: bool = False) -> DataFrame:
    """Every table access of ``sql_text``: the keys, access ('read' or 'write') and the name as written.

    Names of common table expressions (in their own statement) and functions are no tables, nor are
    temporary tables and variables, unless ``temporary`` is set.  The target of an UPDATE or DELETE can be the alias of a
    table in its FROM list; that table is written, not read.
    """
    def found(text, pattern, group=1):
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    statements = df.select(*keys, F.explode(F.split(without_noise("sql_text"), ";")).alias("_sql")).withColumn("_sql", without_groups("_sql"))
    text = F.regexp_replace("_sql.text", rf"(?i)\bwith\s*{GROUP}", " ")
    parts = statements.select(*keys, F.transform(found("_sql.text", RE_CTE), plain_name).alias("_ctes"),
                              F.explode(F.concat(F.split(text, RE_CHANGE), F.col("_sql.inner"))).alias("_sql"))
    lists = parts.select(
        *keys, "_ctes", F.regexp_extract("_sql", RE_CHANGED, 1).alias("_target"), found("_sql", RE_FILLED).alias("_filled"),
        F.flatten(F.transform(found("_sql", RE_LISTED), lambda items: F.arrays_zip(
            found(items, RE_ITEM).alias("name"), found(items, RE_ITEM, 2).alias("alias")))).alias("_read"))
    named = F.filter("_read", lambda r: plain_name(r["alias"]) == plain_name(F.col("_target")))
    target = F.when(F.col("_target") != "", F.coalesce(F.get(named, F.lit(0))["name"], F.col("_target")))
    lists = lists.withColumn("_target", target)
    reads = F.filter("_read", lambda r: F.col("_target").isNull() | (plain_name(r["name"]) != plain_name(F.col("_target"))))
    writes = F.filter(F.concat("_filled", F.array("_target")), lambda name: name.isNotNull())
    hits = lists.select(*keys, "_ctes", F.explode(F.concat(
        F.transform(reads, lambda r: F.struct(F.lit("read").alias("access"), r["name"].alias("name"))),
        F.transform(writes, lambda name: F.struct(F.lit("write").alias("access"), name.alias("name"))))).alias("_hit"))
    lasting = F.lit(True) if temporary else ~F.col("name").rlike(r"^\[?[#@]|\.\s*\[?#")
    return hits.select(*keys, "_ctes", "_hit.*").filter(
        ~F.array_contains("_ctes", plain_name(F.col("name"))) & lasting).drop("_ctes").distinct()


def table_accesses(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every table access of ``sql_text``: access ('read'/'write'), database, schema, table.

    Parts that the name leaves out are NULL; the server of a four-part name is dropped.
    """
    parts = F.transform(F.split("name", r"\s*\.\s*(?![^\[]*\])"), lambda p: F.regexp_replace(p, r'^[\["]|[\]"]$', ""))
    split = table_names(df, keys).withColumn("_parts", F.reverse(parts))
    return split.select(*keys, "access", *[F.when(F.get("_parts", F.lit(k)) != "", F.get("_parts", F.lit(k))).alias(c)
                                           for k, c in ((2, "database"), (1, "schema"), (0, "table"))]).distinct()


def procedure_table_lineage(bodies: DataFrame) -> DataFrame:
    """Tables that each stored procedure reads and writes, itself or through the procedures it calls.

    ``bodies`` has one script per row with its procedure's name.  ``min_depth``
    is the fewest calls to a script with that access, 0 for the procedure's own.
    """
    one = lineage.body_per_name(bodies)
    own = cut_lineage(own_tables(one, "procedure_name"))
    calls = lineage.procedure_call_graph(one.withColumn("sql_text", F.regexp_replace("sql_text", RE_NOISE, "$1 ")))
    called = graph.reachability(calls, "caller", "callee").select(
        F.col("root_path").alias("caller"), F.col("descendant_path").alias("procedure_name"), "min_depth")
    nested = called.join(own, "procedure_name").select(
        F.col("caller").alias("procedure_name"), "table_name", "access", "min_depth")
    return own.withColumn("min_depth", F.lit(0)).unionByName(nested).groupBy("procedure_name", "table_name", "access").agg(
        F.min("min_depth").cast("int").alias("min_depth"))


def rowset_tables(nodes: DataFrame) -> DataFrame:
    """Columns path, table_name and access: tables that data-flow components open whole, written by destinations and read by others."""
    rowsets = nodes.filter((F.col("tag") == "property") & (F.col("attrs").getItem("name") == "OpenRowset")
                           & F.col("tag_path").endswith("/component/properties/property")).select(
        "path", F.try_element_at("ancestor_ids", F.lit(-2)).alias("node_id"), plain_name(F.trim("text")).alias("table_name"))
    components = nodes.filter(F.col("tag") == "component").select("path", "node_id", F.col("attrs").getItem("componentClassID").alias("class"))
    access = F.when(F.col("class").contains("Destination"), "write").otherwise("read")
    return rowsets.filter("table_name <> ''").join(components, ["path", "node_id"]).select("path", "table_name", access.alias("access")).distinct()


def own_tables(texts: DataFrame, key: str) -> DataFrame:
    """Columns ``key``, table_name and access: the tables that the SQL of each key reads and writes itself."""
    return table_names(texts, [key]).select(key, plain_name(F.col("name")).alias("table_name"), "access").distinct()


def called_by(texts: DataFrame, key: str) -> DataFrame:
    """Columns ``key`` and procedure_name: the procedures that the SQL of each key calls itself."""
    return texts.select(key, F.explode(F.regexp_extract_all(without_noise("sql_text"), F.lit(tx.RE_BODY_EXEC), 3))
                        .alias("procedure_name")).distinct()


def package_tables(statements: DataFrame, bodies: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns path, table_name and access: what each package reads and writes, itself or through procedures at any depth."""
    texts = statements.filter(F.col("sql_text").isNotNull()).select("path", "sql_text")
    through = salted_join(called_by(texts, "path"), procedure_table_lineage(bodies), "procedure_name").select("path", "table_name", "access")
    return own_tables(texts, "path").union(through).union(rowset_tables(nodes)).distinct()


def table_lineage(corpus) -> DataFrame:
    """Tables each package reads and writes, directly and through called procedures."""
    direct = table_accesses(corpus.sql_corpus().filter(F.col("sql_text").isNotNull()),
                            ["path", "package_id"]).select(
        "path", "package_id", F.lit("direct").alias("via"), F.lit(None).cast("string").alias("procedure_name"),
        "access", "database", "schema", "table")
    per_proc = table_accesses(lineage.body_per_name(corpus.bodies()), ["procedure_name"])
    calls = corpus.procedure_calls().filter(F.col("procedure_name").isNotNull())
    via = salted_join(calls, per_proc, "procedure_name").select(
        "path", "package_id", F.lit("procedure").alias("via"), "procedure_name",
        "access", "database", "schema", "table")
    return direct.unionByName(via).distinct()


def impact_analysis(corpus, table: str) -> DataFrame:
    """Packages and jobs affected by ``table`` (case-insensitive).

    A package touches the table when a lineage reference, lower-cased with
    brackets removed, equals it or ends with '.' + table.  Callers of touching
    packages at any depth are affected too.
    """
    t = table.lower()
    ref = F.lower(F.regexp_replace("extracted", r"[\[\]]", ""))
    touching = corpus.lineage().filter((ref == t) | ref.endswith("." + t)).select("path").distinct()
    # One walk from all touching packages to their callers.
    affected = graph.spread(graph.distinct_edges(corpus.calls()), touching.select(F.lit(0).alias("label"), F.col("path").alias("node")),
                            src="child", dst="parent").select(F.col("node").alias("path"))
    flagged = affected.join(touching.withColumn("direct", F.lit(True)), "path", "left").select(
        "path", F.coalesce("direct", F.lit(False)).alias("direct"))
    nodes = corpus.workflow_nodes()
    tree = workflow.activity_tree(nodes, workflow.activity_predecessors(workflow.precedence_edges(nodes)))
    catalog = fl.file_catalog(corpus.landing.package_files()).join(
        corpus.corpus_paths().select("path"), "path", "left_semi")
    contents = jobs.job_contents(jobs.job_rows(corpus.landing.job_manifests()), catalog, tree)
    job_hits = contents.select(F.col("package_path").alias("path"), "job_name").join(flagged, "path")
    return flagged.select("path", F.lit(None).cast("string").alias("job_name"), "direct").unionByName(
        job_hits.select("path", "job_name", "direct").distinct())


def table_usage(accesses: DataFrame) -> DataFrame:
    """Per table: how many packages read it and how many write it, directly or through procedures.

    ``accesses`` is the table-lineage report.  Names are compared in lower case.
    A table written by some packages and read by others marks a hand-off that
    fixes the order of a migration.  Readers and writers are counted, never
    paired, so a table that every package touches costs no more than any other.
    """
    def low(c):
        return F.lower(F.col(c))

    keyed = accesses.select(
        low("database").alias("database"), low("schema").alias("schema"), low("table").alias("table"),
        "path", "access")
    return keyed.groupBy("database", "schema", "table").agg(
        F.count_distinct(F.when(F.col("access") == "read", F.col("path"))).alias("n_readers"),
        F.count_distinct(F.when(F.col("access") == "write", F.col("path"))).alias("n_writers"),
    )
