"""Stored procedures and table references reached from package SQL.

Procedure calls come from inventory statements, bodies from the delivered
scripts, and table references from a fixed pattern over SQL text.  Work is done
before fan-out joins: references are extracted once per procedure body and only
then joined to the (skewed) calls, whose hot names are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators.joins import salted_join

PROPERTY_TAGS = frozenset({"property"})


def procedure_calls(inventory: DataFrame) -> DataFrame:
    """Distinct (package, first procedure name) of statements that start with EXEC.

    At most one quote or space may precede EXEC; the name is the first
    ``sp...`` run, so 'usp_Load2' gives 'sp_Load'; no hit keeps a NULL name.
    """
    return inventory.filter(F.col("sql_text").rlike(tx.RE_EXEC)).select(
        "path", "package_id", tx.first_match("sql_text", tx.RE_PROC).alias("procedure_name")).distinct()


def procedure_bodies(files: DataFrame) -> DataFrame:
    """Each delivered script, decoded, keyed by the procedure name in its file name."""
    return files.select(
        "path",
        tx.file_name_of("path").alias("file_name"),
        tx.decoded_text("content").alias("sql_text"),
    ).select("path", "file_name", tx.first_match("file_name", tx.RE_PROC_FILE).alias("procedure_name"),
             "sql_text")


def body_per_name(bodies: DataFrame) -> DataFrame:
    """One body per procedure name: the script with the greatest path."""
    return bodies.filter(F.col("procedure_name").isNotNull()).groupBy("procedure_name").agg(
        F.max_by("sql_text", "path").alias("sql_text"))


def match_procedures(calls: DataFrame, bodies: DataFrame) -> DataFrame:
    """Every call with the body of its procedure (exact name) and whether one was found."""
    one = body_per_name(bodies).withColumn("matched", F.lit(True))
    joined = salted_join(calls, one, "procedure_name", how="left")
    return joined.select(
        "path", "package_id", "procedure_name",
        F.coalesce("matched", F.lit(False)).alias("matched"), "sql_text")


def reconcile_names(calls: DataFrame, catalog: DataFrame, how: str = "full") -> DataFrame:
    """Called and catalogued procedure names compared in lower case.

    ``how`` picks the rows: 'full' (every name of either side), 'right' (every
    catalogued name), 'left' (every called name), or 'missing' (called names
    the catalog lacks).  Both presence flags are always returned.
    """
    sides = {"full": "full", "right": "right", "left": "left", "missing": "left"}
    if how not in sides:
        raise ValueError(f"how must be one of {sorted(sides)}")
    called = calls.filter(F.col("procedure_name").isNotNull()).select(
        F.lower("procedure_name").alias("name")).distinct().withColumn("in_packages", F.lit(True))
    known = catalog.filter(F.col("proc_name").isNotNull()).select(
        F.lower("proc_name").alias("name")).distinct().withColumn("in_catalog", F.lit(True))
    out = called.join(known, "name", sides[how]).select(
        "name", F.coalesce("in_packages", F.lit(False)).alias("in_packages"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    return out.filter(~F.col("in_catalog")) if how == "missing" else out


def missing_procedures(calls: DataFrame, bodies: DataFrame) -> DataFrame:
    """Called names with no delivered script, with the number of calling packages."""
    names = bodies.filter(F.col("procedure_name").isNotNull()).select("procedure_name").distinct()
    return calls.filter(F.col("procedure_name").isNotNull()).join(names, "procedure_name", "left_anti") \
        .groupBy("procedure_name").agg(F.count_distinct("path").alias("n_packages"))


def procedure_usage(calls: DataFrame) -> DataFrame:
    """Per called name: distinct calling packages and projects."""
    return calls.filter(F.col("procedure_name").isNotNull()).groupBy("procedure_name").agg(
        F.count_distinct("path").alias("n_packages"),
        F.count_distinct(tx.project_of("path")).alias("n_projects"))


def top_procedures(usage: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with most calling packages; ties by name in binary order.

    The ordered limit runs as a distributed top-k; only ``n`` rows are ranked.
    """
    top = usage.orderBy(F.desc("n_packages"), F.asc("procedure_name")).limit(n)
    order = Window.orderBy(F.desc("n_packages"), F.asc("procedure_name"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "procedure_name", "n_packages")


def component_properties(nodes: DataFrame) -> DataFrame:
    """Non-empty text of every component/properties/property element, in document order."""
    props = nodes.filter(
        (F.col("tag") == "property") & F.col("ns").isNull()
        & F.col("tag_path").endswith("/component/properties/property")
        & F.col("text").isNotNull() & (F.col("text") != "")
    )
    order = Window.partitionBy("path").orderBy("node_id")
    return props.select(
        "path", tx.package_key("path").alias("package_id"),
        (F.row_number().over(order) - 1).cast("long").alias("pos"),
        F.col("attrs").getItem("name").alias("property_name"),
        F.col("text").alias("sql_text"),
    )


def sql_corpus(inventory: DataFrame, properties: DataFrame) -> DataFrame:
    """Inventory statements and component property texts stacked, repeats kept."""
    a = inventory.select("path", "package_id", F.lit("task").alias("source"), "sql_text")
    b = properties.select("path", "package_id", F.lit("property").alias("source"), "sql_text")
    return a.unionByName(b)


def sql_references(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every table-reference hit of ``sql_text`` with its database, distinct per ``keys``."""
    hits = df.select(*keys, F.explode(tx.sql_reference_hits("sql_text")).alias("extracted"))
    return hits.select(*keys, "extracted", tx.db_of_reference("extracted").alias("db")).distinct()


def package_sql_references(corpus: DataFrame) -> DataFrame:
    """References made by a package's own SQL."""
    return sql_references(corpus, ["path", "package_id"])


def procedure_sql_references(calls: DataFrame, bodies: DataFrame) -> DataFrame:
    """References a package reaches through the body of each procedure it calls (one hop).

    References are extracted once per procedure body, then joined to the calls.
    """
    refs = sql_references(body_per_name(bodies), ["procedure_name"])
    c = calls.filter(F.col("procedure_name").isNotNull()).select("path", "package_id", "procedure_name")
    joined = salted_join(c, refs, "procedure_name")
    return joined.select("path", "package_id", "procedure_name", "extracted", "db").distinct()


def lineage_report(direct: DataFrame, via_procedures: DataFrame) -> DataFrame:
    """Direct and procedure references of every package, distinct over all columns."""
    a = direct.select("path", "package_id", F.lit("direct").alias("via"),
                      F.lit(None).cast("string").alias("procedure_name"), "extracted", "db")
    b = via_procedures.select("path", "package_id", F.lit("procedure").alias("via"),
                              "procedure_name", "extracted", "db")
    return a.unionByName(b).distinct()


def statement_fingerprints(corpus: DataFrame) -> DataFrame:
    """SQL statements grouped after normalising case, spacing and literals."""
    fp = corpus.filter(F.col("sql_text").isNotNull()).select(
        "path", tx.statement_fingerprint("sql_text").alias("fingerprint")).filter(F.col("fingerprint") != "")
    return fp.groupBy("fingerprint").agg(
        F.count_distinct("path").alias("n_packages"), F.count("*").alias("n_rows"))


def procedure_call_graph(bodies: DataFrame) -> DataFrame:
    """Direct (caller, callee) edges from EXEC statements inside procedure bodies."""
    b = bodies.filter(F.col("procedure_name").isNotNull())
    return b.select(
        F.col("procedure_name").alias("caller"),
        F.explode(F.regexp_extract_all("sql_text", F.lit(tx.RE_BODY_EXEC), 3)).alias("callee"),
    ).distinct()


def tables_per_project(lineage: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct referenced values per project, approximate by default.

    ``approx_count_distinct`` keeps one HyperLogLog sketch per project and
    merges partial sketches, so a large project costs no shuffle of its values.
    """
    p = lineage.withColumn("project", tx.project_of("path"))
    agg = F.count_distinct("extracted") if exact else F.approx_count_distinct("extracted", 0.01)
    return p.groupBy("project").agg(agg.cast("long").alias("approx_tables"))
