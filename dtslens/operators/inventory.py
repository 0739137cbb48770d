"""Task inventory: executables, data-flow components and task SQL.

All operators take the node table of ``documents.xml_nodes``.  Owners are
found through ``ancestor_ids`` (the SQL statement's executable is two levels
up, a component's four), so each lookup is one equi-join on (path, node id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dtslens.functions import text as tx

# Elements the inventory reads; pass to xml_nodes(tags=...) to keep the node table small.
INVENTORY_TAGS = frozenset({"Executable", "ObjectData", "SqlTaskData", "component"})

PIPELINE_TYPE = "microsoft.pipeline"
EVENT_HANDLER_MARK = ".EventHandlers"

INVENTORY_COLUMNS = [
    "path", "package_id", "ref_id", "executable_type", "object_name",
    "component_class_id", "contact_info", "description", "component_name", "sql_text",
]


def _attr(name: str) -> F.Column:
    return tx.empty_to_null(F.col("attrs").getItem(name))


def executable_nodes(nodes: DataFrame, include_event_handlers: bool = False) -> DataFrame:
    """Elements named Executable in the package namespace that carry an ExecutableType.

    Tasks whose refId contains '.EventHandlers' are left out unless asked for.
    """
    ex = nodes.filter(
        (F.col("tag") == "Executable") & (F.col("ns") == tx.DTS_NS)
        & F.map_contains_key("attrs", "ExecutableType")
    ).select(
        "path", "node_id", "ancestor_ids", "tag_path",
        _attr("refId").alias("ref_id"),
        _attr("ExecutableType").alias("executable_type"),
        _attr("ObjectName").alias("object_name"),
    )
    handler = F.coalesce(F.col("ref_id").contains(EVENT_HANDLER_MARK), F.lit(False))
    return ex if include_event_handlers else ex.filter(~handler)


def event_handler_executables(nodes: DataFrame) -> DataFrame:
    """Executables whose refId marks them as event-handler tasks."""
    return executable_nodes(nodes, include_event_handlers=True).filter(
        F.col("ref_id").contains(EVENT_HANDLER_MARK))


def _owner_at(level: int) -> F.Column:
    return F.try_element_at("ancestor_ids", F.lit(-level))


def task_statements(nodes: DataFrame) -> DataFrame:
    """``(path, node_id, sql_text)``: the first ObjectData/SqlTaskData statement of each
    executable, keyed by the executable's node id."""
    sql = nodes.filter(
        (F.col("tag") == "SqlTaskData") & F.col("tag_path").endswith("/ObjectData/SqlTaskData")
    ).select("path", _owner_at(2).alias("node_id"), F.col("node_id").alias("_sid"),
             _attr("SqlStatementSource").alias("sql_text"))
    return sql.groupBy("path", "node_id").agg(F.min_by("sql_text", "_sid").alias("sql_text"))


def component_nodes(nodes: DataFrame) -> DataFrame:
    """Components under ObjectData/pipeline/components, keyed by their owner's node id."""
    return nodes.filter(
        (F.col("tag") == "component")
        & F.col("tag_path").endswith("/ObjectData/pipeline/components/component")
    ).select(
        "path", _owner_at(4).alias("node_id"), F.col("node_id").alias("component_id"),
        _attr("componentClassID").alias("component_class_id"),
        _attr("contactInfo").alias("contact_info"),
        _attr("description").alias("description"),
        _attr("name").alias("component_name"),
    )


def _pipelines_with_data(nodes: DataFrame, ex: DataFrame) -> DataFrame:
    owners = nodes.filter((F.col("tag") == "ObjectData") & (F.col("ns") == tx.DTS_NS)).select(
        "path", F.col("parent_id").alias("node_id"))
    return ex.filter(F.lower("executable_type") == PIPELINE_TYPE).join(
        owners, ["path", "node_id"], "left_semi")


def executables(nodes: DataFrame) -> DataFrame:
    """Every executable with document-order rank, enclosing executable and nesting depth."""
    ex = executable_nodes(nodes)
    anc = ex.select("path", F.col("node_id").alias("child_id"),
                    F.explode("ancestor_ids").alias("anc_id"))
    enclosing = anc.join(
        ex.select("path", F.col("node_id").alias("anc_id"), F.col("ref_id").alias("anc_ref")),
        ["path", "anc_id"],
    ).groupBy("path", F.col("child_id").alias("node_id")).agg(
        F.count("*").cast("int").alias("depth"),
        F.max_by("anc_ref", "anc_id").alias("parent_ref_id"),
    )
    order = Window.partitionBy("path").orderBy("node_id")
    return ex.join(enclosing, ["path", "node_id"], "left").select(
        "path", "node_id",
        (F.row_number().over(order) - 1).cast("long").alias("pos"),
        "ref_id", "executable_type", "object_name", "parent_ref_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def dataflow_components(nodes: DataFrame) -> DataFrame:
    """Components of every pipeline task, numbered within their pipeline."""
    ex = executable_nodes(nodes)
    pipes = ex.filter(F.lower("executable_type") == PIPELINE_TYPE)
    comps = component_nodes(nodes)
    joined = pipes.join(comps, ["path", "node_id"])
    order = Window.partitionBy("path", "node_id").orderBy("component_id")
    return joined.select(
        "path", "ref_id",
        (F.row_number().over(order) - 1).cast("long").alias("pos"),
        "component_class_id", "contact_info", "description", "component_name",
    )


def inventory(nodes: DataFrame) -> DataFrame:
    """The task inventory: one row per pipeline component and per other executable.

    A pipeline with ObjectData yields a row per component (none when it has no
    component); every other executable yields one row with its SQL statement.
    """
    ex = executable_nodes(nodes)
    pipes = _pipelines_with_data(nodes, ex)
    comps = component_nodes(nodes)
    comp_rows = pipes.join(comps, ["path", "node_id"]).select(
        "path", "ref_id", "executable_type", "object_name", "component_class_id",
        "contact_info", "description", "component_name", F.lit(None).cast("string").alias("sql_text"),
    )
    plain = ex.join(pipes.select("path", "node_id"), ["path", "node_id"], "left_anti")
    sql = task_statements(nodes)
    plain_rows = plain.join(sql, ["path", "node_id"], "left").select(
        "path", "ref_id", "executable_type", "object_name", "sql_text")
    rows = comp_rows.unionByName(plain_rows, allowMissingColumns=True)
    return rows.withColumn("package_id", tx.package_key("path")).select(*INVENTORY_COLUMNS)


def task_sql(nodes: DataFrame) -> DataFrame:
    """Every executable that is not a pipeline with ObjectData, with its statement."""
    ex = executables(nodes)
    pipes = _pipelines_with_data(nodes, executable_nodes(nodes))
    plain = ex.join(pipes.select("path", "node_id"), ["path", "node_id"], "left_anti")
    sql = task_statements(nodes)
    return plain.join(sql, ["path", "node_id"], "left").select(
        "path", "pos", "ref_id", "executable_type", "sql_text")


def event_handler_tasks(nodes: DataFrame) -> DataFrame:
    """Tasks inside event handlers, which the inventory leaves out, with their SQL."""
    eh = event_handler_executables(nodes)
    sql = task_statements(nodes)
    return eh.join(sql, ["path", "node_id"], "left").select(
        "path", "ref_id", "executable_type", "sql_text")
