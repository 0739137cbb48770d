"""Servers that SQL tasks run against, and what depends on a server.

A task names its connection by a GUID.  The connection managers are delivered in
files of their own, and a manager can be copied into several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators.joins import salted_join
from dtslens.operators.parameters import CATALOG_KEYS, SERVER_KEYS

CONNECTION_TAGS = frozenset({"ConnectionManager"})
CONNECTION_USER_TAGS = frozenset({"Executable", "SqlTaskData"})


def connection_value(text: Column, keys: tuple[str, ...]) -> Column:
    """Value of the first ``key=value`` token with one of the keys; NULL if it is empty or there is none."""
    def key(token: Column) -> Column:
        return F.when(token.contains("="), F.lower(F.trim(F.substring_index(token, "=", 1))))

    token = F.get(F.filter(F.split(text, ";"), lambda t: key(t).isin(*keys)), F.lit(0))
    return tx.empty_to_null(F.trim(F.substring(token, F.instr(token, "=") + 1, F.length(token))))


def connection_managers(nodes: DataFrame) -> DataFrame:
    """Columns id (in lower case), path, position, server and catalog of every connection manager.

    A manager has its GUID on the outer of two elements and the connection string on the inner one.
    """
    guid, text = F.col("attrs").getItem("DTSID"), F.col("attrs").getItem("ConnectionString")
    inner = F.col("tag_path").endswith("/ConnectionManager/ObjectData/ConnectionManager") & guid.isNull()
    manager = nodes.select("path", F.when(inner, F.try_element_at("ancestor_ids", F.lit(-2))).otherwise(F.col("node_id")).alias("position"),
                           F.lower(guid).alias("id"), F.when(inner, F.struct("node_id", text.alias("text"))).alias("inner"))
    both = manager.groupBy("path", "position").agg(F.max("id").alias("id"), F.min("inner")["text"].alias("text")).filter("id IS NOT NULL")
    return both.select("id", "path", "position", connection_value(F.col("text"), SERVER_KEYS).alias("server"),
                       connection_value(F.col("text"), CATALOG_KEYS).alias("catalog"))


def file_key(path: str) -> list[Column]:
    """Last folder and file name without its extension, which a package and its connection file share."""
    return [tx.project_of(path).alias("folder"), F.regexp_replace(tx.file_name_of(path), r"\.[^.]*$", "").alias("stem")]


def task_connections(nodes: DataFrame, managers: DataFrame) -> DataFrame:
    """Every SQL task with the server and catalog of its connection, and whether they are known.

    Of several managers with the task's GUID, one in the package's own file comes
    first, then the one of the greatest path, then the last in its file.  The
    candidates are reduced to one for each file name and one for each GUID before
    tasks are joined with them, so no task is lost or repeated.
    """
    owners = nodes.filter(F.col("tag") == "Executable").select(
        "path", F.col("node_id").alias("owner_id"), F.col("attrs").getItem("refId").alias("ref_id"))
    tasks = nodes.filter(F.col("tag") == "SqlTaskData").select(
        "path", "node_id", "owner_id", tx.empty_to_null(F.col("attrs").getItem("Connection")).alias("connection_id"))
    tasks = tasks.join(owners, ["path", "owner_id"], "left").withColumn("id", F.lower("connection_id"))

    latest = F.max(F.struct("path", "position", "server", "catalog"))
    own = managers.groupBy("id", *file_key("path")).agg(latest.alias("own"))
    any_ = managers.groupBy("id").agg(latest.alias("any"))
    tasks = tasks.select("*", *file_key("path")).join(own, ["id", "folder", "stem"], "left")
    chosen = salted_join(tasks, any_, "id", "left").withColumn("manager", F.coalesce("own", "any"))
    status = F.when(F.col("manager").isNull(), "missing").when(F.col("manager.server").isNull(), "no_server").otherwise("resolved")
    return chosen.select("path", "node_id", "ref_id", "connection_id", "manager.server", "manager.catalog", status.alias("status"))


def server_cutover(connections: DataFrame, job_reach: DataFrame) -> DataFrame:
    """Per server and package: its tasks there, their catalogs, and the jobs that run the package.

    ``job_reach`` has a row for each job name (``label``) and each package (``node``) that it runs, directly or through calls.
    """
    tasks = connections.filter(F.col("server").isNotNull()).groupBy(F.lower("server").alias("server"), "path").agg(
        F.count("*").alias("n_tasks"), F.array_sort(F.collect_set(F.lower("catalog"))).alias("catalogs"))
    paths = tasks.select("path").distinct()
    jobs = job_reach.withColumnRenamed("node", "path").join(paths, "path", "left_semi").groupBy("path").agg(
        F.array_sort(F.collect_set("label")).alias("jobs"))
    return tasks.join(jobs, "path", "left").select(
        "server", "path", "n_tasks", "catalogs", F.coalesce("jobs", F.array().cast("array<string>")).alias("jobs"))
