"""Project parameters: values by property name, tokens, connections and secrets.

Parameter files are shredded like packages; a Parameter's properties are the
Property elements under its Properties child, found two levels up through
``ancestor_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dtslens.functions import text as tx
from dtslens.operators.documents import xml_problem_udf
from dtslens.session import cut_lineage

PARAMETER_TAGS = frozenset({"Parameter", "Property"})
MASK = "***"

SERVER_KEYS = ("data source", "server")
CATALOG_KEYS = ("initial catalog", "database")
PROVIDER_KEYS = ("provider",)
SECRET_KEYS = ("pwd", "password")


def _parameters(nodes: DataFrame) -> DataFrame:
    return nodes.filter((F.col("tag") == "Parameter") & (F.col("ns") == tx.SSIS_NS)).select(
        "path", F.col("node_id").alias("param_id"),
        F.col("attrs").getItem("Name").alias("parameter_name"))


def _properties(nodes: DataFrame) -> DataFrame:
    return nodes.filter(
        (F.col("tag") == "Property") & F.col("tag_path").endswith("/Parameter/Properties/Property")
    ).select(
        "path", F.try_element_at("ancestor_ids", F.lit(-2)).alias("param_id"), "node_id",
        F.col("attrs").getItem("Name").alias("prop_name"), "text")


def project_parameters(nodes: DataFrame) -> DataFrame:
    """Every parameter with its 'Value' property (masked when 'Sensitive' is '1') and data type."""
    params = _parameters(nodes)
    props = _properties(nodes).groupBy("path", "param_id").agg(
        F.min_by("text", F.when(F.col("prop_name") == "Value", F.col("node_id"))).alias("_value"),
        F.min_by("text", F.when(F.col("prop_name") == "Sensitive", F.col("node_id"))).alias("_sensitive"),
        F.min_by("text", F.when(F.col("prop_name") == "DataType", F.col("node_id"))).alias("data_type"),
    )
    j = params.join(props, ["path", "param_id"], "left")
    sensitive = F.coalesce(F.col("_sensitive") == "1", F.lit(False))
    return j.select(
        "path", "param_id", tx.project_of("path").alias("project"), "parameter_name",
        F.when(sensitive, F.lit(MASK)).otherwise(tx.empty_to_null("_value")).alias("value"),
        sensitive.alias("sensitive"), "data_type",
    )


def positional_values(nodes: DataFrame, position: int = 7) -> DataFrame:
    """Text of the ``position``-th Property of each parameter, whatever its name."""
    props = _properties(nodes)
    order = Window.partitionBy("path", "param_id").orderBy("node_id")
    nth = props.withColumn("_n", F.row_number().over(order)).filter(
        (F.col("_n") == position) & F.col("text").isNotNull() & (F.col("text") != ""))
    return nth.join(_parameters(nodes).select("path", "param_id"), ["path", "param_id"], "left_semi").select(
        "path", tx.package_key("path", ".params").alias("package_id"), F.col("text").alias("value"))


def parameter_tokens(params: DataFrame) -> DataFrame:
    """Values split on ';' without trimming, one row per token, positions from 1."""
    p = params.filter(F.col("value").isNotNull() & ~F.col("sensitive"))
    return p.select(
        "path", "param_id", "project", "parameter_name",
        F.posexplode(F.split("value", ";", -1)).alias("_i", "token"),
    ).select("path", "param_id", "project", "parameter_name",
             (F.col("_i") + 1).cast("int").alias("pos"), "token")


def _key_values(tokens: DataFrame) -> DataFrame:
    t = F.col("token")
    has_eq = t.contains("=")
    return tokens.withColumns({
        "key": F.when(has_eq, F.lower(F.trim(F.substring_index(t, "=", 1)))),
        "val": F.when(has_eq, F.trim(F.expr("substr(token, instr(token, '=') + 1)"))),
    })


def connection_catalog(tokens: DataFrame) -> DataFrame:
    """Distinct (project, server, catalog, provider) of connection-string parameters."""
    kv = _key_values(tokens)

    def first(keys):
        return F.min_by("val", F.when(F.col("key").isin(*keys), F.col("pos")))

    per_param = kv.groupBy("path", "param_id", "project").agg(
        first(SERVER_KEYS).alias("server"),
        first(CATALOG_KEYS).alias("catalog"),
        first(PROVIDER_KEYS).alias("provider"),
        F.coalesce(F.max(F.col("key").isin(*SERVER_KEYS)), F.lit(False)).alias("_conn"),
    )
    return per_param.filter(F.col("_conn")).groupBy("project", "server", "catalog", "provider").agg(
        F.count("*").alias("n_parameters"))


# The text of each parameter's seventh property.
SEVENTH_PROPERTY_XPATH = "//*[local-name()='Parameter']/*[local-name()='Properties']/*[local-name()='Property'][position()=7]/text()"


def sources_and_catalogs(files: DataFrame, xpath: str = SEVENTH_PROPERTY_XPATH, split: bool = True) -> DataFrame:
    """Every text node that ``xpath`` selects in parameter files, split on ';' into ``values``.

    ``files`` has ``path`` and decoded ``text``; files that aren't well-formed are
    left out.  All rows get the length of the longest, with NULLs at the end.  Nothing is trimmed or masked.
    """
    parsed = files.filter(xml_problem_udf("text").isNull())
    hits = parsed.select("path", F.posexplode(F.xpath("text", F.lit(xpath))).alias("pos", "text"))
    values = F.split("text", ";", -1) if split else F.array("text")
    rows = cut_lineage(hits.select("path", F.col("pos").cast("long").alias("pos"), tx.file_name_of("path").alias("file_name"),
                                   values.alias("values")))
    longest = rows.agg(F.max(F.size("values"))).scalar()
    padding = F.array_repeat(F.lit(None).cast("string"), longest - F.size("values"))
    return rows.withColumn("values", F.concat("values", padding))


def sensitive_value_audit(tokens: DataFrame) -> DataFrame:
    """Parameters not flagged sensitive whose value holds a password key."""
    kv = _key_values(tokens)
    return kv.filter(F.col("key").isin(*SECRET_KEYS)).select(
        "path", "param_id", "parameter_name").distinct().select("path", "parameter_name")


def wide_values(params: DataFrame, prefix: str = "value_") -> DataFrame:
    """Parameter values split on ';' into columns ``value_1 .. value_N`` for export.

    N is the largest number of tokens of any value, found by one aggregate;
    shorter rows are padded with NULL.  Tokens are not trimmed, and a trailing
    ';' gives an empty last token.  Values that are NULL or sensitive give no tokens.
    """
    p = params.filter(F.col("value").isNotNull() & ~F.col("sensitive")).withColumn(
        "_tokens", F.split("value", ";", -1))
    widest = p.agg(F.max(F.size("_tokens"))).first()[0] or 0
    cols = [F.get("_tokens", i).alias(f"{prefix}{i + 1}") for i in range(widest)]
    return p.select("path", "project", "parameter_name", *cols)
