"""Generic lookups over parsed documents: named nodes with ancestors, and XPath."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dtslens.functions import text as tx


def find_nodes(nodes: DataFrame, name: str, levels_up: int = 0) -> DataFrame:
    """Elements named ``name`` or carrying an attribute of that local name, each paired
    with the element ``levels_up`` levels above it (0 is the element itself).

    The value is the attribute value when the element has that attribute, else
    its text.  Attributes are not levels.  The ancestor is NULL when the
    document is not that deep.
    """
    if levels_up < 0:
        raise ValueError("levels_up must be >= 0")
    has_attr = F.map_contains_key("attrs", name)
    hits = nodes.filter((F.col("tag") == name) | has_attr)
    anc = F.col("node_id") if levels_up == 0 else F.try_element_at("ancestor_ids", F.lit(-levels_up))
    hits = hits.select(
        "path", "node_id",
        F.when(has_attr, F.col("attrs").getItem(name)).otherwise(F.col("text")).alias("value"),
        anc.alias("ancestor_node_id"),
    )
    a = nodes.select("path", F.col("node_id").alias("ancestor_node_id"),
                     F.col("tag").alias("ancestor_tag"), F.col("attrs").getItem("refId").alias("ancestor_ref"))
    return hits.join(a, ["path", "ancestor_node_id"], "left").select(
        "path", "node_id", "value", "ancestor_node_id", "ancestor_tag", "ancestor_ref")


def xpath_values(docs: DataFrame, xpath: str, with_folder: bool = True, extension: str = ".dtsx") -> DataFrame:
    """Every hit of ``xpath`` in every document, numbered per file, with the file's label.

    The label is ``<folder>_<file stem>`` or just the stem.  Use local-name()
    steps for prefixed elements; a prefixed step matches nothing.
    """
    stem = tx.strip_suffix(tx.file_name_of("path"), extension)
    label = F.concat(tx.project_of("path"), F.lit("_"), stem) if with_folder else stem
    return docs.select(
        "path", label.alias("label"),
        F.posexplode(F.xpath(F.col("text"), F.lit(xpath))).alias("pos", "value"),
    ).withColumn("pos", F.col("pos").cast("long"))
