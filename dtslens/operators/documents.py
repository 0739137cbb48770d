"""Current file versions, decoding, well-formedness and XML shredding.

A landing table holds every delivered version of every file.  ``current_versions``
keeps one row per path; ``package_table`` adds folder keys, decoded text, scope
and parse flags; ``xml_nodes`` turns the corpus into one row per element.
"""

from __future__ import annotations

from collections.abc import Collection
from xml.parsers.expat import ExpatError

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.functions import text as tx
from dtslens.functions.xmlparse import RefusedDocument, shred, xml_problem

NODE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("ns", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("ancestor_ids", T.ArrayType(T.LongType())),
    T.StructField("tag_path", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
])

NODE_COLUMNS = ["path", "node_id", "parent_id", "depth", "ns", "tag", "attrs", "text"]

_ARROW_NODE_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("node_id", pa.int64()),
    ("parent_id", pa.int64()),
    ("depth", pa.int32()),
    ("ns", pa.string()),
    ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
    ("ancestor_ids", pa.list_(pa.int64())),
    ("tag_path", pa.string()),
    ("owner_id", pa.int64()),
    ("last_id", pa.int64()),
])

_BATCH_ROWS = 5_000


def latest_rows(files: DataFrame) -> DataFrame:
    """One row per path: the version with the greatest ``modified_at``.

    Ties go to the greatest ``landed_at``, then the greatest content bytes, so
    the result does not depend on arrival order, and exact repeats collapse.
    The maximum of a struct is a partial aggregate, so repeated versions of a
    hot path are reduced map-side and the content crosses exactly one shuffle.
    The maximum is associative: folding new rows into an earlier winner gives
    the winner of all rows, which is what an upsert needs.
    """
    latest = F.max(F.struct("modified_at", "landed_at", "content", "length")).alias("cur")
    return files.groupBy("path").agg(latest).select(
        "path", "cur.modified_at", "cur.landed_at", "cur.length", "cur.content")


def version_counts(stamps: DataFrame) -> DataFrame:
    """``versions`` per path: distinct ``modified_at`` values, from (path, modified_at) rows."""
    return stamps.select("path", "modified_at").distinct().groupBy("path").agg(F.count("*").alias("versions"))


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path: its latest version (see ``latest_rows``) and ``versions``, the
    number of distinct ``modified_at`` values.

    The version count is a separate aggregate over the narrow keys only (a
    distinct count next to the content would shuffle the content twice); both
    sides come out hash-partitioned by path, so joining them adds no exchange.
    """
    return latest_rows(files).join(version_counts(files), "path")


def with_folder_keys(df: DataFrame, extension: str = ".dtsx") -> DataFrame:
    """Add ``project``, ``file_name`` and ``package_id`` from ``path``."""
    return df.withColumns({
        "project": tx.project_of("path"),
        "file_name": tx.file_name_of("path"),
        "package_id": tx.package_key("path", extension),
    })


def in_scope(path: str = "path", extension: str = ".dtsx") -> F.Column:
    """Path ends with ``extension`` (case-sensitive) and no folder part contains 'Archive'."""
    p = F.col(path)
    return p.endswith(extension) & ~F.coalesce(tx.folder_of(p).contains("Archive"), F.lit(False))


@F.pandas_udf(T.StringType())
def xml_problem_udf(texts: pd.Series) -> pd.Series:
    """Why each text is not well-formed XML, NULL when it is."""
    return texts.map(lambda t: xml_problem(t) if isinstance(t, str) else "undecodable")


def describe_packages(current: DataFrame, extension: str = ".dtsx") -> DataFrame:
    """Folder keys, decoded text and flags for one current row per path.

    ``problem`` says why the current content is unusable (NULL when it parses);
    ``parse_ok`` is true when it decodes and is well-formed XML.
    """
    cur = with_folder_keys(current, extension)
    cur = cur.withColumn("text", tx.decoded_text("content"))
    cur = cur.withColumn("problem", F.when(F.length("content") == 0, F.lit("empty"))
                         .otherwise(xml_problem_udf("text")))
    return cur.withColumns({
        "in_scope": in_scope("path", extension),
        "parse_ok": F.col("problem").isNull(),
    })


def package_table(files: DataFrame, extension: str = ".dtsx") -> DataFrame:
    """Current package versions of a file table with folder keys, decoded text and flags."""
    return describe_packages(current_versions(files), extension)


def current_packages(files: DataFrame) -> DataFrame:
    """Report columns of the package table."""
    return package_table(files).select(
        "path", "project", "file_name", "package_id", "modified_at", "landed_at",
        "length", "versions", "in_scope", "parse_ok",
    )


def _shred_batches(tags, children_of):
    def run(batches):
        cols = {name: [] for name in _ARROW_NODE_SCHEMA.names}

        def flush():
            batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_NODE_SCHEMA)
            for v in cols.values():
                v.clear()
            return batch

        for batch in batches:
            # One text at a time: a second copy of all texts of a batch would double its memory.
            for path, text in zip(batch.column("path"), batch.column("text")):
                path, text = path.as_py(), text.as_py()
                if not text:
                    continue
                try:
                    rows = shred(text, tags, children_of)
                except (ExpatError, RefusedDocument):
                    continue
                cols["path"].extend([path] * len(rows))
                for name, values in zip(_ARROW_NODE_SCHEMA.names[1:], zip(*rows)):
                    cols[name].extend(values)
                if len(cols["path"]) >= _BATCH_ROWS:
                    yield flush()
        if cols["path"]:
            yield flush()

    return run


def xml_nodes(docs: DataFrame, tags: Collection[str] | None = None,
              children_of: Collection[str] | None = None) -> DataFrame:
    """Shred a column of XML documents into one row per element.

    ``docs`` needs ``path`` and ``text``.  ``node_id`` numbers elements in
    document order from 0 (the root); ``ancestor_ids`` lists the ids from the
    root down to the parent and ``tag_path`` the local names from the root to
    the element.  ``owner_id`` is the nearest enclosing Executable, ``last_id`` the
    element's last descendant.  Text of only white space is kept (see ``without_blank_text``).  ``tags`` / ``children_of`` restrict the rows emitted (node ids
    are unaffected), which keeps the table small for reports that need only a
    few element kinds.  Documents that fail to parse give no rows.

    Memory stays bounded per task: Spark hands the documents over in Arrow
    batches capped by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by
    default), and node rows go back in batches of about 5,000 rows.
    """
    fn = _shred_batches(frozenset(tags) if tags else None,
                        frozenset(children_of) if children_of else None)
    return docs.select("path", "text").mapInArrow(fn, NODE_SCHEMA)


def without_blank_text(nodes: DataFrame) -> DataFrame:
    """``nodes`` with NULL for text that is only white space."""
    return nodes.withColumn("text", F.when(~F.col("text").rlike(r"(?U)^\s*$"), F.col("text")))
