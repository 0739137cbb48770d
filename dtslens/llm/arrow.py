"""Helpers shared by the operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t-\r"  # space, tab, line feed, vertical tab, form feed, carriage return
TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, with A-Z in lower case, as UTF-8 bytes."""
    return (text or "").encode().translate(TO_LOWER).split()


def map_texts(docs: DataFrame, id_column: str, text_column: str, columns: list[T.StructField],
              rows: Callable[[list[str | None]], Iterator[tuple] | list[tuple]]) -> DataFrame:
    """One row per document: its id and the ``columns`` that ``rows`` returns for its text.

    ``rows`` gets the texts of one batch and returns a tuple per text.  Only the
    id and the text leave the scan, so other columns of ``docs`` can't clash.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *columns])
    fields = [to_arrow_schema(T.StructType([c])).field(0) for c in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*rows(batch.column(1).to_pylist()), strict=True)) or [[] for _ in columns]
            arrays = [batch.column(0), *(pa.array(v, f.type) for v, f in zip(found, fields[1:], strict=True))]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, fields, strict=True)],
                                             schema=pa.schema(fields))

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return picked.mapInArrow(run, out).withColumnRenamed("id", id_column)
