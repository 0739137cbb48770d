"""Benchmark decontamination by a Wu-Manber search over words.

Texts and test items are compared as words: A-Z in lower case, digits and all
characters beyond ASCII; everything else separates words.  Each run of 13 words
of an item is a phrase to look for; an item with fewer words is one phrase.

The search looks at two words at a time.  A shift table tells how far these two
may stand from the end of any phrase, so most positions are never looked at.
Where the shift is 0, the two words pick the few phrases that end in them, and
a direct comparison decides.

Test items travel to the tasks in parts of bounded size.  Items with a NULL
text or id are left out; repeated items count once.  A NULL or wordless text has
no words and no hits.  An empty suite hits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.llm.arrow import map_texts

WINDOW = 13
#: Bytes of test items that are held in memory at once.
PART_BYTES = 16_000_000
WORD_BYTES = bytes(b if 48 <= b < 58 or b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PhraseTable:
    """Shift and bucket tables for phrases of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.ends: dict[tuple, dict[tuple, set]] = {}

    def add(self, phrase: tuple[bytes, ...], item: object) -> None:
        for end in range(self.block, self.length + 1):
            block = phrase[end - self.block:end]
            self.shift[block] = min(self.length - end, self.shift.get(block, self.length))
        self.ends.setdefault(phrase[-self.block:], {}).setdefault(phrase, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence, from left to right."""
        shift, block, far, at = self.shift, self.block, self.length - self.block + 1, self.length
        while at <= len(words):
            key = tuple(words[at - block:at])
            step = shift.get(key, far)
            if step:
                at += step
                continue
            if items := self.ends[key].get(tuple(words[at - self.length:at])):
                yield at - self.length, items
            at += 1


def phrase_tables(items: list[tuple[object, str]], window: int) -> list[PhraseTable]:
    tables: dict[int, PhraseTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, PhraseTable(length)).add(tuple(words[start:start + length]), item)
    return list(tables.values())


def find_items(benchmark: DataFrame, item_column: str, text_column: str, window: int):
    """A function from texts to (words, words hit, hit spans, item ids) of each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // PART_BYTES + 1
    parts = [spark.sparkContext.broadcast([tuple(r) for r in items.filter(
        F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == k).collect()]) for k in range(n_parts)]
    kept: list[list[PhraseTable]] = []

    def search(texts: list[str | None]) -> Iterator[tuple[int, int, list[tuple[int, int]], list]]:
        found = [([], set()) for _ in texts]
        for part in parts:
            tables = kept[0] if kept else phrase_tables(part.value, window)
            if n_parts == 1:
                kept[:] = [tables]
            for text, (starts, ids) in zip(texts, found):
                words = words_of(text)
                for table in tables:
                    for start, hit in table.search(words):
                        starts.append((start, start + table.length))
                        ids |= hit
        for text, (starts, ids) in zip(texts, found):
            spans: list[tuple[int, int]] = []
            for start, end in sorted(starts):
                if spans and start <= spans[-1][1]:
                    spans[-1] = spans[-1][0], max(end, spans[-1][1])
                else:
                    spans.append((start, end))
            yield len(words_of(text)), sum(b - a for a, b in spans), spans, sorted(ids)

    return search


def contaminated(n_hit: Column | int, n_words: Column | int, share: int = 20) -> Column | bool:
    """True if at least one word in ``share`` was hit."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside an occurrence of a phrase, their spans (first word, end) and the items."""
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    columns = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
               T.StructField("spans", T.ArrayType(span)),
               T.StructField("items", T.ArrayType(benchmark.schema[item_column].dataType))]
    search = find_items(benchmark, item_column, item_text_column, window)

    def rows(texts):
        for n_words, n_hit, spans, ids in search(texts):
            yield n_words, n_hit, [{"first": a, "end": b} for a, b in spans], ids

    return map_texts(docs, id_column, text_column, columns, rows)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold too little benchmark text to count as contaminated."""
    search, place = find_items(benchmark, item_column, item_text_column, window), docs.columns.index(text_column)

    def keep(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            yield batch.filter(pa.array([not contaminated(hit, n) for n, hit, _, _ in search(texts)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
