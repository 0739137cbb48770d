"""Exact similarity join of documents by the Jaccard index of their word shingles.

1. Documents with equal shingle sets are one class, named by its smallest id.
2. Shingles are ordered from rare to frequent.  Two sets that are similar enough
   share one of the first few, so each class goes by its first shingles only.
   Any one order gives right results; counts in hash buckets make it a good one.
3. Classes that share such a shingle are put into blocks of bounded size around
   the smallest of them.  Two blocks that share one meet in a cell, and so does
   each block with itself, unless lengths or places rule out any link.  A large group of near copies becomes many cells, not
   one task, and no pair is ever written out as a row.
4. In a cell, pairs are dropped by length, by the places of their common first
   shingles and by how the rest is spread over hash ranges.  What is left is
   verified once, unless both are already known to be connected.
5. The links found join the classes to components.

A NULL, empty or wordless text has no shingles and is linked with nothing.  A
row with a NULL id takes part in nothing and has no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dtslens.llm.arrow import TO_LOWER, map_texts
from dtslens.llm.components import connected_components
from dtslens.llm.url_filter import among
from dtslens.llm.word_blocks import pack, unpack
from dtslens.session import cut_lineage, final_stage

#: Hash buckets that shingles are counted in, and the parts their sums are dealt out in.
COUNT_BITS, PARTS = 23, 64
#: Classes in a block.
BLOCK = 1000
#: Hash ranges in which the suffix filter compares how many shingles two sets have.
RANGES = 32
FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingles:
    """Hashes all words of a text at once: sums of its bytes times powers of an odd number, cut at the words."""

    def __init__(self, width: int):
        self.width = width
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct shingles; fewer words than a shingle's make one."""
        data = np.frombuffer(b" " + (text or "").encode().translate(TO_LOWER) + b" ", np.uint8)
        if len(data) > len(self.powers):
            n = 2 * len(data)
            self.powers = np.cumprod(np.r_[1, np.full(n, FACTOR, np.uint64)].astype(np.uint64), dtype=np.uint64)
            self.inverses = np.cumprod(np.r_[1, np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)].astype(np.uint64), dtype=np.uint64)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
        sums = np.cumsum(data * self.powers[:len(data)], dtype=np.uint64)
        words = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        n = min(self.width, len(words))
        if not n:
            return words
        hashes = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            hashes = mixed(hashes * np.uint64(FACTOR) + words[k:len(words) - n + 1 + k])
        return np.unique(hashes)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - COUNT_BITS)


def least_overlap(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any set that is similar enough."""
    return -(-sizes * percent // 100)


def bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents' shingles fall into each hash bucket, over all documents."""
    def count(batches):
        shingles, counts = Shingles(width), np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, bucket(shingles.of(text.as_py())), np.uint32(1))
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": [pack(c) for c in np.split(counts, PARTS)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(c, "u4") for c in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": [pack(total)]})

    parts = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([unpack(c, "u4") for _, c in sorted(parts)] or [np.zeros(1 << COUNT_BITS, np.uint32)])


def find_links(sets: list[np.ndarray], sides: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a cell; sets of one side meet only if there is no other side."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    both = len(set(sides.tolist())) == 2
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(n), sizes)
    place = np.argsort(codes, kind="stable")
    holders, first = owners[place], np.searchsorted(codes[place], np.arange(codes.max() + 2))
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    spread = np.zeros((n, RANGES), np.int64)
    np.add.at(spread, (owners, (np.concatenate(sets) >> np.uint64(59)).astype(np.int64)), 1)

    prefixes: dict[int, list[tuple[int, int]]] = {}
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for x in np.argsort(sizes, kind="stable").tolist():
        rare_first = np.argsort(counts[bucket(sets[x])], kind="stable")[:sizes[x] - least_overlap(sizes[x], percent) + 1]
        common, last = np.zeros(n, np.int64), np.zeros((2, n), np.int64)
        for at, code in enumerate(codes[x][rare_first].tolist()):
            mine = prefixes.setdefault(code, [])
            if mine:
                y, places = np.array(mine).T
                common[y] += 1
                last[0, y], last[1, y] = at, places
            mine.append((x, at))
        y = np.flatnonzero(common)
        y = y[sizes[y] * 100 >= percent * sizes[x]]
        if both:
            y = y[sides[y] != sides[x]]
        needed = -(-percent * (sizes[x] + sizes[y]) // (100 + percent))
        ok = common[y] + np.minimum(sizes[x] - last[0, y], sizes[y] - last[1, y]) - 1 >= needed
        ok &= np.abs(spread[y] - spread[x]).sum(1) <= sizes[x] + sizes[y] - 2 * needed
        own = root(x)
        pairs = [(b, k) for b, k in zip(y[ok].tolist(), needed[ok].tolist()) if root(b) != own]
        if not pairs:
            continue
        starts, ends = first[codes[x]], first[codes[x] + 1]
        lengths = ends - starts
        shared = np.bincount(holders[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())], minlength=n)
        for b, k in pairs:
            if shared[b] >= k and root(b) != root(x):
                parent[root(b)] = root(x)
                yield x, b


def similar_documents(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents link if at least ``percent`` of the shingles of both are in both.
    """
    return final_stage(docs.sparkSession, lambda: components_of(docs, width, percent, id_column, text_column))


def components_of(docs: DataFrame, width: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """What ``similar_documents`` returns, on top of its intermediate tables."""
    id_type = docs.schema[id_column].dataType
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(texts.select("text"), width))

    def sign(batch):
        shingles = Shingles(width)
        for text in batch:
            found = shingles.of(text)
            rare_first = np.argsort(counts.value[bucket(found)], kind="stable")
            mixes = mixed(found), mixed(found ^ np.uint64(FACTOR))
            yield (len(found), [int(m.sum(dtype=np.uint64).astype(np.int64)) for m in mixes],
                   found[rare_first[:len(found) - least_overlap(len(found), percent) + 1]].astype(np.int64) if len(found) else [])

    signed = cut_lineage(map_texts(texts, "id", "text", [
        T.StructField("n_shingles", T.LongType()), T.StructField("same", T.ArrayType(T.LongType())),
        T.StructField("prefix", T.ArrayType(T.LongType()))], sign))
    classes = cut_lineage(signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("same", "n_shingles").agg(
        F.min("id").alias("id"), F.any_value("prefix").alias("prefix")))

    def may_link(low: str, high: str, rest: str) -> Column:
        """Length and positional filter for sets of ``low`` to ``high`` shingles, of which ``rest`` follow the common one."""
        least = F.ceil(percent * (F.col(low) + F.col(high)) / (100 + percent))
        return (100 * F.col(low) >= percent * F.col(high)) & (F.col(rest) >= least)

    entries = classes.select("id", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "shingle"))
    entries = entries.select("id", "shingle", "size", (F.col("size") - F.col("place")).alias("rest"))
    shared = entries.groupBy("shingle").agg(F.min("id").alias("leader"), F.count("*").alias("n"), F.min("size").alias("low"),
                                            F.max("size").alias("high"), F.min("rest").alias("least_rest"))
    shared = shared.filter((F.col("n") > 2) | (F.col("n") == 2) & may_link("low", "high", "least_rest")).select("shingle", "leader")
    # Most shingles are in one class only; these are dropped before anything is sent.
    shared = cut_lineage(shared)
    entries = cut_lineage(entries.filter(among(shared.select(F.col("shingle").alias("id")), F.col("shingle"))).join(shared, "shingle"))
    homes = entries.groupBy("id").agg(F.min("leader").alias("home"))
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    blocks = homes.join(sizes, "home").select("id", F.xxhash64("home", F.pmod(F.xxhash64("id"), "n_blocks")).alias("block"))
    entries = cut_lineage(entries.join(blocks, "id"))

    # Blocks meet by a shingle if their most similar sets could link; only documents with that shingle go to the cell.
    sides = entries.groupBy("shingle", "block").agg(F.count("*").alias("n"), F.min("size").alias("low"), F.max("size").alias("high"),
                                                    F.max("rest").alias("rest"))
    meeting = sides.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("block", "n", "low", "high", "rest")]).join(
        sides.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("block", "low", "high", "rest")]), "shingle")
    meeting = meeting.filter("block_a < block_b OR (block_a = block_b AND n_a > 1)").filter(
        (100 * F.col("high_a") >= percent * F.col("low_b")) & (100 * F.col("high_b") >= percent * F.col("low_a"))
        & (F.least("rest_a", "rest_b") >= F.ceil(percent * (F.col("low_a") + F.col("low_b")) / (100 + percent))))
    places = cut_lineage(entries.select("id", "shingle", "block").join(
        meeting.select("shingle", F.col("block_a").alias("a"), F.col("block_b").alias("b")), "shingle")
        .filter("block = a OR block = b").select("id", "block", "a", "b").distinct())

    def link(table: pa.Table) -> pa.Table:
        shingles = Shingles(width)
        sets, ids = [shingles.of(t.as_py()) for t in table["text"]], table["id"].to_pylist()
        _, sides = np.unique(table["block"].to_numpy(), return_inverse=True)
        found = list(find_links(sets, sides, counts.value, percent))
        return pa.table({c: pa.array([ids[link[k]] for link in found], table["id"].type) for k, c in enumerate("ab")})

    wanted = cut_lineage(places.select("id").distinct())
    members = texts.filter(among(wanted, F.col("id"))).dropDuplicates(["id"]).join(places, "id")
    links = members.groupBy("a", "b").applyInArrow(link, T.StructType([T.StructField(c, id_type) for c in "ab"]))
    found = connected_components(links).withColumnRenamed("node", "id")
    components = classes.join(found, "id", "left").select("same", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return signed.select("id", "n_shingles", "same").join(components, ["same", "n_shingles"], "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without those that links connect with a document of a smaller id; rows with a NULL id stay."""
    groups = similar_documents(docs, width, percent, id_column, text_column)
    return docs.join(groups.filter(F.col("component_id") < F.col(id_column)).select(id_column), id_column, "left_anti").select(docs.columns)
