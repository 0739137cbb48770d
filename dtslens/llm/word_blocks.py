"""Texts as numbers into the word list of their block, so that only distinct words are joined.

Documents are cut into blocks of bounded size, one row each.  A block keeps its
documents as numbers into its word list.  Each distinct word (or other key) of
a block goes once to the shard that its hash names, where the same keys of all
blocks meet; the answers go back to the blocks.  So the shuffles carry packed
distinct keys, and a frequent word counts once for each block.

Keys stand in the order of their hashes and a shard is a range of hashes:
a block's answers, put together in the order of shards, fit its list of keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text in a block.
BLOCK_CHARACTERS = 16_000_000


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array of whole numbers; ``unpack`` needs the same type.

    First come all lowest bytes, then the next ones: high bytes are mostly 0.
    """
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Block:
    """Documents that share one word list."""

    def __init__(self, number: int):
        self.number = number
        self.numbers: dict = defaultdict(count().__next__)
        self.rows: list[tuple] = []
        self.documents: list[np.ndarray] = []
        self.characters = 0

    @property
    def name(self) -> str:
        """The same whenever a task reads the same rows again."""
        return f"{TaskContext.get().partitionId()}-{self.number}"

    def add(self, row: tuple, words: list, characters: int) -> None:
        self.rows.append(row)
        self.documents.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.characters += characters

    def all_numbers(self) -> np.ndarray:
        """The words of all documents; frequent words come up early and have small numbers."""
        return np.concatenate([np.empty(0, np.uint32), *self.documents])


def places(order: np.ndarray) -> np.ndarray:
    """Where each number stands in an order."""
    out = np.empty(len(order), np.int64)
    out[order] = np.arange(len(order))
    return out


def blocks_of(batches: Iterator[pa.RecordBatch], split: Callable[[str | None], list]) -> Iterator[Block]:
    """Blocks of a task's rows, in order; the text is the last column and isn't kept."""
    block = Block(0)
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns[:-1]]
        for *row, text in zip(*columns, batch.columns[-1]):
            text = text.as_py()
            block.add(tuple(row), split(text), len(text or ""))
            if block.characters >= BLOCK_CHARACTERS:
                yield block
                block = Block(block.number + 1)
    if block.rows:
        yield block


def shard_ranges(hashes: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Shards of sorted 64-bit hashes that have keys, with the places of these."""
    shards = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shards, prepend=np.uint64(n_shards)))
    for start, end in zip(starts, [*starts[1:], len(shards)]):
        yield int(shards[start]), slice(start, end)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the rows of ``answers`` (block, shard, ...) that belong to it, in the order of shards."""
    columns = [c for c in answers.columns if c != "block"]
    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("answers"))
    return blocks.join(gathered, "block", "left")
