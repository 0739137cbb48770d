"""Scores texts with a word-pair model smoothed by deleted interpolation.

The probability of a word after another is a mix of three estimates: how often
it followed that word, how often it occurs at all, and an equal share for every
known word and one unknown.  How far each is trusted depends on how often the
context was seen: contexts fall into buckets by the binary logarithm of their
count, and each bucket has its own weights.  The weights are learned by
expectation-maximisation on held-out documents: an eighth of the blocks, with
each document's own counts taken away before it is looked at.

Words and word pairs are counted over all training documents.  They meet as
packed 64-bit hashes (see ``word_blocks``), so memory and traffic are shared
evenly whatever the most frequent word is.

Each text ends with an end token, which is also the context of its first word.
A NULL text counts as empty and has the end token only.  Without training
documents every word is the unknown one and all scores are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dtslens.llm.arrow import words_of
from dtslens.llm.word_blocks import blocks_of, pack, places, shard_ranges, unpack, with_answers
from dtslens.session import cut_lineage

END = b""
#: One block in so many teaches the weights.
HELD_OUT_BLOCKS = 8
CONTEXT_BUCKETS = 24
#: Estimates are told apart by so many steps for each power of two while learning the weights.
STEPS = 4
ITERATIONS = 30
#: Tokens or pairs that are worked on at once, so that intermediate results stay small.
PIECE = 1 << 18


def pairs_of(hashes: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a block's distinct word pairs, and for each token the place of its pair."""
    codes = before.astype(np.int64) * len(hashes) + tokens
    by_code = np.argsort(codes)
    codes = codes[by_code]
    new = np.diff(codes, prepend=-1) != 0
    inverse = np.empty(len(codes), np.int32)
    inverse[by_code] = np.cumsum(new, dtype=np.int32) - 1
    del by_code
    codes = codes[new]
    first, second = hashes[codes // len(hashes)], hashes[codes % len(hashes)]
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed)
    return mixed[order], places(order).astype(np.int32)[inverse]


class Tokens:
    """The tokens of a block, read back from its row.

    A block has millions of tokens, so what is kept for each of them takes four bytes.
    """

    def __init__(self, row: dict):
        self.hashes = np.cumsum(unpack(row["hashes"], "u8"), dtype=np.uint64)
        self.tokens = places(unpack(row["order"], "u4")).astype(np.int32)[unpack(row["numbers"], "u4")]
        self.sizes = unpack(row["sizes"], "u4").astype(np.int64)
        self.training = np.array(row["training"], bool)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.document = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        end = int(np.searchsorted(self.hashes, np.uint64(xxhash.xxh3_64_intdigest(END))))
        self.before = np.roll(self.tokens, 1)
        self.before[self.starts] = end
        self.pair_hashes, self.pairs = pairs_of(self.hashes, self.before, self.tokens)

    def counts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes and training counts of words, then of pairs."""
        use = self.training[self.document]
        return [(self.hashes, np.bincount(self.tokens[use], minlength=len(self.hashes))),
                (self.pair_hashes, np.bincount(self.pairs[use], minlength=len(self.pair_hashes)))]

    def totals(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words and of pairs over all blocks; words have the lower half of the shards."""
        found = np.concatenate([unpack(a["counts"], "u8") for a in answers]).view(np.int64)
        return found[:len(self.hashes)], found[len(self.hashes):]

    def words_of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """First and second word of each distinct pair."""
        first, second = np.empty((2, len(self.pair_hashes)), np.int32)
        first[self.pairs], second[self.pairs] = self.before, self.tokens
        return first, second

    def pieces(self) -> Iterator[slice]:
        """Places of the tokens of a few documents at a time."""
        edges = self.starts[np.flatnonzero(np.diff(self.starts // PIECE, prepend=-1))]
        for start, end in zip(edges, [*edges[1:], len(self.tokens)]):
            yield slice(start, end)


def own_counts(documents: np.ndarray, keys: np.ndarray, n_keys: int) -> np.ndarray:
    """For each token, how often its key stands in its document."""
    _, inverse, n = np.unique(documents.astype(np.int64) * n_keys + keys, return_inverse=True, return_counts=True)
    return n[inverse]


def buckets_of(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(contexts + 1.0)), CONTEXT_BUCKETS - 1).astype(np.int64)


def learn_weights(cells: dict[tuple[int, int, int], int], uniform: float) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each bucket, from counts of held-out tokens.

    A cell has a context bucket and the steps of the pair and the word estimate; -1 stands for 0.
    """
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if not cells:
        return weights
    keys, n = np.array(list(cells)), np.array(list(cells.values()), float)
    estimates = np.where(keys[:, 1:] < 0, 0, 2.0 ** (-keys[:, 1:] / STEPS))
    estimates = np.column_stack([estimates, np.full(len(n), uniform)])
    for _ in range(ITERATIONS):
        parts = weights[keys[:, 0]] * estimates
        parts *= (n / parts.sum(1))[:, None]
        # A tenth of a token for each estimate keeps unseen buckets defined and all weights above 0.
        sums = np.column_stack([np.bincount(keys[:, 0], parts[:, k], CONTEXT_BUCKETS) for k in range(3)]) + 0.1
        sums[0, 0] = 0  # a context that was never seen has no pairs
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the log10 probability of its text, and that of single words with one added to each count.

    ``training`` names a boolean column: the documents to learn from; NULL is no.
    """
    id_type = docs.schema[id_column].dataType
    id_arrow = to_arrow_type(id_type)
    packed = ["hashes", "order", "numbers", "sizes"]
    block_schema = pa.schema([("block", pa.string()), ("ids", pa.list_(id_arrow)), ("training", pa.list_(pa.bool_())),
                              *[(c, pa.binary()) for c in packed], ("n_training", pa.int64())])

    def number(batches):
        for block in blocks_of(batches, lambda text: [*words_of(text), END]):
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, block.numbers), np.uint64, len(block.numbers))
            order = np.argsort(hashes)
            sizes = np.fromiter(map(len, block.documents), np.uint32, len(block.documents))
            use = np.array([bool(r[1]) for r in block.rows])
            yield pa.RecordBatch.from_pylist([{
                "block": block.name, "ids": [r[0] for r in block.rows], "training": use.tolist(),
                "hashes": pack(np.diff(hashes[order], prepend=np.uint64(0))),
                "order": pack(order.astype(np.uint32)), "numbers": pack(block.all_numbers()), "sizes": pack(sizes),
                "n_training": int(sizes[use].sum())}], block_schema)

    def rows(batches) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield batch.slice(k, 1).to_pylist()[0]

    def deal(batches):
        for row in rows(batches):
            for half, (hashes, counts) in enumerate(Tokens(row).counts()):
                parts = [(half * n_shards + s, row["block"], pack(np.diff(hashes[r], prepend=np.uint64(0))),
                          pack(counts[r].astype(np.uint32))) for s, r in shard_ranges(hashes, n_shards)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (
                    pa.int32(), pa.string(), pa.binary(), pa.binary()))], names=["shard", "block", "hashes", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(h, "u8"), dtype=np.uint64) for h in table["hashes"].to_pylist()]
        counts = np.concatenate([unpack(c, "u4") for c in table["counts"].to_pylist()])
        distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(inverse, counts, len(distinct)).astype(np.uint64)
        answers = np.split(totals[inverse], np.cumsum([len(h) for h in hashes])[:-1])
        n_known = int((totals > 0).sum())  # given once for each shard
        return pa.table({"block": table["block"], "shard": table["shard"], "counts": pa.array(map(pack, answers), pa.binary()),
                         "n_known": pa.array([n_known, *[0] * (len(hashes) - 1)], pa.int64())})

    def hold_out(batches):
        for row in rows(batches):
            block = Tokens(row)
            (words, pairs), cells = block.totals(row["answers"]), Counter()
            for piece in block.pieces():
                use = block.training[block.document[piece]]
                documents, tokens, before, pair = (x[piece][use] for x in (block.document, block.tokens, block.before, block.pairs))
                context = words[before] - own_counts(documents, before, len(words))
                followed = pairs[pair] - own_counts(documents, pair, len(pairs))
                word = words[tokens] - own_counts(documents, tokens, len(words))
                with np.errstate(divide="ignore", invalid="ignore"):
                    steps = [np.where(a > 0, np.round(-STEPS * np.log2(a / b)), -1).astype(np.int64)
                             for a, b in ((followed, np.maximum(context, followed)), (word, n_training))]
                cells.update(dict(zip(*[x.tolist() for x in np.unique(
                    (buckets_of(context) << 40) + (steps[0] + 1 << 20) + steps[1] + 1, return_counts=True)])))
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cells.keys(), pa.int64()), "n": pa.array(cells.values(), pa.int64())})

    def judge(batches):
        for row in rows(batches):
            block = Tokens(row)
            words, pairs = block.totals(row["answers"])
            # Worked out once for each distinct word and pair; only the results are spread over the tokens.
            first, second = block.words_of_pairs()
            chance = np.zeros(len(pairs))
            for start in range(0, len(pairs) if n_training else 0, PIECE):
                piece = slice(start, start + PIECE)
                context, word = words[first[piece]], words[second[piece]]
                mix = weights[buckets_of(context)]
                chance[piece] = np.log10(mix[:, 0] * pairs[piece] / np.maximum(context, 1) + mix[:, 1] * word / n_training
                                         + mix[:, 2] * uniform)
            base = np.log10((words + 1) / (n_training + n_known + 1))
            add = lambda values, keys: np.bincount(block.document, values[keys], len(block.sizes))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids"], id_arrow), pa.array(block.sizes), pa.array(add(words > 0, block.tokens).astype(np.int64)),
                pa.array(add(base, block.tokens)), pa.array(add(chance, block.pairs))],
                names=["id", "n_tokens", "n_known", "base_score", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(training).alias("training"), F.col(text_column).alias("text"))
    blocks = cut_lineage(texts.mapInArrow(number, T.StructType([
        T.StructField("block", T.StringType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("training", T.ArrayType(T.BooleanType())), *[T.StructField(c, T.BinaryType()) for c in packed],
        T.StructField("n_training", T.LongType())])))
    totals = blocks.agg(F.count("*"), F.sum("n_training"), F.min("block")).first()
    n_shards, n_training, first_block = max(1, 2 * totals[0]), totals[1] or 0, totals[2]
    dealt = blocks.mapInArrow(deal, "shard int, block string, hashes binary, counts binary")
    answers = cut_lineage(dealt.groupBy("shard").applyInArrow(add_up, "block string, shard int, counts binary, n_known long"))
    n_known = answers.filter(F.col("shard") < n_shards).agg(F.sum("n_known")).first()[0] or 0
    uniform = 1 / (n_known + 1)

    answers = answers.select("block", "shard", "counts")
    held_out = (F.pmod(F.xxhash64("block"), F.lit(HELD_OUT_BLOCKS)) == 0) | (F.col("block") == F.lit(first_block))
    cells = with_answers(blocks.filter(held_out), answers.filter(held_out)).mapInArrow(hold_out, "cell long, n long")
    seen = cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()  # at most buckets times steps squared
    weights = learn_weights({(c >> 40, (c >> 20 & 0xFFFFF) - 1, (c & 0xFFFFF) - 1): n for c, n in seen}, uniform)

    out = T.StructType([T.StructField("id", id_type), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return with_answers(blocks, answers).mapInArrow(judge, out).withColumnRenamed("id", id_column) \
        .withColumn("train_tokens", F.lit(n_training).cast("long"))
