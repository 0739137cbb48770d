"""Byte-level BPE encoding and decoding with a table of distinct words.

The tokenizer's merges never cross the words that its pattern splits a text
into, so a word always gets the same ids.  Texts are split in Spark tasks, each
distinct word of the corpus is encoded once, and the ids are joined back by
position (see ``word_blocks``).  Decoding joins each id with its piece; the
pieces of a vocabulary are few enough to be at hand in every task.

A NULL text counts as empty: no ids, and an empty text when decoded.  Repeated
rows give repeated results; an empty table gives an empty one.  The documents are
read twice, so they should come from a table, not from a sample or a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dtslens.llm.arrow import tokenizer_file
from dtslens.llm.word_blocks import BLOCK_CHARACTERS, Block, blocks_of, pack, places, shard_ranges, unpack, with_answers

MODEL = "byte_bpe_50k.json"
#: Tokens that a task puts together at a time; a longer document comes alone.
PORTION = 500_000
#: How byte-level tokenizers split texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Other characters may be classed differently by another version of Unicode.
SETTLED = r"\x00-\u024f\u2000-\u206f"


@cache
def load(model: str, folder: str | None):
    """The tokenizer, once for each Python worker; it runs on one thread, as Spark has a task for each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(model, folder))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def word_splitter(tokenizer) -> Callable[[str | None], list[str]]:
    """Cuts a text into the words that the tokenizer encodes one by one; added tokens are words."""
    import regex

    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    words, unsettled = regex.compile(WORD_PATTERN).findall, regex.compile(f"[^{SETTLED}]").search
    parts = regex.compile("(" + "|".join(map(regex.escape, added)) + ")").split

    def split(text: str | None) -> list[str]:
        if not text:
            return []
        if any(t in text for t in added):
            return [w for k, part in enumerate(parts(text)) for w in ([part] if k % 2 else split(part))]
        if unsettled(text):
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return words(text)

    return split


def pack_words(words: list[str]) -> tuple[bytes, bytes]:
    text = np.frombuffer("".join(words).encode(), np.uint8)
    return pack(np.fromiter(map(len, words), np.uint32, len(words))), pack(text)


def unpack_words(lengths: bytes, text: bytes) -> list[str]:
    ends, joined = np.cumsum(unpack(lengths, "u4")).tolist(), unpack(text, "u1").tobytes().decode()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str = MODEL,
           folder: str | None = None) -> DataFrame:
    """Per document its token ids, without added special tokens; those written in a text get their own id."""
    id_type = docs.schema[id_column].dataType
    id_arrow = to_arrow_type(id_type)
    numbered = pa.schema([("block", pa.string()), ("ids", pa.list_(id_arrow)), *[(c, pa.binary()) for c in ("sizes", "order", "numbers")]])

    def in_order(block: Block) -> tuple[list[str], np.ndarray, np.ndarray]:
        words = list(block.numbers)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        return words, hashes, np.argsort(hashes, kind="stable")

    def number(batches):
        """Documents of each block as numbers."""
        for block in blocks_of(batches, word_splitter(load(model, folder))):
            order = in_order(block)[2]
            yield pa.RecordBatch.from_pylist([{
                "block": block.name, "ids": [r[0] for r in block.rows], "order": pack(order.astype(np.uint32)),
                "sizes": pack(np.fromiter(map(len, block.documents), np.uint32, len(block.documents))),
                "numbers": pack(block.all_numbers())}], numbered)

    def deal(batches):
        """Words of each block, for each shard."""
        for block in blocks_of(batches, word_splitter(load(model, folder))):
            words, hashes, order = in_order(block)
            parts = [(s, *pack_words([words[k] for k in order[r]])) for s, r in shard_ranges(hashes[order], n_shards)]
            if parts:
                shards, lengths, texts = zip(*parts)
                yield pa.RecordBatch.from_pydict({"shard": pa.array(shards, pa.int32()), "block": [block.name] * len(parts),
                                                  "lengths": pa.array(lengths), "words": pa.array(texts)})

    def encode_shard(table: pa.Table) -> pa.Table:
        tokenizer = load(model, folder)
        lists = [unpack_words(a, b) for a, b in zip(table["lengths"].to_pylist(), table["words"].to_pylist())]
        distinct = list(set().union(*lists))
        ids = {w: np.array(e.ids, np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32).astype(np.uint32)
               for k in range(0, len(distinct), 10_000)
               for w, e in zip(distinct[k:k + 10_000], tokenizer.encode_batch(distinct[k:k + 10_000], add_special_tokens=False))}
        found = [[ids[w] for w in words] for words in lists]
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "sizes": pa.array([pack(np.fromiter(map(len, x), np.uint32, len(x))) for x in found], pa.binary()),
                         "ids": pa.array([pack(np.concatenate(x)) for x in found], pa.binary())})

    def place(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                answers = row["answers"] or []
                sizes = np.concatenate([np.empty(0, np.uint32), *(unpack(a["sizes"], "u4") for a in answers)]).astype(np.int64)
                ids = np.concatenate([np.empty(0, np.uint32), *(unpack(a["ids"], "u4") for a in answers)])
                if len(sizes) != len(order := unpack(row["order"], "u4")):
                    raise RuntimeError("the documents changed while they were read; write them to a table first")
                numbers, starts = places(order).astype(np.uint32)[unpack(row["numbers"], "u4")], np.cumsum(sizes) - sizes
                words = np.concatenate([[0], np.cumsum(unpack(row["sizes"], "u4"), dtype=np.int64)])
                tokens = np.cumsum([0, *(sizes[numbers[a:b]].sum() for a, b in zip(words, words[1:]))])
                # A few documents at a time, so that a task never holds the tokens of a whole block.
                first = 0
                while first < len(row["ids"]):
                    last = max(first + 1, int(np.searchsorted(tokens, tokens[first] + PORTION, "right")) - 1)
                    now = numbers[words[first]:words[last]]
                    lengths = sizes[now]
                    places_ = np.repeat(starts[now] - np.cumsum(lengths) + lengths, lengths) + np.arange(tokens[last] - tokens[first])
                    offsets = (tokens[first:last + 1] - tokens[first]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["ids"][first:last], id_arrow), pa.ListArray.from_arrays(offsets, ids[places_].astype(np.int32))],
                        schema=pa.schema([("id", id_arrow), ("ids", pa.list_(pa.int32()))]))
                    first = last

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    n_shards = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    # Texts are split twice: that is cheaper than keeping the numbers in storage between the two passes.
    blocks = texts.mapInArrow(number, T.StructType([
        T.StructField("block", T.StringType()), T.StructField("ids", T.ArrayType(id_type)),
        *[T.StructField(c, T.BinaryType()) for c in ("sizes", "order", "numbers")]]))
    shards = texts.mapInArrow(deal, "shard int, block string, lengths binary, words binary")
    answers = shards.groupBy("shard").applyInArrow(encode_shard, "block string, shard int, sizes binary, ids binary")
    out = T.StructType([T.StructField("id", id_type), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return with_answers(blocks, answers).mapInArrow(place, out) \
        .withColumnRenamed("id", id_column)


def piece_bytes(tokenizer) -> list[bytes]:
    """The bytes of every id.  Vocabularies write bytes that don't print as characters from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, id_ in vocabulary.items():
        known = all(c in byte_of for c in piece)
        pieces[id_] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return pieces


def decode(encoded: DataFrame, ids_column: str = "ids", to: str = "text", model: str = MODEL,
           folder: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ids in one more column.

    Bytes that are no UTF-8 become replacement characters, ids outside the
    vocabulary give nothing, and NULL ids an empty text.
    """
    out, place = T.StructType([*encoded.schema.fields, T.StructField(to, T.StringType())]), encoded.columns.index(ids_column)

    def join_pieces(batches):
        pieces = pa.array([*piece_bytes(load(model, folder)), b""], pa.binary())
        for batch in batches:
            ids = batch.column(place).fill_null([])
            offsets, flat = ids.offsets.to_numpy(), ids.values.fill_null(-1).to_numpy()
            # A few documents at a time, as pieces take far more memory than ids.
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PORTION, "right")) - 1)
                now = flat[offsets[first]:offsets[last]]
                joined = pieces.take(pa.array(np.where((now < 0) | (now >= len(pieces)), len(pieces) - 1, now)))
                ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(now) + 1] if len(now) else np.zeros(1, np.int32)
                texts = pa.Array.from_buffers(pa.binary(), last - first, [
                    None, pa.py_buffer(ends[offsets[first:last + 1] - offsets[first]]), joined.buffers()[2] or pa.py_buffer(b"")])
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, texts], names=out.names)
                first = last

    return encoded.mapInArrow(join_pieces, out)
