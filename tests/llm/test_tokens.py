import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from dtslens.llm import bpe, language_model, token_counts
from dtslens.llm.arrow import tokenizer_file, words_of
from dtslens.llm.word_blocks import pack


def test_prefix_counts_are_those_of_the_library(odd_docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_counts.MODEL))
    texts = [r.text or "" for r in odd_docs.collect()]
    got = token_counts.token_counts(odd_docs, 10).collect()
    assert Counter((r.n_bytes, r.n_tokens) for r in got) == Counter((len(t.encode()), len(model.encode(t))) for t in texts)
    short = odd_docs.filter("doc_id IN (3, 9)").dropDuplicates(["doc_id"])
    counts = {r.doc_id: r.prefix_tokens for r in token_counts.prefix_token_counts(short).collect()}
    fitting = {r.doc_id: r.n_fitting_chars for r in token_counts.token_counts(short, 10).collect()}
    for row in short.collect():
        assert counts[row.doc_id][1:] == [max(1, len(model.encode(row.text[:k]))) for k in range(len(row.text) + 1)]
        assert fitting[row.doc_id] == max(k for k, n in enumerate(counts[row.doc_id]) if n <= 10)
    assert token_counts.token_counts(odd_docs.limit(0), 10).count() == 0


def test_characters_outside_the_vocabulary_are_counted_as_the_library_does(spark):
    """Made-up mixtures of letters that the vocabulary has and of rare ones that it writes as bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_counts.MODEL))
    draw = random.Random(2)
    texts = ["漢the", "漢aa", *["".join(draw.choices(["the", "aa", "ing", " ", "漢", "字", "ༀ", "é", "x"], k=12)) for _ in range(300)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, 10).collect()}
    assert got == {k: len(model.encode(t)) for k, t in enumerate(texts)}


def test_long_documents_are_put_together_in_portions(odd_docs, monkeypatch):
    whole = bpe.encode(odd_docs).collect()
    monkeypatch.setattr(bpe, "PORTION", 7)
    assert Counter(map(repr, bpe.encode(odd_docs).collect())) == Counter(map(repr, whole))


def test_encoding_is_the_librarys_and_decodes_to_the_text(odd_docs):
    tokenizer = bpe.load(bpe.MODEL, None)
    got = bpe.decode(bpe.encode(odd_docs)).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert Counter((tuple(r.ids), r.text) for r in got) == Counter(
        (tuple(tokenizer.encode(t, add_special_tokens=False).ids), t) for t in texts)
    assert bpe.decode(bpe.encode(odd_docs.limit(0))).count() == 0


def test_language_model_counts_and_chances(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"]).withColumn("training", F.col("doc_id") != 3)
    counts = Counter(w for r in docs.collect() if r.training for w in [*words_of(r.text), b""])
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score(docs, "training").collect()}
    for row in docs.collect():
        words = [*words_of(row.text), b""]
        found = got[row.doc_id]
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(found.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    assert got[3].base_score < got[3].score < 0
    nothing = language_model.score(docs.withColumn("training", F.lit(None).cast("boolean")), "training")
    assert nothing.filter("score <> 0 OR base_score <> 0 OR n_known <> 0").count() == 0
    assert language_model.score(docs.limit(0), "training").count() == 0


def test_a_block_keeps_few_bytes_for_each_token():
    """Made-up numbers of 300,000 tokens over 1,000 words, one of them the end of a text."""
    end = np.uint64(xxhash.xxh3_64_intdigest(language_model.END))
    n, words = 300_000, np.sort(np.r_[np.arange(1, 1000, dtype=np.uint64) << np.uint64(50), end])
    row = {"hashes": pack(np.diff(words, prepend=np.uint64(0))), "order": pack(np.arange(1000, dtype=np.uint32)),
           "numbers": pack((np.arange(n) % 1000).astype(np.uint32)), "sizes": pack(np.full(1000, 300, np.uint32)), "training": [True] * 1000}
    tracemalloc.start()
    try:
        block = language_model.Tokens(row)
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(block.tokens) == n and held < 20 * n and most < 50 * n


def test_decoding_takes_a_few_documents_at_a_time(spark, monkeypatch):
    """The ids are made up: lists of many lengths, some empty, one longer than a portion."""
    rows = [(k, [(7 * k + j) % 200 for j in range(n)]) for k, n in enumerate([3, 0, 5, 40, 0, 0, 8, 1, 9])] + [(9, None)]
    encoded, taken = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1), []
    whole = {r.doc_id: r.text for r in bpe.decode(encoded).collect()}
    monkeypatch.setattr(bpe, "PORTION", 10)
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda self, run, schema: taken.append(run))
    bpe.decode(encoded)
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "ids": pa.array([r[1] for r in rows], pa.list_(pa.int32()))})
    parts = list(taken[0]([batch]))
    assert all(p.num_rows == 1 or sum(len(i or []) for i in p["ids"].to_pylist()) <= 10 for p in parts) and len(parts) > 3
    assert {k: t for p in parts for k, t in zip(p["doc_id"].to_pylist(), p["text"].to_pylist())} == whole
