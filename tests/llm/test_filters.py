import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from dtslens.llm import decontamination, queries, quality_classifier, quality_rules, toxicity
from dtslens.llm.url_filter import FilterCascade

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_url_verdicts_equal_sql(spark, odd):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{odd}/pages.parquet'")
    assert Counter(map(repr, connection.sql(queries.PAGE_VERDICTS_SQL).fetchall())) == Counter(
        repr(tuple(r)) for r in queries.page_verdicts(spark, odd).collect())


def test_filter_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    marked = FilterCascade(keys).mark(keys.union(spark.sql("SELECT CAST(NULL AS STRING), false")), "key", "found")
    assert marked.count() == 5001 and marked.filter("listed <> found").count() == 0
    assert FilterCascade(keys.limit(0)).mark(keys, "key", "found").filter("found").count() == 0


def test_quality_rule_figures(odd_docs):
    for row in quality_rules.judge(odd_docs, odd_docs.filter("doc_id = 1")).collect():
        text, got = row.text or "", row.quality
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 8)}
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert got.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.judge(odd_docs.limit(0), odd_docs).count() == 0


def test_benchmark_hits_equal_a_plain_search(spark, odd_docs):
    items = [(1, "Brown fox jumps over the lazy dog and runs far away from every hunter, in the OLD"), (2, "one two"), (3, None), (4, "--"),
             (5, "this is nowhere"), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for row in decontamination.benchmark_hits(odd_docs, benchmark).join(odd_docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        words, hit, found = split(row.text), set(), set()
        for item, text in items:
            phrase = split(text)
            size = min(13, len(phrase))
            for i in range(len(phrase) - size + 1 if phrase else 0):
                for k in range(len(words) - size + 1):
                    if words[k:k + size] == phrase[i:i + size]:
                        hit |= set(range(k, k + size))
                        found.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    kept = decontamination.without_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 9, 10}


def test_classifiers_on_held_out_documents(spark):
    """Made-up texts: bad ones shout, toxic ones hold one insult in one sentence."""
    docs = spark.range(600).selectExpr("id AS doc_id", """concat_ws(' ', transform(sequence(1, 30), i -> concat(
        if(id % 3 = 0, 'LOUD', 'calm'), char(97 + int(pmod(xxhash64(id, i), 26))), if(i % 10 = 0, '.', ''))),
        if(id % 4 = 0, 'You idiotic person.', 'You kind person.'))""".replace("\n", " ") + " AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 <> 0) AS quality", "int(doc_id % 4 = 0) AS toxic")
    learn = labels.filter("doc_id < 400")
    for module, label in ((quality_classifier, "quality"), (toxicity, "toxic")):
        scores = module.score(docs, learn).join(labels, "doc_id").filter("doc_id >= 400")
        right = scores.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right >= 0.95, (label, right)
        assert module.score(docs.limit(3), learn.limit(0)).filter("score BETWEEN 0 AND 1").count() == 3
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert toxicity.score(odd, learn).filter("score = 0").count() == 3


def test_long_clean_text_is_not_toxic(spark):
    """Made-up texts; the toxic ones hold one insult."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('Calm words here. ', if(id % 4 = 0, 'You idiotic person.', 'You kind person.')) AS text")
    clean = "Calm words here. You kind person. " * 5000
    long = spark.createDataFrame([(1000, clean), (1001, clean + "You idiotic person.")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(docs.union(long), docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")).collect()}
    assert scores[1000] < 0.01 and scores[1001] > 0.5


def test_every_trusted_document_counts(spark):
    """Each document has a word of its own, which scores low only if the document isn't counted as trusted."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    assert quality_rules.judge(docs, docs).agg(F.min("quality.score")).first()[0] > -0.4


def test_rules_keep_a_users_own_column(spark, odd_docs):
    docs = odd_docs.withColumn("quality", F.lit("mine"))
    kept = quality_rules.kept(docs, odd_docs.filter("doc_id = 1"))
    want = {r.doc_id for r in quality_rules.judge(odd_docs, odd_docs.filter("doc_id = 1")).filter("quality.kept").collect()}
    assert kept.columns == docs.columns and {(r.doc_id, r.quality) for r in kept.collect()} == {(i, "mine") for i in want} and want
