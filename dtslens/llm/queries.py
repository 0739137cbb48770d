"""Jobs over a folder of text tables: each takes (spark, folder) and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dtslens.llm import (bpe, decontamination, hard_negatives, language_model, line_dedup, quality_classifier, quality_rules,
                         secret_scan, shingle_join, token_counts, toxicity, url_filter, whitening)

#: Longest text, in tokens, that a training sequence takes.
TOKEN_LIMIT = 4096
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_part(parts: int, part: int) -> Column:
    """True for documents whose id, written out, hashes to this part of so many."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits a training sequence."""
    counts = token_counts.token_counts(read(spark, folder, "documents"), TOKEN_LIMIT)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "n_fitting_chars")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by site rules and by the list of blocked hosts."""
    return url_filter.judge_urls(read(spark, folder, "pages"), SITE_RULES)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the quality rules for every document and whether it is kept."""
    judged = quality_rules.judge(read(spark, folder, "documents"), read(spark, folder, "labels").filter("quality = 1"))
    return judged.select("doc_id", "quality.*")


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and from which items."""
    hits = decontamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"),
                       decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is a good one, learned from three quarters of the labels."""
    scores = quality_classifier.score(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~in_part(4, 2)))
    return scores.select("doc_id", in_part(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from four fifths of the labels, and the sentences that say so."""
    scores = toxicity.score(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~in_part(5, 0)))
    return scores.select("doc_id", in_part(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "sentences")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model of six sevenths of the corpus finds each document."""
    documents = read(spark, folder, "documents").withColumn("training", ~in_part(7, 2))
    return language_model.score(documents, "training").withColumn("held_out", in_part(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read(spark, folder, "documents"), width=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that an earlier one has, word for word or nearly so."""
    return line_dedup.without_repeated_lines(read(spark, folder, "documents"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare two runs or two tokenizers."""
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near misses of every fiftieth embedding, to train a retrieval model with.

    A seventh of the rows gets the next label, which stands for the noise of labels given by hand.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, label)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return secret_scan.find_secrets(read(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 widest components, in standard deviations."""
    return whitening.whiten(read(spark, folder, "embeddings"), offset=1_000_000)


#: What ``page_verdicts`` returns.
PAGE_VERDICTS_SQL = """
WITH rules (rule, verdict) AS (VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'),
    ('com/fr/', 'allow'), ('com/de/', 'block')),
urls AS (
    SELECT page_id,
        coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages),
fitting AS (
    SELECT urls.*, rule, verdict
    FROM urls LEFT JOIN (SELECT *, split_part(rule, '/', 1) AS site, substr(rule, strpos(rule, '/')) AS start FROM rules) r
        ON (host = site OR suffix(host, '.' || site)) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) = 1),
hosts AS (
    SELECT host, sum(CASE verdict WHEN 'block' THEN 1 WHEN 'allow' THEN -1 ELSE 0 END) > 0 AS listed FROM fitting GROUP BY host)
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN listed THEN 'block' ELSE 'allow' END) AS verdict
FROM fitting JOIN hosts USING (host)
"""
