"""Removes repeated and nearly repeated lines from documents, in DataFrame functions.

Lines are compared in lower case with everything but letters and digits as one
space.  Equal lines are one class, however short or long they are.  Classes that
differ in a few words are found by their phrases: each line is listed under the
smallest hashes of its runs of three words.  A changed word spoils three runs only,
so similar lines have most runs and nearly always one of the smallest in common.
Short lines go by runs of two words, and the shortest by their first and last
letters too.  In scripts without spaces each letter counts as a word.

Lines that share the same two phrases are in one block, and linked if their edit
similarity is high enough.  Blocks are divided by length.  Of each connected group the
first occurrence stays, by document id and line number.

Within a block's lines, each is first compared with the smallest one; only lines
that are then still in different groups are compared with each other.  So the
many variants of one line don't give all their pairs.  An edit changes the counts of
two letters by one at most, so most other pairs are dropped by their letter
counts, before any text is sent.

Lines of fewer than five words and 20 characters, such as headings that differ in
a number, go only if they are equal.  Lines without letters and digits stay as they
are, and so do rows with a NULL text or id.  Rows that repeat both id and text are taken for
the same document.  A document can end up with an empty text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dtslens.llm.columns import bind
from dtslens.llm.components import connected_components
from dtslens.llm.url_filter import among
from dtslens.session import cut_lineage, final_stage

#: Lines with fewer words and fewer characters than this are only compared for equality.
MIN_WORDS, MIN_CHARACTERS = 5, 20
SIMILARITY = 0.9
#: Phrases that a line is listed under.
PHRASES = 8
#: Lines of up to so many words go by runs of two words, lines of at least so many by runs of three; some by both, so that neighbours meet.
MOST_FOR_PAIRS, LEAST_FOR_TRIPLES = 14, 11
#: Lines of up to so many words are also listed under so many of their first and last characters.
MOST_FOR_ENDS, END = 6, 10
#: A letter of a script that puts no spaces between words.  All of these come late, which rules most letters out quickly.
UNSPACED = (r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]")
#: What becomes one space: all runs without letters and digits but single spaces, which are one already.
BETWEEN_WORDS = r"[^\p{L}\p{N} ][^\p{L}\p{N}]*| [^\p{L}\p{N}]+"
#: Letters that are counted to tell lines apart, eight to a number.
COUNTED = ("etaoinsr", "hldcumpg")


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), BETWEEN_WORDS, " "))


def long_(value: int) -> Column:
    return F.lit(value).cast("long")


def words_of(text: Column) -> Column:
    """Words of a normalised line."""
    return F.when(text.rlike(UNSPACED), F.split(F.trim(F.regexp_replace(text, f"({UNSPACED})", " $1 ")), " +")).otherwise(F.split(text, " "))


def phrases(text: Column, words: Column) -> Column:
    """Hashes that similar lines have in common."""
    def runs(hashes: Column, width: int) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width + 1, F.lit(1)))
        found = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))
        return F.slice(F.sort_array(F.array_distinct(found)), 1, PHRASES)

    def chosen(hashes: Column) -> Column:
        n, ends = F.size(hashes), F.array(F.xxhash64(F.left(text, F.lit(END))), F.xxhash64(F.right(text, F.lit(END)), F.lit(1)))
        return F.when(n > MOST_FOR_PAIRS, runs(hashes, 3)).when(n >= LEAST_FOR_TRIPLES, F.concat(runs(hashes, 3), runs(hashes, 2))) \
            .when(n > MOST_FOR_ENDS, runs(hashes, 2)).otherwise(F.concat(runs(hashes, 2), ends))

    return F.array_distinct(bind(F.transform(words, lambda w: F.xxhash64(w)), chosen))


def letter_counts(text: Column) -> Column:
    """Counts of some letters, up to 255 each, packed into two numbers; and the length."""
    def packed(letters: str) -> Column:
        counts = [F.least(F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))), F.lit(255)).cast("long") for c in letters]
        return reduce(Column.bitwiseOR, [F.shiftleft(n, 8 * k) for k, n in enumerate(counts)])

    return F.struct(F.length(text).alias("length"), *[packed(letters).alias(f"letters{k}") for k, letters in enumerate(COUNTED)])


def allowed_edits(left: Column, right: Column) -> Column:
    return F.floor(F.greatest(left, right) * F.lit(round(1 - SIMILARITY, 3)))


def may_be_similar(left: str, right: str) -> Column:
    """False if lengths or letter counts need more edits than are allowed."""
    def count(side: str, number: int, place: int) -> Column:
        return F.shiftrightunsigned(F.col(f"{side}.letters{number}"), 8 * place).bitwiseAND(F.lit(255))

    a, b = F.col(f"{left}.length"), F.col(f"{right}.length")
    changed = reduce(Column.__add__, [F.abs(count(left, n, k) - count(right, n, k)) for n in range(len(COUNTED)) for k in range(8)])
    return (F.abs(a - b) <= allowed_edits(a, b)) & (changed <= 2 * allowed_edits(a, b))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of line classes that are similar enough."""
    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("left")), "a") \
        .join(texts.select(F.col("line").alias("b"), F.col("text").alias("right")), "b")
    allowed = f"int({1 - SIMILARITY:.3f} * greatest(length(left), length(right)))"
    return both.filter(f"levenshtein(left, right, {allowed}) >= 0").select("a", "b")


def blocks(classes: DataFrame) -> DataFrame:
    """Columns key and line: the lines under each two phrases that several have in common.

    Many lines share one phrase by chance, and their pairs would grow with the square of the table; few share two.
    """
    listed = classes.select("line", F.explode("phrases").alias("phrase"))
    shared = cut_lineage(listed.groupBy("phrase").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.count("*").alias("n")).filter("n > 1"))
    pairs = shared.filter("n = 2").select("phrase", F.explode(F.array("a", "b")).alias("line"))
    large = shared.filter("n > 2").select(F.col("phrase").alias("id"))
    members = listed.filter(among(large, F.col("phrase"))).join(large.withColumnRenamed("id", "phrase"), "phrase").select("phrase", "line")
    of_line = pairs.union(members).groupBy("line").agg(F.sort_array(F.collect_list("phrase")).alias("phrases")).filter(F.size("phrases") > 1)
    both = F.flatten(F.transform("phrases", lambda p, i: F.transform(F.slice("phrases", i + 2, F.size("phrases")), lambda q: F.xxhash64(p, q))))
    keys = cut_lineage(of_line.select("line", F.explode(both).alias("key")))
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "key")


def by_length(keys: DataFrame) -> DataFrame:
    """``keys`` with each block divided by length, and ``own``.

    A line is in its own division and in the next; two lines meet where one of them is in its own.
    """
    # Similar lines are in the same or in neighbouring ranges.
    ranges = F.floor(F.log("counts.length") / (-math.log(SIMILARITY) + 1e-6))
    places = F.array(*[F.struct(F.xxhash64("key", ranges + k).alias("key"), F.lit(k == 0).alias("own")) for k in range(2)])
    return keys.select("line", "counts", F.explode(places).alias("place")).select("place.key", "line", "place.own", "counts")


def similar_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Columns ``line`` and ``component`` for the classes of lines that are linked with others."""
    classes = lines.filter("phrases IS NOT NULL").groupBy("line").agg(F.any_value(F.struct("written", "phrases")).alias("class"))
    classes = classes.select("line", "class.*")
    keys = final_stage(lines.sparkSession, lambda: blocks(classes.drop("written")))

    # Texts of the lines in blocks: found again by the hash of the line as it was written.
    wanted = keys.select("line").distinct()
    wanted = cut_lineage(classes.select("line", F.col("written").alias("id")).join(wanted, "line", "left_semi"))
    texts = docs.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("id", F.xxhash64("text"))
    texts = texts.filter(among(wanted, F.col("id"))).groupBy("id").agg(F.any_value("text").alias("text")).join(wanted, "id")
    texts = cut_lineage(texts.select("line", normalised(F.col("text")).alias("text")))
    counts = cut_lineage(texts.select("line", letter_counts(F.col("text")).alias("counts")))

    keys = cut_lineage(by_length(keys.join(counts, "line")))
    leaders = keys.groupBy("key").agg(F.min(F.struct("line", "counts", "own")).alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    keys = cut_lineage(keys.join(leaders, "key"))
    to_leaders = keys.filter("line <> leader.line AND (own OR leader.own)").withColumn("least", F.col("leader.counts")).filter(may_be_similar("counts", "least"))
    links = cut_lineage(verified(to_leaders.select(F.col("line").alias("a"), F.col("leader.line").alias("b")).distinct(), texts))
    groups = connected_components(links).withColumnRenamed("node", "line")
    keys = keys.select("key", "line", "own", "counts", F.col("leader.line").alias("leader")).join(groups, "line", "left").withColumn(
        "component", F.coalesce("component", "line"))
    first = groups.select(F.col("line").alias("leader"), F.col("component").alias("first"))
    keys = cut_lineage(keys.join(first, "leader", "left").withColumn("apart", F.col("component") != F.coalesce("first", "leader")).drop("leader", "first"))
    # Lines in the leader's group need no comparison with each other, so one side has only the others.
    left, right = (rows.select("key", F.struct("line", "component", "own", "apart").alias(a), F.col("counts").alias(b))
                   for rows, a, b in ((keys.filter("apart"), "a", "left"), (keys, "b", "right")))
    others = left.join(right, "key").filter("a.component <> b.component AND (a.line < b.line OR NOT b.apart) AND (a.own OR b.own)")
    others = others.filter(may_be_similar("left", "right")).select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct()
    return connected_components(links.union(verified(others, texts))).withColumnRenamed("node", "line")


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Columns id, copy (a hash of the text) and removed: the numbers of the lines that repeat an earlier one."""
    lines = texts.select("id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("number", "text"))
    lines = lines.select("id", "copy", "number", F.xxhash64("text").alias("written"), normalised(F.col("text")).alias("text"))
    lines = lines.filter("text <> ''").withColumn("words", words_of(F.col("text")))
    compared = (F.size("words") >= MIN_WORDS) | (F.length("text") >= MIN_CHARACTERS)
    lines = cut_lineage(lines.select("id", "copy", "number", "written", F.xxhash64("text").alias("line"),
                                     F.when(compared, phrases(F.col("text"), F.col("words"))).alias("phrases")))

    place = F.struct("id", "copy", "number")
    similar = final_stage(texts.sparkSession, lambda: similar_lines(lines, texts))
    grouped = lines.select(place.alias("place"), "line").join(similar, "line", "left").select(
        "place", F.coalesce("component", "line").alias("line"))
    grouped = cut_lineage(grouped)
    first = grouped.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = grouped.join(first, "line").filter("place <> first")
    return repeated.groupBy("place.id", "place.copy").agg(F.collect_set("place.number").alias("removed"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           count_to: str | None = "n_removed_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of their texts.

    The number of removed lines goes to the column ``count_to``, in place of one
    that already has this name; with None there is no such column.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    removed = final_stage(docs.sparkSession, lambda: repeated_lines(texts))
    touched = among(removed, F.col(id_column))

    rows = docs.filter(touched).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        removed, (F.col("doc")[id_column] == F.col("id")) & (F.xxhash64(F.col("doc")[text_column]) == F.col("copy")), "left")
    kept = bind(F.col("removed"), lambda removed: F.filter(
        F.split(F.col("doc")[text_column], "\n"), lambda _, k: ~F.array_contains(removed, k)))
    text = F.when(F.col("removed").isNull(), F.col("doc")[text_column]).otherwise(F.array_join(kept, "\n"))
    count = [F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias(count_to)] if count_to else []
    changed = rows.select(*[(text if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns if c != count_to], *count)
    untouched = docs.filter(~touched)
    return (untouched.withColumn(count_to, long_(0)) if count_to else untouched).unionByName(changed)
