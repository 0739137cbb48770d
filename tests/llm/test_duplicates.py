import random

from pyspark.sql import functions as F

from dtslens.llm import line_dedup, shingle_join
from dtslens.llm.arrow import words_of
from dtslens.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(200, 200), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 120)}


def test_shingle_join_equals_all_pairs(spark, odd_docs):
    draw = random.Random(3)
    base = [draw.choice("abcdefghij") * draw.randint(1, 6) for _ in range(150)]
    made = [(1000 + k, " ".join(w if draw.random() > 0.01 * (k % 4) else "new" + str(draw.random()) for w in base)) for k in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    sets = {}
    for row in docs.collect():
        words = words_of(row.text)
        sets[row.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, 3, 90).collect()}
    assert got == {(i, len(s), component[i]) for i, s in sets.items()}
    assert shingle_join.similar_documents(docs.limit(0), 3, 90).count() == 0
    assert {r.doc_id for r in shingle_join.one_of_each_group(docs, 3, 90).collect()} == {i for i, c in component.items() if i == c}


def test_repeated_lines_go_and_the_first_stays(odd_docs):
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.without_repeated_lines(odd_docs).collect()}
    before = {r.doc_id: r.text for r in odd_docs.collect()}
    assert got[1] == (before[1], 0) and got[2] == ("", 1)
    assert got[11] == ("short\nA line that only this document has in it", 2)
    assert got[8] == ("", 1)
    for same in (4, 5, 6, 7, 9, 10):
        assert got[same] == (before[same], 0)
    assert line_dedup.without_repeated_lines(odd_docs.limit(0)).count() == 0


def test_lines_with_changed_words_are_found_at_any_length(spark):
    """Made-up words; every line comes once as it is and once with one word in ten, but two at most, replaced."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(3, 8)))
    pairs = []
    for n in [10, 12, 16, 20, 30, 50, 100, 249, 250, 300] * 20:
        line = [word() for _ in range(n)]
        other = list(line)
        for place in draw.sample(range(n), 1 if n < 20 else 2):
            other[place] = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in other[place])
        pairs.append((" ".join(line), " ".join(other + [word()] * (n == 250))))
    allowed = "int(0.1 * greatest(length(a), length(b)))"
    similar = spark.createDataFrame(pairs, "a string, b string").filter(f"levenshtein(a, b) <= {allowed}").count()
    docs = spark.createDataFrame([(k, "\n".join(side)) for k, side in enumerate(zip(*pairs))], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed_lines for r in line_dedup.without_repeated_lines(docs).collect()}
    assert similar > 150 and removed[0] == 0 and 0.98 * similar <= removed[1] <= similar


def test_short_lines_and_scripts_without_spaces(spark):
    """Made-up lines."""
    chinese = "我们每天早上在公园里散步然后去市场买新鲜的蔬菜和水果回家做饭"
    texts = ["Read more\n\nChapter 12\n" + chinese, "read more!\n\nChapter 13\n" + chinese, "\n\n" + chinese.replace("公园", "花园")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nChapter 13", 2), 2: ("\n", 1)}


def test_line_dedup_of_repeated_ids_and_clashing_columns(spark):
    """Made-up documents: two share an id, and the table has a column of the count's name."""
    line = "a line of some length that stands in two documents"
    docs = spark.createDataFrame([(1, line, 7), (2, f"x1\n{line}", 7), (2, "only here\nand this", 7), (None, line, 7)], "doc_id long, text string, n_removed_lines int")
    got = line_dedup.without_repeated_lines(docs).select("text", "n_removed_lines").collect()
    assert sorted(map(tuple, got)) == sorted([(line, 0), ("x1", 1), ("only here\nand this", 0), (line, 0)])
    kept = line_dedup.without_repeated_lines(docs, count_to=None)
    assert kept.columns == docs.columns and {r.n_removed_lines for r in kept.collect()} == {7}


def test_most_similar_lines_of_real_documents_are_found(spark, small):
    """All pairs of lines of 40 to 200 characters with an edit similarity of 0.9 are compared with what the operator links."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(line_dedup.normalised(F.col("line")).alias("line")) \
        .filter("length(line) BETWEEN 40 AND 200").distinct().orderBy("line")
    lines = [r.line for r in lines.collect()]
    table = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    left, right = (table.select(F.col("n").alias(n), F.col("line").alias(c)) for n, c in (("i", "a"), ("k", "b")))
    pairs = left.join(right, F.col("i") < F.col("k")).filter("abs(length(a) - length(b)) <= int(0.1 * greatest(length(a), length(b)))") \
        .filter("levenshtein(a, b, int(0.1 * greatest(length(a), length(b)))) >= 0").select("i", "k").collect()
    component = {r.node: r.component for r in connected_components(spark.createDataFrame([(p.i, p.k) for p in pairs], "a int, b int")).collect()}
    alone = spark.createDataFrame([(0, "\n".join(lines))], "doc_id int, text string")
    removed = line_dedup.without_repeated_lines(alone).first().n_removed_lines
    want = len(component) - len(set(component.values()))
    assert want > 5 and 0.95 * want <= removed <= want


def test_lines_with_one_common_phrase_are_not_compared(spark):
    """Made-up words: all lines hold one phrase, and two of them differ in one word only."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    lines = [[word() for _ in range(5)] + ["the", "same", "words"] + [word() for _ in range(12)] for _ in range(60)]
    lines.append(lines[0][:-1] + ["other"])
    table = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "line long, text string")
    found = line_dedup.blocks(table.select("line", line_dedup.phrases(F.col("text"), F.split("text", " ")).alias("phrases")))
    assert {r.line for r in found.collect()} == {0, 60}
