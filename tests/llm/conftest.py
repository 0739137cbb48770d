import pytest

# Texts made up for the tests: odd white space, copies, near copies, marks, other scripts.
SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from every hunter in the old dark forest today"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with NULLs, repeats and columns whose names the operators use themselves."""
    rows = [(1, SENTENCE), (2, SENTENCE.upper()), (3, SENTENCE + " again"), (4, None), (5, ""), (6, " \t\n"), (7, "one two"),
            (8, "one two"), (9, "日本 語 é😀  x\n\nx\x00y <|endoftext|>!! don't"), (9, "日本 語 é😀  x\n\nx\x00y <|endoftext|>!! don't"),
            (10, "w " * 3000), (11, f"{SENTENCE}\nshort\nA line that only this document has in it\n{SENTENCE}")]
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in rows], "doc_id long, text string, id string, block int, words string")
