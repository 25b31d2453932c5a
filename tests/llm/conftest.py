import pytest

#: Made up for the tests: null, empty, repeated, very long and unusual texts.
TEXTS = [
    None, "", "  \n ", "a", "A a", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen",
    "x y one two three four five six seven eight nine ten eleven twelve thirteen z", "word " * 3000, "é" * 5000, "日本語 🎉\x00 it's we'll   've\r\n\t#%%% <|endoftext|>!",
    "same line\nsame line\n\nother line", "ONE two three four five six seven eight nine ten eleven twelve thirteen fourteen",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Each text twice, two rows with one id, rows without an id or source, and columns named like results."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "x") for i, t in enumerate(TEXTS + TEXTS)]
    rows += [(3, "another text with id three", "s0", 7, "x"), (None, "no id here", "s1", 7, "x"), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")
