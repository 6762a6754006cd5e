"""Small tables that the tests build: nulls, empty texts, ties, repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, row string, id string"


def documents(spark, texts, sources=None):
    """A table of documents with the given texts, and columns whose names clash with working columns."""
    sources = sources or ["a"]
    rows = [(i, t, None, sources[i % len(sources)], None, "own", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=400):
    """Made-up text of so many words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "OneÉ", "oneé", "a b c d", "x " * 3000, "line\nline\n\nline", "あい \U0001f600 z"]
