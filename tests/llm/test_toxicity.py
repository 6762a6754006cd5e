import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import drop_toxic, fit_toxicity, held_out
from ledgerlens.llm.word_hashes import chunks, hash_words
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def test_held_out_accuracy(spark):
    # Made up for the test: "grobian" stands for an insult.
    toxic = [i % 5 == 0 for i in range(900)]
    texts = [prose(i, 30 + i % 200) + (" GROBIAN " if bad else " ") + prose(i + 5000, 20) for i, bad in enumerate(toxic)]
    df = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = fit_toxicity(df, labels)
    rows = df.select("doc_id", held_out(F.col("doc_id")).alias("h"), score("text").alias("s")).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.s <= 1 for r in rows)
    unseen = [r for r in rows if r.h and r.doc_id < 900]
    assert np.mean([(r.s >= 0.7) == toxic[r.doc_id] for r in unseen]) > 0.98
    left = drop_toxic(df, score)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in rows if r.s < 0.7}


def test_nothing_to_learn_from(spark):
    df = documents(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r[0] for r in df.select(fit_toxicity(df, labels)("text")).collect()] == [0.5, 0.5]


def test_word_hashes_depend_on_the_word_only():
    texts = ODD_TEXTS + [prose(i, 50) for i in range(30)] + ["", None, "end"]
    seen = {}
    for first, data, offsets in chunks(pa.array(texts)):
        hashes, bounds = hash_words(data, offsets)
        for k in range(len(bounds) - 1):
            text = texts[first + k] or ""
            words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
            assert len(words) == bounds[k + 1] - bounds[k]
            for word, h in zip(words, hashes[bounds[k] : bounds[k + 1]]):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)
