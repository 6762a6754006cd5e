"""Toxicity scores from a linear model over hashed word patterns.

Single words, word pairs and pairs with one word between them are hashed to
features. Logistic regression fits them by the follow-the-regularised-leader
rule: each weight has a learning rate of its own and stays exactly zero until
the evidence outweighs an L1 penalty. What is left fits in a few kilobytes and
travels with the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed
from ledgerlens.llm.word_hashes import chunks, distinct, hash_words, mix

BITS = 20
# Labelled rows the model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 10_000
REJECT_FROM = 0.7


def word_patterns(texts: pa.Array):
    """(first text, text number, feature number) for every word, pair and skip pair of each chunk of texts."""
    for first, data, offsets in chunks(texts):
        words, bounds = hash_words(data, offsets)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = [(text, words)]
        for gap in (1, 2):
            same = text[gap:] == text[:-gap]
            pair = mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            found.append((text[gap:][same], pair[same]))
        text = np.concatenate([t for t, _ in found])
        feature = (np.concatenate([f for _, f in found]) >> np.uint64(64 - BITS)).astype(np.int64)
        yield first, len(bounds) - 1, text, feature


def different_patterns(texts: pa.Array) -> pa.Array:
    """Each text's different feature numbers, in ascending order."""
    ends, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for _, count, text, feature in word_patterns(texts):
        each = distinct(text << BITS | feature)
        ends.append(ends[-1][-1] + np.searchsorted(each, np.arange(1, count + 1) << BITS))
        values.append((each & ((1 << BITS) - 1)).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(values)))


def fit_weights(
    patterns: pa.ListArray, toxic: np.ndarray, epochs: int = 6, rate: float = 2.0, smooth: float = 1.0, l1: float = 5.0, l2: float = 0.0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights, and the intercept."""
    cuts, values = patterns.offsets.to_numpy(), patterns.values.to_numpy()
    # A pattern in one or two texts cannot outweigh the penalty; leaving it out saves most of the time.
    often = np.flatnonzero(np.bincount(values[cuts[0] : cuts[-1]], minlength=1 << BITS) > 2)
    place = np.full(1 << BITS, -1, np.int32)
    place[often] = np.arange(len(often), dtype=np.int32)
    # The last place is the intercept, which every text has and no penalty holds back.
    last = len(often)
    rows = [np.append(at[at >= 0], np.int32(last)) for at in (place[values[a:b]] for a, b in zip(cuts[:-1], cuts[1:]))]
    z, n, penalty = np.zeros(last + 1), np.zeros(last + 1), np.full(last + 1, l1)
    penalty[last] = 0

    def weights(at) -> np.ndarray:
        z_at = z[at]
        over = z_at - np.clip(z_at, -penalty[at], penalty[at])
        return -over / ((smooth + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for at, label in zip(rows, toxic):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            seen = n[at]
            more = seen + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(seen)) / rate * w
            n[at] = more
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return often[used], w[used].astype(np.float32), float(w[-1])


def _fitted(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(c, "ascending") for c in ("turn", "doc_id", "mark")])
    used, weight, intercept = fit_weights(rows["patterns"].combine_chunks(), rows["toxic"].to_numpy().astype(float))
    return pa.table({"used": pa.array([used.astype(np.int32)]), "weight": pa.array([weight]), "intercept": [intercept]})


def scorer(model: tuple[np.ndarray, np.ndarray, float]):
    """A column function from text to the probability that it is toxic."""
    used, values, intercept = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = np.zeros(1 << BITS, np.float32)
        weight[used] = values
        total = np.full(len(texts), intercept)
        for first, count, text, feature in word_patterns(texts):
            hit = weight[feature] != 0
            each = distinct(text[hit] << BITS | feature[hit])
            total[first : first + count] += np.bincount(each >> BITS, weight[each & ((1 << BITS) - 1)], count)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score


def held_out(id_col: Column) -> Column:
    """Rows that no model may learn from: a third, by the id's checksum."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS):
    """Fit on at most ``training_rows`` labelled documents outside the held-out third.

    Takes ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``toxic``
    of the labels; rows with a null id or label teach nothing. Without any
    labelled document, every text scores one half.
    """
    chosen = labels.select("doc_id", "toxic").dropna().where(~held_out(F.col("doc_id")))
    chosen = chosen.withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id", "toxic").limit(training_rows)
    # Bounded by training_rows, so small enough to send everywhere.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("turn", "doc_id", "toxic", F.xxhash64("text").alias("mark"), F.arrow_udf(different_patterns, "array<int>")("text").alias("patterns"))
    # One task learns from these rows, so that neither texts nor patterns pass through the driver.
    model = rows.groupBy().applyInArrow(_fitted, "used array<int>, weight array<float>, intercept double").toArrow().to_pylist()
    used, weight, intercept = model[0].values() if model else ([], [], 0.0)
    return scorer((np.array(used, np.int64), np.array(weight, np.float32), intercept))


def drop_toxic(docs: DataFrame, score, text_col: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents that score lower, with the input's own columns. Null texts score as empty ones."""
    return packed(docs, score=score(F.col(text_col))).where(F.col("score") < reject_from).select("row.*")
