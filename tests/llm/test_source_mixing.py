import re
from collections import defaultdict

import pytest

from ledgerlens.llm.source_mixing import mix_sources, plan_mix, word_count
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def shared_out(sizes, weights):
    """Targets by sharing the excess again and again."""
    target, free, left = {}, dict(zip(sizes, weights)), float(sum(sizes.values()))
    while free:
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w >= 3 * sizes[s]]
        if not full:
            return target | {s: level * w for s, w in free.items()}
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            del free[s]
    return target


def planned(df):
    return plan_mix(df.withColumn("size", word_count(df.text)))


def test_targets_and_cut(spark):
    sources = ["b", "a", None, "é", "B"] + ["b"] * 5
    texts = ODD_TEXTS + [prose(i, 5 + i % 40) for i in range(800)]
    df = documents(spark, texts, sources)
    rows = planned(df).collect()
    sizes = defaultdict(int)
    for i, t in enumerate(texts):
        sizes[sources[i % 10]] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = shared_out({s: sizes[s] for s in order}, [5, 2, 1, 5, 2])
    taken = defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
    for s in order:
        assert abs(taken[s] - want[s]) <= max(r.size for r in rows if r.source == s) / 2 + 1e-6
    again = planned(df.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_mixed_corpus_repeats_documents(spark):
    df = documents(spark, [prose(i, 30) for i in range(90)], ["big", "big", "small"])
    copies = {r.doc_id: r.copies for r in planned(df).collect()}
    mixed = mix_sources(df)
    assert mixed.columns == df.columns
    assert mixed.count() == sum(copies.values())


def test_empty_and_wordless_tables(spark):
    assert planned(documents(spark, ["x"]).limit(0)).count() == 0
    assert [r.taken for r in planned(documents(spark, [None, " "])).collect()] == [0, 0]
