import random
import tracemalloc

import pyarrow as pa

from ledgerlens.llm import shingle_join
from ledgerlens.llm.shingle_join import drop_similar, similar_sets
from ledgerlens.operators.components import connected_components
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))]


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    hot, chain = prose(1, 120), prose(2, 60)
    texts = ODD_TEXTS + [edited(hot, rng.randrange(12), rng) for _ in range(250)]
    for _ in range(12):
        chain = edited(chain, 1, rng)
        texts.append(chain)
    passage = prose(3, 50)  # shared by texts that are otherwise different
    texts += [passage + " " + prose(100 + i, rng.randrange(2, 60), 10**6) for i in range(150)]
    texts += ["same words here"] * 3 + ["Same  words\nhere", hot, hot]
    rng.shuffle(texts)
    want = components(texts)
    rows = similar_sets(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_shingles == len(shingles(texts[r.doc_id]))
        assert r.component_id == want[r.doc_id]


def test_links_revisions_of_long_texts(spark):
    # The middle text of three is like both others, which are too far apart to link with each other.
    rng = random.Random(7)
    texts = []
    for i in range(60):
        first = prose(1000 + i, 404, 10**6)
        second = edited(first, 5, rng)
        texts += [first, second, edited(second, 10, rng)]
    want = components(texts)
    rows = similar_sets(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))


def test_many_near_copies_make_few_links(spark, monkeypatch):
    rng = random.Random(9)
    text, passage = prose(1, 90), prose(2, 40)
    texts = [edited(text, rng.randrange(5), rng) for _ in range(700)]
    texts += [edited(passage, 1, rng) + " " + prose(50 + i, 60, 10**6) for i in range(100)]
    edges = []

    def counted(found):
        edges.append(found.count())
        return connected_components(found)

    monkeypatch.setattr(shingle_join, "connected_components", counted)
    rows = similar_sets(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(texts)))
    assert edges[0] < 4 * len(texts)


def test_one_of_each_group_stays(spark):
    df = documents(spark, [prose(1, 80), prose(1, 80) + " more", prose(2, 80), None, None, ""])
    left = drop_similar(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4, 5]
    assert drop_similar(df.limit(0)).count() == 0


def test_memory_for_shingles_does_not_grow_with_the_batch():
    texts = pa.array([" ".join(f"word{k * n % 9973}" for k in range(300)) for n in range(1, 2001)])
    tracemalloc.start()
    try:
        assert sum(len(s) > 0 for s in shingle_join.shingle_sets(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 5 * texts.nbytes
    finally:
        tracemalloc.stop()
