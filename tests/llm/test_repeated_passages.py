import random

from ledgerlens.llm import repeated_passages
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def by_hand(texts, length):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return result


def test_matches_brute_force(spark):
    rng = random.Random(8)
    passage, other = prose(1, 60), "é" * 70 + prose(2, 40)
    texts = ODD_TEXTS + ["a" * 1000, "ab" * 300, passage, passage[1:], passage + passage, "x" * 99, "x" * 100, "x" * 101]
    for i in range(60):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        texts.append(prose(10 + i, rng.randrange(30)) + passage[a:b] + rng.choice(["", other, other[3:90]]) + prose(100 + i, 10))
    texts += texts[-5:]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    want = by_hand(texts, 100)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_null_id_comes_first(spark):
    passage = prose(5, 80)[:300]
    rows = [(None, prose(6, 9) + passage + prose(7, 9)), (1, prose(8, 9) + passage + prose(9, 9))]
    first, second = sorted(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: r.doc_id or 0)
    assert first.n_removed == 0 and bytes(first.kept_bytes).decode() == rows[0][1]
    assert second.n_removed >= 300


def test_busy_anchors_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "EXCERPTS_PER_TASK", 3)
    passage = prose(3, 50)
    texts = [prose(20 + i, i % 7) + passage[i % 4 :] + prose(50 + i, 12) for i in range(40)]
    docs = documents(spark, texts)
    want = by_hand(texts, 100)
    rows = remove_repeated_passages(docs.unionByName(docs.where("doc_id % 5 = 0"))).collect()
    assert len(rows) == 48
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) == want[r.doc_id], r.doc_id
