import hashlib
from collections import defaultdict

from ledgerlens.llm.exact_copies import drop_exact_copies, mark_exact_copies
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_matches_brute_force(spark):
    texts = ODD_TEXTS + [prose(i % 7, 40).upper() if i % 2 else prose(i % 7, 40) for i in range(60)] + ["hot"] * 300
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lowered(t)].append(i)
    got = {r.doc_id: r for r in mark_exact_copies(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_row_stays_of_rows_that_repeat_their_id(spark):
    df = documents(spark, ["same", "other"])
    df = df.union(df).union(df.selectExpr("cast(null as long) doc_id", *df.columns[1:]))
    left = drop_exact_copies(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id, r.text, r.kept) for r in left.collect()) == [(0, "same", "own"), (1, "other", "own")]


def test_empty_table(spark):
    assert mark_exact_copies(documents(spark, ["x"]).limit(0)).count() == 0
