import re
from collections import Counter

from ledgerlens.llm.quality_votes import fit_votes, score_quality
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    texts = ODD_TEXTS + [prose(i, 200, vocabulary=6 + i) for i in range(20)] + ["# a $b|\n\x0b\n# a $b|\n \n \n<x>", "a b a b a b a", "a b c d a b c d"]
    for r in score_quality(documents(spark, texts)).collect():
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_one_bad_trait_does_not_condemn(spark):
    clean = [". ".join(prose(i * 100 + k, 12, 4000) for k in range(12)) + "." for i in range(60)]
    junk = [" ".join(f"{w}###$$$" for w in prose(i, 120).split()) for i in range(12)]
    odd = clean[0] + " #" * 20
    rows = {r.doc_id: r for r in score_quality(documents(spark, [*clean, *junk, odd])).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in range(60, 72))
    assert rows[72].kept


def test_empty_table(spark):
    assert score_quality(documents(spark, ["x"]).limit(0)).count() == 0


def test_votes_find_the_useless_rule():
    patterns = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 100), ((-1, -1, -1), 100)]
    prior, likely = fit_votes(patterns)
    assert abs(prior - 0.8) < 0.02
    assert likely[0][1][0] > 0.95 and abs(likely[2][1][0] - 0.5) < 0.05
