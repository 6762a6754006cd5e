"""Text quality by weak supervision.

Several rough rules each vote for good, for bad, or abstain. Nobody labels a
text: expectation-maximisation learns from how the rules agree how far each
one can be trusted, and every text gets the probability that it is good given
its votes. One odd trait then no longer condemns a text, as it does when all
rules must pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed, unpacked
from ledgerlens.llm.scratch import keep

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*METRICS, "base_failed", "quality", "kept")

# Rules that measure one trait. They help to tell good from bad texts apart, but in a text's verdict they count as one vote.
_SAME_TRAIT = ("few_symbols", "symbol_share", "plain_words")

_BLANKS, _SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"

# Names bound through one-element arrays are computed once, not once per element.
_REPEAT_WORDS = r"""
element_at(transform(array(words), w -> if(size(w) < 3, 0,
  element_at(transform(array(array_sort(transform(sequence(0, size(w) - 3),
      i -> named_struct('h', xxhash64(get(w, i), get(w, i + 1), get(w, i + 2)), 'i', i)))), s ->
    size(array_distinct(flatten(transform(
      filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h),
      x -> array(x.i, x.i + 1, x.i + 2)))))), 1))), 1)
"""


def text_metrics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)
    return {
        "words": words,
        "word_chars": F.length(F.translate(text, _BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long"),
        "n_lines": F.size(lines),
        "n_marked_words": F.regexp_count(text, F.lit(r"[#*$%&|<>](?=[\x20\x09-\x0D]|$)")),
        "n_stops": F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")),
    }


def quality_votes() -> dict[str, Column]:
    """One column per rule over the metrics: 1 good, -1 bad, 0 no opinion."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda name, of: F.col(name) / of
    symbols, repeats = share("n_symbols", words), share("n_repeat_words", words)
    dup_lines, length = share("n_dup_lines", F.greatest("n_lines", F.lit(1))), share("word_chars", words)
    stops, marked = share("n_stops", words), share("n_marked_words", words)
    marks = share("n_symbols", F.greatest("word_chars", F.lit(1)))
    return {
        "long_enough": F.when(F.col("n_words") < 50, -1).when(F.col("n_words") >= 80, 1).otherwise(0),
        "few_symbols": F.when(symbols > 0.1, -1).when(symbols < 0.02, 1).otherwise(0),
        "symbol_share": F.when(marks > 0.03, -1).when(marks < 0.005, 1).otherwise(0),
        "plain_words": F.when(marked > 0.08, -1).when(marked < 0.02, 1).otherwise(0),
        "fresh_lines": F.when(dup_lines > 0.5, -1).when(dup_lines < 0.1, 1).otherwise(0),
        "fresh_words": F.when(repeats > 0.3, -1).when(repeats < 0.15, 1).otherwise(0),
        "word_length": F.when((length < 3) | (length > 10), -1).when(length.between(3.5, 8), 1).otherwise(0),
        "sentences": F.when(stops < 0.005, -1).when(stops > 0.02, 1).otherwise(0),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Returns the share of good texts and, per rule, how likely each vote is on
    a good and on a bad text. It starts from the belief that a rule is right
    more often than wrong, which fixes which side is called good.
    """
    rules = len(patterns[0][0])
    total = sum(n for _, n in patterns)
    prior = 0.7
    likely = [{1: (0.6, 0.2), 0: (0.2, 0.2), -1: (0.2, 0.6)} for _ in range(rules)]
    for _ in range(rounds):
        good = {}
        for votes, _n in patterns:
            a, b = math.log(prior), math.log(1 - prior)
            for vote, table in zip(votes, likely):
                a, b = a + math.log(table[vote][0]), b + math.log(table[vote][1])
            good[votes] = 1 / (1 + math.exp(min(700.0, b - a)))
        mass = sum(good[v] * n for v, n in patterns)
        prior = min(max((mass + 1) / (total + 2), 1e-6), 1 - 1e-6)
        for r in range(rules):
            for vote in (1, 0, -1):
                a = sum(good[v] * n for v, n in patterns if v[r] == vote)
                b = sum((1 - good[v]) * n for v, n in patterns if v[r] == vote)
                likely[r][vote] = ((a + 1) / (mass + 3), (b + 1) / (total - mass + 3))
    return prior, likely


def score_quality(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Add the text's counts, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated windows; they are never kept. Others are kept from a quality of
    ``least`` on. Null and empty texts have no words and fail. An empty table
    gives an empty result.
    """
    metrics = text_metrics(F.col(text_col))
    rows = packed(docs, **metrics)
    rows = rows.withColumns({"n_words": F.size("words").cast("long"), "n_repeat_words": F.expr(_REPEAT_WORDS).cast("long")})
    rows = keep(rows.drop("words"), "text-metrics").withColumns(quality_votes())
    names = list(quality_votes())
    # At most three votes to the power of the number of rules: a table of bounded size.
    patterns = [(tuple(r[:-1]), r[-1]) for r in rows.groupBy(*names).count().collect()]
    prior, likely = fit_votes(patterns) if patterns else (0.5, [])
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, table in zip(names, likely):
        weight = 1 / len(_SAME_TRAIT) if name in _SAME_TRAIT else 1
        told = {vote: weight * math.log(a / b) for vote, (a, b) in table.items()}
        odds = odds + F.when(F.col(name) == 1, told[1]).when(F.col(name) == -1, told[-1]).otherwise(told[0])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return unpacked(rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)), *ADDED)
