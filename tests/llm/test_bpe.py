import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import bpe
from ledgerlens.llm.bpe import WordPairEncoder, token_ids, token_text
from ledgerlens.llm.jobs import tokenizer_spec
from tests.llm.odd_rows import ODD_TEXTS, documents, prose

SPEC = tokenizer_spec()
LIBRARY = Tokenizer.from_str(SPEC)
OWN = WordPairEncoder(SPEC)
TEXTS = ODD_TEXTS + [
    "It's THE thing, isn't it? 123 aaaaaaaa!!!! ΑΣ Σ İstanbul",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <| endoftext|>",
    "été  nbsp\x85 ﻿bom ​zero\x1fhidden\x00",
    "looooooooooooooooong" * 50,
    prose(5, 500),
]


def library(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


def test_same_as_library(spark):
    df = documents(spark, TEXTS)
    df = df.select("doc_id", token_ids(SPEC)("text").alias("ids"))
    for r in df.select("*", token_text(SPEC)("ids").alias("decoded")).collect():
        assert (r.ids, r.decoded) == library(TEXTS[r.doc_id]), TEXTS[r.doc_id]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]), max_size=40))
def test_same_as_library_on_any_text(text):
    assert [i for ids, _ in OWN.encode(pa.array([text])) for i in ids] == library(text)[0]


def test_long_texts_of_few_letters():
    rng = random.Random(4)
    for letters in ("a", "ab", "-", "the", "ha!", "in"):
        text = "".join(rng.choices(letters, k=5000))
        assert next(OWN.encode(pa.array([text])))[0].tolist() == library(text)[0]


def test_empty_table(spark):
    assert documents(spark, ["x"]).limit(0).select(token_ids(SPEC)("text")).count() == 0


def test_tokens_are_passed_on_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(bpe, "TOKENS_TOGETHER", 100)
    texts = [prose(n, 30) for n in range(20)] + [None, prose(20, 300), ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(23)), pa.array(texts)], ["doc_id", "text"])
    parts = list(bpe._replaced(SPEC, ["doc_id"])(iter([batch])))
    assert all(len(p) == 1 or sum(p["n_tokens"].to_pylist()) <= 100 for p in parts)
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(23))
    assert [(r["token_ids"], r["decoded"]) for r in rows] == [library(text) for text in texts]


def test_replace_text_keeps_other_columns(spark):
    rows = bpe.replace_text(documents(spark, TEXTS), SPEC).collect()
    assert {r.doc_id: (r.token_ids, r.decoded) for r in rows} == {n: library(text) for n, text in enumerate(TEXTS)}
    assert all(r.n_tokens == len(r.token_ids) for r in rows)
