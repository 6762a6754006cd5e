import collections
import hashlib
import os
import random

import numpy as np

from ledgerlens.llm import token_links
from ledgerlens.llm.token_links import link_tokens, pack_places, unpack_places
from tests.llm.odd_rows import ODD_TEXTS, documents, prose


def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return spec.read(), model.read()


def by_hand(texts):
    """Token by token, with the library that the byte-level file is made for."""
    import sentencepiece
    from tokenizers import Tokenizer

    spec, model = tokenizer_files()
    first, second = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    letters = {c: b for b, c in token_links.BYTE_CHARACTERS.items()}

    def piece_bytes(k):
        piece = second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()

    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(k, piece_bytes(k)) for k in second.encode(text or "")]
        groups = []
        if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            ends = [{sum(len(x) for _, x in side[: n + 1]) for n in range(len(side))} for side in (a, b)]
            cuts, at = sorted(ends[0] & ends[1]), [0, 0]
            for cut in cuts:
                group = []
                for n, side in enumerate((a, b)):
                    group.append([])
                    while at[n] < len(side) and sum(len(x) for _, x in side[: at[n] + 1]) <= cut:
                        group[n].append(side[at[n]][0])
                        at[n] += 1
                groups.append(group)
        docs.append(groups)
    links = [collections.Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    count = collections.Counter(pair for each in links for pair in each)
    highest = collections.defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for k, (groups, each) in enumerate(zip(docs, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sums = (sum(n for (x, y), n in each.items() if count[x, y] == highest[x]), sum(n * count[p] for p, n in each.items()))
        sizes = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(each.values()))
        yield (k, *sizes, *sums, hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_matches_brute_force(spark, monkeypatch):
    # "▁" stands for a blank in pieces, so a text that holds it isn't given back.
    texts = [t for t in ODD_TEXTS if t != "x " * 3000] + ["a▁b", "<|endoftext|> <s> </s>", "naïve  café\t\t— ok", "x" * 90, "\0\x7f", " lead", "日本語" * 9]
    texts += [" ".join(random.Random(i).choices("the cat sat unbelievably on Anna's 1234 mat , .".split(), k=40)) for i in range(25)]
    monkeypatch.setattr(token_links, "_LARGE_GROUP", 6)
    rows = link_tokens(documents(spark, texts).repartition(3), *tokenizer_files()).collect()
    assert sorted(map(tuple, rows)) == list(by_hand(texts))


def test_long_and_repeated_rows(spark):
    texts = ["a b " * 20_000, prose(1, 5000), prose(1, 5000)]
    df = documents(spark, texts)
    rows = sorted(map(tuple, link_tokens(df.union(df), *tokenizer_files()).collect()))
    assert len(rows) == 6 and rows[::2] == rows[1::2] and rows[2][1:] == rows[4][1:]
    assert all(r[4] > 0 and r[6] >= 2 * r[4] for r in rows)


def test_empty_table(spark):
    assert link_tokens(documents(spark, ["x"]).limit(0), *tokenizer_files()).count() == 0


def test_bitmaps_give_back_their_places():
    rng = np.random.default_rng(1)
    for size in (1, 9, 3000):
        sets = [np.sort(rng.permutation(size)[: rng.integers(1, size + 1)]) for _ in range(20)] + [np.array([size - 1])]
        rows, places = unpack_places(pack_places(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), size))
        for k, want in enumerate(sets):
            assert (np.sort(places[rows == k]) == want).all()
