"""Byte-pair encoding of whole texts, merging all words of a batch together.

The different words are laid out in one row of symbols. An index holds, for
every pair that has a merge rank, all positions where it stands. Ranks are
applied from the lowest up, each at all its positions at once; a merge touches
only the lists of the pairs next to it, so no word is scanned again.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.word_hashes import distinct

# Texts are encoded together until they hold this many different pieces between blanks.
PIECES_TOGETHER = 200_000
# Tokens laid out, and turned back into text, together; each takes some 25 bytes meanwhile.
TOKENS_TOGETHER = 1_000_000


def _byte_letters() -> list[str]:
    """A printable letter for each byte: itself where printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _runs(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _together(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of consecutive texts with up to TOKENS_TOGETHER tokens in all; a longer text is alone."""
    ends, first = np.cumsum(np.append(0, sizes)), 0
    while first < len(sizes):
        last = int(np.searchsorted(ends, ends[first] + TOKENS_TOGETHER, "right")) - 1
        yield first, (last := max(first + 1, last))
        first = last


class WordPairEncoder:
    """Encodes and decodes by a tokenizer file with word-end marks."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        ids = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.gap = max(ids.values()) + 1  # a symbol between words, in no pair
        tokens = [""] * self.gap
        for token, i in ids.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_string())
        letters, end = _byte_letters(), model["end_of_word_suffix"]
        self.inner = np.array([ids[x] for x in letters])
        self.final = np.array([ids[x + end] for x in letters])
        self.pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        left, right, merged = self.pairs.T
        keys = left * (self.gap + 1) + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        # A token that can arise in two ways may have merges that go before the later one.
        lowest = np.full(self.gap, len(keys))
        np.minimum.at(lowest, left, np.arange(len(keys)))
        np.minimum.at(lowest, right, np.arange(len(keys)))
        self.early = lowest[merged] < np.arange(len(keys))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall

    def words(self, text: str) -> list[str]:
        """The words of a text after normalisation; added tokens in it stay whole."""
        found = []
        for piece in self.split_added.split(text) if "<|" in text else [text]:
            if piece in self.added:
                found.append(piece)
            else:
                piece = unicodedata.normalize("NFC", piece)
                # Letter by letter where a sigma's form would depend on its place.
                found += self.find_words("".join(map(str.lower, piece)) if "Σ" in piece else piece.lower())
        return found

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where it has none."""
        key = left * (self.gap + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and how many each word has."""
        plain = [" " if w in self.added else w for w in words]
        data = np.frombuffer("".join(plain).encode(), np.uint8)
        sizes = np.fromiter((len(w.encode()) for w in plain), np.int64, len(words))
        gaps = np.cumsum(sizes + 1)  # one before the first word and one after each
        symbols = np.full(len(data) + len(words) + 1, self.gap, np.int64)
        symbols[_runs(sizes, gaps - sizes)] = self.inner[data]
        symbols[gaps - 1] = self.final[data[np.cumsum(sizes) - 1]]
        for k, w in enumerate(words):
            if w in self.added:
                symbols[gaps[k] - 1] = self.added[w]
        follow, ahead = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        # The index: per rank the positions of its pair, first those of the letters.
        found = self.rank(symbols[:-1], symbols[1:])
        order = np.argsort(found, kind="stable")[np.count_nonzero(found < 0) :]
        ranks, first = np.unique(found[order], return_index=True)
        places = defaultdict(list, zip(ranks.tolist(), ([part] for part in np.split(order, first[1:]))))
        new: dict[int, list[int]] = defaultdict(list)
        active = ranks.tolist()  # ascending, so a heap

        while active:
            rank = heapq.heappop(active)
            here = distinct(np.concatenate([*places.pop(rank, ()), np.array(new.pop(rank, ()), np.int64)]))
            left, right, merged = self.pairs[rank].tolist()
            # An earlier merge may have taken one of the two.
            here = here[(symbols[here] == left) & (symbols[follow[here]] == right)]
            if left == right and len(here) > 1:  # of overlapping pairs, every other one from the left
                linked = np.append(False, follow[here[:-1]] == here[1:])
                at = np.arange(len(here))
                here = here[(at - np.maximum.accumulate(np.where(linked, 0, at))) % 2 == 0]
            if self.early[rank] and len(here) > 1:
                here, later = self.until_lower(rank, merged, here, symbols, follow, ahead, gaps)
                if len(later):
                    places[rank].append(later)
                    heapq.heappush(active, rank)
            if not len(here):
                continue
            second = follow[here]
            after = follow[second]
            symbols[here], symbols[second] = merged, -1
            follow[here], ahead[after] = after, here
            at = np.concatenate([here, ahead[here]])
            pair = self.rank(symbols[at], symbols[follow[at]])
            known = pair >= 0
            for k, place in zip(pair[known].tolist(), at[known].tolist()):
                if k not in new:
                    if k not in places:
                        heapq.heappush(active, k)
                new[k].append(place)
        left = symbols >= 0
        tokens = symbols[left & (symbols != self.gap)]
        ends = np.cumsum(left)[gaps]
        return tokens, np.diff(ends, prepend=1) - 1

    def until_lower(self, rank, merged, here, symbols, follow, ahead, gaps) -> tuple[np.ndarray, np.ndarray]:
        """Split positions: those to merge now, and those in a word where a merge before them makes a pair of lower rank."""
        before, after = symbols[ahead[here]], follow[follow[here]]
        before[1:][after[:-1] == here[1:]] = merged
        same = np.full(len(here), merged)
        made = np.stack([self.rank(before, same), self.rank(same, symbols[after])])
        lower = ((made >= 0) & (made < rank)).any(0)
        if not lower.any():
            return here, here[:0]
        word = np.searchsorted(gaps, here)
        seen = np.cumsum(lower) - lower  # in earlier positions
        start = np.searchsorted(word, word)
        wait = seen > seen[start]
        return here[~wait], here[wait]

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces of text in a row, and how many each piece has."""
        numbers, word, sizes = defaultdict(count().__next__), [], []
        for piece in pieces:
            words = self.words(piece)
            word += map(numbers.__getitem__, words)
            sizes.append(len(words))
        tokens, length = self.merge(list(numbers))
        word = np.array(word, np.int64)
        before = np.append(0, np.cumsum(length[word]))
        return tokens[_runs(length[word], (np.cumsum(length) - length)[word])], np.diff(before[np.append(0, np.cumsum(sizes, dtype=np.int64))])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(tokens in a row, how many each text has) of consecutive texts, few texts at a time. Null counts as empty.

        No word reaches across a blank, so each different piece between blanks is read once.
        """
        numbers, found = defaultdict(count().__next__), []

        def tokens() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids, sizes = self.pieces(list(numbers))
            ids, starts = ids.astype(np.int32), np.cumsum(sizes) - sizes
            lengths = np.array([sizes[p].sum() for p in found], np.int64)
            for first, last in _together(lengths):
                yield np.concatenate([ids[_runs(sizes[p], starts[p])] for p in found[first:last]]), lengths[first:last]

        for text in texts:
            pieces = (text.as_py() or "").replace("\n", " ").split(" ")
            found.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
            if len(numbers) > PIECES_TOGETHER:
                yield from tokens()
                numbers, found = defaultdict(count().__next__), []
        yield from tokens()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row joined by blanks, few rows at a time."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        texts = [pa.array([], pa.string())]
        for first, last in _together(sizes):
            tokens = self.tokens.take(ids.slice(first, last - first).flatten())
            ends = pa.array(np.cumsum(np.append(0, sizes[first:last])), pa.int32())
            texts.append(pc.binary_join(pa.ListArray.from_arrays(ends, tokens), pa.scalar(" ", pa.large_string())).cast(pa.string()))
        return pa.concat_arrays(texts)


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordPairEncoder:
    return WordPairEncoder(spec)


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Each text's tokens as a list."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, sizes)), pa.int32()), pa.array(ids))


def token_ids(spec: str):
    """A column function from text to token ids, by the text of a tokenizer file. Null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_lists(*part) for part in _encoder(spec).encode(texts))])

    return encode


def token_text(spec: str):
    """A column function from token ids back to text: the tokens joined by blanks. Null counts as none."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _encoder(spec).decode(ids)

    return decode


def replace_text(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded`` in place of the text. Null counts as empty.

    Rows are passed on a few at a time, so a task's memory depends neither on
    how many rows come together nor on how long their texts are in all.
    """
    others = [f for f in docs.schema if f.name != text_col]
    names = [f.name for f in others]
    schema = T.StructType(others).add("token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", T.IntegerType()).add("decoded", T.StringType())
    return docs.select(*names, text_col).mapInArrow(_replaced(spec, names), schema)


def _replaced(spec: str, names: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids, sizes in _encoder(spec).encode(batch.column(len(names))):
                lists = _lists(ids, sizes)
                others = batch.slice(first, len(sizes)).columns[: len(names)]
                columns = [*others, lists, pa.array(sizes, pa.int32()), _encoder(spec).decode(lists)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "token_ids", "n_tokens", "decoded"])
                first += len(sizes)

    return encode
