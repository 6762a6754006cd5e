"""Align the tokens of two tokenizers over a corpus, and score each alignment by how common it is.

Where tokens of both end at the same byte, the text is cut into groups; tokens
of one group are linked. An inverted index tells which documents hold which
pair of linked token ids: for every pair a compressed bitmap over the documents
of a stretch of the corpus, and further bitmaps, one for each binary digit, for
how many more links than one a document has. Counting bits over all stretches
gives how many documents hold a pair, and following the bitmaps back gives each
document the scores of its links, so texts are tokenized once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import keep
from ledgerlens.sources.sizing import broadcast_if_bounded

COUNTED = ("n_a", "n_b", "n_groups", "n_links")

# How byte-level tokenizers split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts aligned at once, and those whose pairs share bitmaps, up to about this many bytes.
_CHUNK, _STRETCH = 1 << 20, 1 << 23
# A document's place in its stretch takes so many bits.
_PLACE = 15
# In groups with more links than this, equal tokens are combined before they are linked.
_LARGE_GROUP = 1 << 12

Encode = Callable[[list[str]], list[list[int]]]


# Byte-level vocabularies write printable bytes as themselves, the rest as characters from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _PLAIN)}
_BYTES = {c: b for b, c in BYTE_CHARACTERS.items()}


def byte_tokenizer(spec: str) -> tuple[Encode, list[bytes]]:
    """Encode texts by a byte-level vocabulary whose ids follow the order of its merges; and the bytes of each id."""
    import tiktoken

    vocabulary = json.loads(spec)["model"]["vocab"]
    special = {t["id"] for t in json.loads(spec)["added_tokens"]}
    ranks = {bytes(_BYTES[c] for c in token): k for token, k in vocabulary.items() if k not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    coder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [coder.encode_ordinary(" " + text) for text in texts], tokens


def piece_tokenizer(model: bytes) -> tuple[Encode, list[bytes]]:
    """Encode texts by a piece model that puts a blank before each text; and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_proto=model)

    def read(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    tokens = [b"" if coder.is_control(k) or coder.is_unknown(k) else read(coder.id_to_piece(k)) for k in range(coder.get_piece_size())]
    return lambda texts: coder.encode(texts, num_threads=1), tokens


class _Tokenizers:
    """Both tokenizers, with each id's bytes and how it is written."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        (encode_a, tokens_a), (encode_b, tokens_b) = byte_tokenizer(byte_spec), piece_tokenizer(piece_model)
        self.encode = encode_a, encode_b
        self.tokens = [pa.array(t, pa.large_binary()) for t in (tokens_a, tokens_b)]
        self.sizes = [np.array([len(x) for x in t]) for t in (tokens_a, tokens_b)]
        # Each id in decimal with either mark that can follow it: inside a group, or at the end of its side.
        self.written = pa.array([f"{k}{mark}" for t, marks in ((tokens_a, ",|"), (tokens_b, ",;")) for k in range(len(t)) for mark in marks], pa.large_binary())
        self.first_b = 2 * len(tokens_a)


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_spec: str, piece_model: bytes) -> _Tokenizers:
    return _Tokenizers(byte_spec, piece_model)


def _buffer(found: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where each string begins (one more at the end), and all strings end to end."""
    offsets, data = found.buffers()[1:]
    return np.frombuffer(offsets, np.int64)[: len(found) + 1], memoryview(data).cast("B") if data else memoryview(b"")


def _encoded(texts: list[str], both: _Tokenizers) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Which texts both tokenizers give back unchanged, with a blank before them; of those, the ids end to end and how many each text has."""
    whole = [(" " + text).encode() for text in texts]
    good = np.array([text != "" for text in texts], bool)
    ids, counts = [], []
    for encode, tokens in zip(both.encode, both.tokens):
        lists = encode(texts)
        counts.append(np.array([len(x) for x in lists], np.int64))
        ids.append(np.fromiter((i for x in lists for i in x), np.int32, counts[-1].sum()))
        starts, data = _buffer(tokens.take(pa.array(ids[-1])))
        ends = starts[np.cumsum(np.append(0, counts[-1]))]
        good &= [data[a:b] == text for a, b, text in zip(ends[:-1], ends[1:], whole)]
    return np.flatnonzero(good), [i[np.repeat(good, n)] for i, n in zip(ids, counts)], [n[good] for n in counts]


def _pair_links(ids: list[np.ndarray], cuts: list[np.ndarray], place: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """(pair and document in one number, links) of every pair that a document holds, in ascending order."""
    number = lambda a, b, doc: ((a.astype(np.int64) * pieces + b) << _PLACE) | doc
    count_a, count_b = np.diff(cuts[0]), np.diff(cuts[1])
    links = count_a * count_b
    at = np.flatnonzero(links <= _LARGE_GROUP)
    n = links[at]
    turn, wide = _counted(np.zeros(len(at), np.int64), n), np.repeat(count_b[at], n)
    a, b = np.repeat(cuts[0][at], n) + turn // wide, np.repeat(cuts[1][at], n) + turn % wide
    found = np.sort(number(ids[0][a], ids[1][b], np.repeat(place[at], n)))
    first = np.flatnonzero(np.diff(found, prepend=-1))
    each, times = [found[first]], [np.diff(np.append(first, len(found)))]
    for g in np.flatnonzero(links > _LARGE_GROUP):
        (x, nx), (y, ny) = (np.unique(i[c[g] : c[g + 1]], return_counts=True) for i, c in zip(ids, cuts))
        each.append(number(np.repeat(x, len(y)), np.tile(y, len(x)), place[g]))
        times.append(np.outer(nx, ny).ravel())
    if len(each) == 1:
        return each[0], times[0]
    every, back = np.unique(np.concatenate(each), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, back, np.concatenate(times))
    return every, total


def _counted(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each ``low``, so many whole numbers from it on, all in a row."""
    return np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())


def align(texts: list[str], both: _Tokenizers, first_place: int = 0):
    """Counts (one row each) and digest of each text; the pairs that the texts hold, and how many links each has."""
    some, ids, counts = _encoded(texts, both)
    stats, digests = np.zeros((len(COUNTED), len(texts)), np.int64), [""] * len(texts)
    if not len(some):
        return stats, digests, np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = [np.cumsum(size[i]) for size, i in zip(both.sizes, ids)]
    last = []  # tokens that end where one of the other side does
    for own, other in (ends, ends[::-1]):
        marked = np.zeros(own[-1] + 1, bool)
        marked[other] = True
        last.append(marked[own])
    cuts = [np.append(0, np.flatnonzero(x) + 1) for x in last]
    widths = [np.diff(c) for c in cuts]
    text_ends = np.cumsum(counts[0])
    owner = np.searchsorted(text_ends, cuts[0][:-1], "right")
    stats[:, some] = [*counts, np.bincount(owner), np.bincount(owner, widths[0] * widths[1])]

    # Written in turn: a group's ids of one side, then those of the other.
    spelled = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    spelled[np.arange(len(ids[0])) + np.repeat(cuts[1][:-1], widths[0])] = 2 * ids[0] + last[0]
    spelled[np.arange(len(ids[1])) + np.repeat(cuts[0][1:], widths[1])] = both.first_b + 2 * ids[1] + last[1]
    starts, data = _buffer(both.written.take(pa.array(spelled)))
    ends = starts[np.append(0, text_ends + np.cumsum(counts[1]))]
    for k, start, stop in zip(some, ends[:-1], ends[1:]):
        digests[k] = hashlib.sha256(data[start : stop - 1]).hexdigest()
    return stats, digests, *_pair_links(ids, cuts, first_place + some[owner], len(both.sizes[1]))


def pack_places(places: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """A bitmap over ``size`` documents for each run of places.

    Its first byte is 1 if the bits themselves follow, and 0 if the places do,
    at two bytes each, where that is shorter.
    """
    counts, width = np.diff(starts), -(-size // 8)
    full = 2 * counts >= width
    ends = np.append(0, np.cumsum(np.where(full, width, 2 * counts) + 1))
    data = np.zeros(ends[-1], np.uint8)
    data[ends[:-1]] = full
    in_full, base = np.repeat(full, counts), np.repeat(ends[:-1] + 1, counts)
    at = base + 2 * (np.arange(len(places)) - np.repeat(starts[:-1], counts))
    data[at[~in_full]], data[at[~in_full] + 1] = places[~in_full] & 255, places[~in_full] >> 8
    # A document occurs once in a run, so adding its bit sets it.
    np.add.at(data, base[in_full] + places[in_full] // 8, (1 << places[in_full] % 8).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def unpack_places(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every document that is set."""
    starts, data = _buffer(bitmaps.cast(pa.large_binary()))
    data, begin, size = np.frombuffer(data, np.uint8), starts[:-1] + 1, np.diff(starts) - 1
    full = data[starts[:-1]] == 1
    at = _counted(begin[~full], size[~full])
    rows, places = np.repeat(np.flatnonzero(~full), size[~full] // 2), data[at[::2]] + 256 * data[at[1::2]].astype(np.int64)
    at = _counted(begin[full], size[full])
    byte, bit = np.nonzero(np.unpackbits(data[at][:, None], axis=1, bitorder="little"))
    owner = np.repeat(np.flatnonzero(full), size[full])[byte]
    return np.append(rows, owner), np.append(places, 8 * (at[byte] - begin[owner]) + bit)


_INDEX = {"stretch": pa.int64(), "place": pa.int64()} | dict.fromkeys(COUNTED, pa.int64()) | {"groups_sha256": pa.string()}
_INDEX |= dict.fromkeys(("a", "b", "digit"), pa.int32()) | {"bits": pa.binary()}


def _indexed(byte_spec: str, piece_model: bytes):
    """For each stretch of documents, a row for each document and one for each bitmap of a pair."""

    def record(rows: int, ids: pa.Array, columns: dict) -> pa.RecordBatch:
        own = [pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind) for name, kind in _INDEX.items()]
        return pa.RecordBatch.from_arrays([ids, *own], ["doc_id", *_INDEX])

    def bitmaps(stretch: int, size: int, held: list, pieces: int, id_kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        pairs, links = (np.concatenate([h[k] for h in held]) for k in (0, 1))
        order = np.argsort(pairs, kind="stable")
        pairs, further = pairs[order], links[order] - 1
        for digit in range(int(further.max(initial=0)).bit_length() + 1):
            # Digit 0 has every document with the pair, the others those whose further links have that binary digit.
            set_ = pairs if digit == 0 else pairs[further >> (digit - 1) & 1 == 1]
            pair = set_ >> _PLACE
            starts = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
            a, b = np.divmod(pair[starts[:-1]], pieces)
            bits = pack_places(set_ & ((1 << _PLACE) - 1), starts, size)
            columns = {"stretch": np.full(len(a), stretch), "a": a, "b": b, "digit": np.full(len(a), digit), "bits": bits}
            yield record(len(a), pa.nulls(len(a), id_kind), columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_spec, piece_model)
        pieces = len(both.sizes[1])
        stretch, size, amount, held = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            # Texts taken together: up to so many bytes, a longer one alone.
            weight = np.cumsum([len(t) for t in texts]) // _CHUNK
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(weight)) + 1):
                for first in range(0, len(part), 1 << _PLACE - 2):
                    some = part[first : first + (1 << _PLACE - 2)]
                    if held and (amount > _STRETCH or size + len(some) > 1 << _PLACE):
                        yield from bitmaps(stretch, size, held, pieces, ids.type)
                        stretch, size, amount, held = stretch + 1, 0, 0, []
                    stats, digests, *links = align([texts[k] for k in some], both, size)
                    columns = {"stretch": np.full(len(some), stretch), "place": np.arange(size, size + len(some)), "groups_sha256": digests}
                    yield record(len(some), ids.take(pa.array(some)), columns | dict(zip(COUNTED, stats)))
                    held.append(links)
                    size, amount = size + len(some), amount + sum(len(texts[k]) for k in some)
        if held:
            yield from bitmaps(stretch, size, held, pieces, ids.type)

    return read


def _scores(table: pa.Table) -> pa.Table:
    """Per stretch: its documents, each with the sum of its links' scores and how many of them are the best of their token."""
    docs, index = table.filter(table["a"].is_null()).sort_by("place"), table.filter(table["a"].is_valid()).combine_chunks()
    size = len(docs)
    added = {"n_best": np.zeros(size), "count_sum": np.zeros(size)}
    if len(index):
        rows, places = unpack_places(index["bits"].combine_chunks())
        worth = 1 << np.maximum(index["digit"].to_numpy().astype(np.int64) - 1, 0)
        count, best = index["count"].to_numpy(), index["best"].to_numpy()
        added = {"n_best": np.bincount(places, (worth * best)[rows], size), "count_sum": np.bincount(places, (worth * count)[rows], size)}
    return pa.table({c: docs[c] for c in ("doc_id", *COUNTED)} | {c: v.astype(np.int64) for c, v in added.items()} | {"groups_sha256": docs["groups_sha256"]})


def link_tokens(docs: DataFrame, byte_spec: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    ``byte_spec`` is the text of a byte-level tokenizer's file, ``piece_model``
    a piece model; both read a text with a blank before it. The first four
    columns count tokens of either, groups and links. A pair of ids scores by
    how many documents of the corpus hold it linked: ``count_sum`` adds the
    scores of all links, ``n_best`` counts the links whose pair scores highest
    among those of its first id, ties included. The digest is of the groups as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer
    doesn't give back unchanged, have no tokens: zeros and an empty digest.
    Rows that repeat an id each count.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    counted = ", ".join(f"{c} long" for c in COUNTED)
    plain = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    index = plain.mapInArrow(
        _indexed(byte_spec, piece_model),
        f"doc_id {kind}, stretch long, place long, {counted}, groups_sha256 string, a int, b int, digit int, bits binary",
    )
    index = keep(index, "token-pair-index")
    listed, bits = index.where("a is null"), index.where("a is not null")
    is_full = F.substring("bits", 1, 1) == F.lit(b"\x01")
    documents = F.when(is_full, F.bitmap_count("bits") - 1).otherwise(F.expr("(octet_length(bits) - 1) div 2"))
    pairs = keep(bits.where("digit = 0").groupBy("a", "b").agg(F.sum(documents).alias("count")), "token-pairs")
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    pairs = keep(pairs.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "scored-token-pairs")
    scored = bits.join(broadcast_if_bounded(pairs, pairs.count(), 32), ["a", "b"]).select("stretch", "a", "digit", "bits", "count", "best")
    both = scored.unionByName(listed.drop("b", "digit", "bits"), allowMissingColumns=True)
    return both.groupBy("stretch").applyInArrow(_scores, f"doc_id {kind}, {counted}, n_best long, count_sum long, groups_sha256 string")
