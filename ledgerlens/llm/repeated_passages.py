"""Remove passages of at least a given length that occur earlier in the corpus.

Every window of that length is filed under the smallest hash of the short
strings in it, its anchor, so equal windows meet under the same anchor.
Windows in a row with one anchor form an excerpt. Places of excerpts travel
first, without text; equal ones are combined by checksum to their first place.
Where excerpts under one anchor differ, their bytes are fetched, laid end to end
and sorted as a suffix array. Its Burrows-Wheeler transform then gives the common
prefixes in increasing order: intervals of suffixes are extended backwards,
breadth first, and each new interval end fixes one value. That stops at the
window's length; suffixes with no value between them share at least that much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed, unpacked
from ledgerlens.llm.scratch import keep
from ledgerlens.llm.word_hashes import chunks, mix, powers
from ledgerlens.sources.sizing import MAX_BROADCAST_BYTES, broadcast_if_bounded

ADDED = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
GRAM = 32
# Excerpts sorted together in one task, about.
EXCERPTS_PER_TASK = 5_000

_RAW = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
# Low bits that hold a place; no text is longer than 2**31 bytes.
_PLACE = np.uint64((1 << 32) - 1)


def excerpts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text number, start, stop, anchor's place, anchor, checksum) of every run of windows with one anchor."""
    none = (np.zeros(0, np.int64),) * 6
    if len(data) < length:
        return none
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RAW[data] * up[:-1], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(sums) - GRAM])
    # Smallest hash with its place, leftmost on ties, over the window's grams.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.arange(len(least))
    text = np.searchsorted(offsets, first, "right") - 1
    whole = first + length <= offsets[text + 1]
    first, text, at = first[whole], text[whole], (least[whole] & _PLACE).astype(np.int64)
    if not len(first):
        return none
    new = np.ones(len(first), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    start, stop = first[begin], first[np.append(begin[1:], len(first)) - 1] + length
    mark = mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
    return text[begin], start, stop, at[begin], grams[at[begin]].view(np.int64), mark.view(np.int64)


def _anchors(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(excerpts(data, offsets, length)[4])], ["anchor"])

    return read


def _places(length: int):
    """Excerpts of each document without their bytes; places count from the document's start."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, offsets in chunks(batch.column("text")):
                text, start, stop, at, anchor, mark = excerpts(data, offsets, length)
                owner, zero = pa.array(number + text), offsets[text]
                columns = [batch.column("doc_id").take(owner), batch.column("key").take(owner)]
                columns += [pa.array(x) for x in (start - zero, stop - zero, at - zero, anchor, mark)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "start", "stop", "at", "anchor", "mark"])

    return read


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``wanted`` excerpts of each text, with their bytes."""
    for batch in batches:
        for number, data, offsets in chunks(batch.column("text")):
            lists = batch.column("wanted").slice(number, len(offsets) - 1)
            items = pa.Table.from_struct_array(lists.flatten())
            count = lists.value_lengths().to_numpy()
            zero = np.repeat(offsets[:-1], count)
            items = items.append_column("key", batch.column("key").take(pa.array(number + np.repeat(np.arange(len(count)), count))))
            for low in range(0, len(items), EXCERPTS_PER_TASK):
                some = items.slice(low, EXCERPTS_PER_TASK)
                size = some["stop"].to_numpy() - some["start"].to_numpy()
                ends = np.concatenate([[0], np.cumsum(size)])
                begin = some["start"].to_numpy() + zero[low : low + len(some)]
                body = data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
                body = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(body)])
                yield from some.append_column("body", body).combine_chunks().to_batches()


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and each one's place in it, by doubling the length compared."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    # As many symbols as fit in one number are compared at once to begin with.
    bits = int(rank.max() + 1).bit_length()
    width = 62 // bits
    several = np.zeros_like(rank)
    for k in range(width):
        several <<= bits
        several[: len(rank) - k] += rank[k:] + 1
    rank = np.unique(several, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        both = rank * (len(rank) + 1) + after
        order = np.argsort(both)
        step = np.concatenate([[0], np.cumsum(both[order[1:]] != both[order[:-1]])])
        rank[order] = step
        if step[-1] == len(rank) - 1:
            return order, rank
        width *= 2


def shared_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in sorted order, group number of each): a group shares its first ``length`` symbols.

    Negative symbols separate strings; each must occur once.
    """
    order, rank = suffix_order(symbols)
    size = len(order)
    before = symbols[order - 1]  # the transform
    step_back = rank[order - 1]
    # Side by side and preceded by one symbol, suffixes stay side by side one step back: they move as one run.
    runs = np.append(np.flatnonzero(np.append(True, before[1:] != before[:-1])), size)
    run_at = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    ends = np.zeros(size + 1, bool)  # where a common prefix shorter than asked is known
    ends[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        first = run_at[low]
        count = run_at[high - 1] - first + 1
        plain = count == 1
        one_low, one_high = step_back[low[plain]], step_back[high[plain] - 1] + 1
        low, high, first, count = low[~plain], high[~plain], first[~plain], count[~plain]
        interval = np.repeat(np.arange(len(low)), count)
        run = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(interval))
        begin, end = np.maximum(runs[run], low[interval]), np.minimum(runs[run + 1], high[interval])
        # Runs of one symbol in one interval are neighbours one step back.
        turn = np.argsort(interval * size + step_back[begin])
        begin, end, interval = begin[turn], end[turn], interval[turn]
        new = np.ones(len(begin) + 1, bool)
        new[1:-1] = (interval[1:] != interval[:-1]) | (before[begin[1:]] != before[begin[:-1]])
        cut = np.flatnonzero(new)
        low = np.append(one_low, step_back[begin[cut[:-1]]])
        high = np.append(one_high, step_back[end[cut[1:] - 1] - 1] + 1)
        fresh = ~ends[high]
        low, high = low[fresh], high[fresh]
        ends[high] = True
        if not len(low):
            break
    return order, np.cumsum(ends[:-1])


def _later_windows(length: int):
    """Per lot of different excerpts: (key, start, stop) of what an earlier excerpt holds too."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("key", "ascending"), ("begin", "ascending")], null_placement="at_start")
        # Repeated rows send the same excerpt more than once.
        key, place = table["key"].to_numpy(), table["begin"].to_numpy()
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (place[1:] != place[:-1])
        table = table.filter(pa.array(new))
        body = table["body"].combine_chunks()
        sizes = np.diff(np.frombuffer(body.buffers()[1], np.int32)[body.offset : body.offset + len(body) + 1]).astype(np.int64) + 1
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        symbols = -1 - owner
        inside = np.ones(len(owner), bool)
        inside[begin + sizes - 1] = False
        symbols[inside] = np.frombuffer(b"".join(body.to_pylist()), np.uint8)
        order, group = shared_prefix_groups(symbols, length)
        whole = order - begin[owner[order]] + length < sizes[owner[order]]
        order, group = order[whole], group[whole]
        turn = np.lexsort((order, group))  # excerpts lie in corpus order, so the first of a group is the earliest
        order, group = order[turn], group[turn]
        later = np.sort(order[1:][group[1:] == group[:-1]])
        run = np.flatnonzero(np.diff(later, prepend=-2) != 1)
        first, last = later[run], later[np.append(run[1:], len(later)) - 1] if len(later) else later
        start = table["begin"].to_numpy()[owner[first]] + first - begin[owner[first]]
        return pa.table({"key": table["key"].take(pa.array(owner[first])), "start": start, "stop": start + last - first + length})

    return find


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, which may overlap."""
    rows = []
    for text, cuts in zip(texts, spans):
        data, kept, removed, runs, end = text.as_py().encode(), [], 0, 0, -1
        for cut in sorted((c["start"], c["stop"]) for c in cuts.as_py() or ()):
            if cut[0] > end:
                kept.append(data[max(end, 0) : cut[0]])
                runs, removed, end = runs + 1, removed + cut[1] - cut[0], cut[1]
            elif cut[1] > end:
                removed, end = removed + cut[1] - end, cut[1]
        rows.append({"n_removed": removed, "n_spans": runs, "kept_bytes": b"".join([*kept, data[max(end, 0) :]])})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_bytes", pa.binary())]))


def remove_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``kept_bytes``: the text's UTF-8 bytes without those in a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Strings are judged on the input and never cross documents. Also adds
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed). Null counts as
    empty. Rows that repeat id and text count as one document; a null id comes first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = packed(docs, doc_id=F.col(id_col), text=text, key=F.xxhash64(F.col(id_col), text))
    plain = docs.select("doc_id", "key", "text").where(F.octet_length("text") >= length)
    shared = plain.mapInArrow(_anchors(length), "anchor long").groupBy("anchor").count().where("count > 1")
    shared = keep(shared.select("anchor"), "shared-anchors")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = plain.mapInArrow(_places(length), f"doc_id {kind}, key long, start long, stop long, at long, anchor long, mark long")
    found = keep(found.join(broadcast_if_bounded(shared, shared.count(), 64), "anchor"), "excerpt-places")

    member = F.struct("doc_id", "key", "start", "stop", "at")
    classes = keep(found.groupBy("anchor", "mark").agg(F.min(member).alias("first"), F.max(member).alias("last")), "excerpt-classes")
    # All but the first of equal excerpts are repeated as a whole.
    several = classes.where("first != last").select("anchor", "mark", F.struct("first.doc_id", "first.key", "first.start").alias("first"))
    copies = found.join(several, ["anchor", "mark"]).where(F.struct("doc_id", "key", "start") > F.col("first"))
    spans = copies.select("key", "start", "stop").unionByName(_partly_repeated(plain, classes, length, kind))
    # One document's spans: as many at most as its own length allows.
    spans = keep(spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeated-spans")
    cut = F.arrow_udf(_cut, "struct<n_removed: long, n_spans: long, kept_bytes: binary>")
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = _with_side(docs.select("row", "key"), spans, "left").select("row", F.octet_length(text).cast("long").alias("n_bytes"), cut(text, "spans").alias("cut"))
    return unpacked(rows.select("row", "n_bytes", "cut.*"), *ADDED)


def _with_side(texts: DataFrame, side: DataFrame, how: str) -> DataFrame:
    """Join by ``key``; where the side's keys are few enough to broadcast, texts without a partner are not shuffled."""
    rows = side.count()
    if rows * 64 > MAX_BROADCAST_BYTES:
        return texts.join(side, "key", how)
    keys = F.broadcast(side.select("key"))
    found = texts.join(keys, "key", "left_semi").join(side, "key")
    if how == "inner":
        return found
    return found.unionByName(texts.join(keys, "key", "left_anti"), allowMissingColumns=True)


def _partly_repeated(plain: DataFrame, classes: DataFrame, length: int, kind: str) -> DataFrame:
    """(key, start, stop) of what different excerpts under one anchor share with an earlier one.

    Excerpts under a busy anchor are cut in two: a window holds at least
    ``side`` bytes before its anchor or behind it, and is filed under these as well.
    """
    side = (length - GRAM) // 2
    anchors = classes.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > EXCERPTS_PER_TASK).alias("busy"))
    anchors = keep(anchors, "split-anchors")
    differing = classes.select("anchor", "first.*").join(broadcast_if_bounded(anchors, anchors.count(), 64), "anchor")
    names = ("anchor", "busy", "doc_id", "start", "stop", "at")
    wanted = keep(differing.groupBy("key").agg(F.collect_list(F.struct(*names)).alias("wanted")), "wanted-excerpts")
    schema = f"anchor long, busy boolean, doc_id {kind}, start long, stop long, at long, key long, body binary"
    texts = _with_side(plain.select("key", "text"), wanted, "inner")
    sent = texts.mapInArrow(_with_bytes, schema)

    part = lambda low, size, about: F.struct(
        (F.col("start") + low).alias("begin"), F.substring("body", (low + 1).cast("int"), size.cast("int")).alias("body"), about.alias("about")
    )
    at, zero = F.col("at") - F.col("start"), F.lit(0).cast("long")
    whole = F.col("stop") - F.col("start")
    near = lambda low: F.xxhash64(F.substring("body", (low + 1).cast("int"), F.lit(GRAM + side)))
    before = part(zero, at - side + length, near(at - side))
    behind = part(F.greatest(zero, at - side + 1), whole, near(at))
    halves = F.filter(F.array(before, behind), lambda x: F.octet_length(x["body"]) >= length)
    parts = F.explode(F.when(F.col("busy"), halves).otherwise(F.array(part(zero, whole, zero)))).alias("part")
    lots = (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) // EXCERPTS_PER_TASK + 1
    dealt = sent.select("anchor", "doc_id", "key", parts).select("anchor", "doc_id", "key", "part.*")
    dealt = dealt.select("doc_id", "key", "begin", "body", F.pmod(F.xxhash64("anchor", "about"), F.lit(lots)).alias("lot"))
    return dealt.groupBy("lot").applyInArrow(_later_windows(length), "key long, start long, stop long")
