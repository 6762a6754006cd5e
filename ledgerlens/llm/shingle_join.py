"""Documents that share most of their word shingles, found exactly.

Similar documents are put into small groups. A token-group matrix notes which
shingles occur in which group. How many of a document's shingles a group holds
bounds its similarity to every member, so only groups that could hold a match
are opened and compared text by text.

Four things keep this small without losing a link. Two sets this similar must
share one of their rarest shingles, so only those are indexed, a quarter of
all. Documents already linked inside groups count as one family, and only
shingles that occur in several families matter. Copies enter once. Every set
has a row of parity bits; how many differ bounds the overlap of two sets, so
texts are fetched only where that bound allows a match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed
from ledgerlens.llm.linking import link
from ledgerlens.llm.scratch import keep
from ledgerlens.llm.word_hashes import chunks, distinct, hash_words, mix
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.sizing import broadcast_if_bounded

WIDTH = 5
GROUP_SIZE = 1024
# Sets that ask in one opened group, dealt out to tasks by so many.
QUERIES_PER_LOT = 256
# Sizes in one part of a group differ by a factor of e to the power of 1 / SIZE_STEPS at most.
SIZE_STEPS = 10
# Shingles sorted behind all others, most frequent last. Any choice gives the same links.
FREQUENT_SHINGLES = 400_000
_WINDOW = 4_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's different shingles as sorted 64-bit hashes.

    A text of fewer than five words has its whole sequence as one shingle; one
    without words has none.
    """
    for _, data, offsets in chunks(texts):
        words, bounds = hash_words(data, offsets)
        rolled = [words]
        for k in range(1, WIDTH):
            rolled.append(rolled[-1][: max(0, len(words) - k)] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
        full = mix(rolled[-1])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WIDTH:
                yield distinct(full[a : b - WIDTH + 1])
            else:
                yield mix(rolled[b - a - 1][a : a + 1] + np.uint64(b - a)) if b > a else full[:0]


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found in several of the texts at hand, with their number."""

    def count(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(sets)
        every.sort()
        cuts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        times = np.diff(np.append(cuts, len(every)))
        often = times > 1
        return pa.RecordBatch.from_arrays([pa.array(every[cuts[often]].view(np.int64)), pa.array(times[often])], ["token", "texts"])

    held, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for tokens in shingle_sets(batch.column(0)):
            held.append(tokens)
            size += len(tokens)
            if size > _WINDOW:
                yield count(held)
                held, size = [np.zeros(0, np.uint64)], 0
    yield count(held)


def _parity(tokens: np.ndarray) -> bytes:
    """Two to four bits for each shingle; a bit tells whether an odd number of shingles fell on it."""
    width = 1 << max(3, (2 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def _set_features(frequent: np.ndarray, percent: int):
    """A column function from text to its set's size, checksum, parity bits, smallest and largest frequent hash and rarest shingles."""
    order = np.argsort(frequent)
    ordered = frequent[order]

    @F.arrow_udf("struct<n: long, mark: binary, bits: binary, least: long, most: long, rare: array<long>>")
    def features(texts: pa.Array) -> pa.Array:
        sizes, marks, bits, least, most, rare = [], [], [], [], [], []
        for tokens in shingle_sets(texts):
            n = len(tokens)
            sizes.append(n)
            marks.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
            bits.append(_parity(tokens))
            needed = n - -(-percent * n // 100) + 1 if n else 0
            place = np.minimum(np.searchsorted(ordered, tokens), max(0, len(ordered) - 1))
            common = ordered[place] == tokens if len(ordered) else np.zeros(n, bool)
            # Edits make shingles of their own; the frequent ones are what a text has in common with its likes.
            key = tokens[common] if common.any() else tokens
            least.append(int(key[:1].view(np.int64)[0]) if n else 0)
            most.append(int(key[-1:].view(np.int64)[0]) if n else 0)
            first = tokens[~common][:needed]
            if len(first) < needed:
                rest = np.argsort(-order[place[common]], kind="stable")[: needed - len(first)]
                first = np.concatenate([first, tokens[common][rest]])
            rare.append(first.view(np.int64))
        ends = np.cumsum([0, *map(len, rare)])
        rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
        columns = [pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(bits, pa.binary()), pa.array(least, pa.int64()), pa.array(most, pa.int64()), rare]
        return pa.StructArray.from_arrays(columns, ["n", "mark", "bits", "least", "most", "rare"])

    return features


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Parity bits as a shorter row would hold them."""
    return np.bitwise_xor.reduce(bits.reshape(*bits.shape[:-1], -1, width), axis=-2)


def _hopeful(percent: int, mutual: bool):
    """Per group: the rows whose parity bits allow a match with a row of the other side, or with any other if ``mutual``."""

    def check(table: pa.Table) -> pa.Table:
        sizes, asks = table["n"].to_numpy(), table["asks"].to_numpy()
        bits = [np.frombuffer(b, np.uint8) for b in table["bits"].to_pylist()]
        widths = np.array([len(b) for b in bits])
        every = np.arange(len(bits))
        queries, members = (every, every) if mutual else (every[asks], every[~asks])
        alike = [members[widths[members] == w] for w in np.unique(widths[members])]
        alike = [(m, np.stack([bits[i] for i in m])) for m in alike]
        stay = np.zeros(len(bits), bool)
        for q in queries:
            for m, rows in alike:
                size = sizes[m]
                if not (100 * np.minimum(size, sizes[q]) >= percent * np.maximum(size, sizes[q])).any():
                    continue
                width = min(widths[q], rows.shape[1])
                differ = np.bitwise_count(_folded(rows, width) ^ _folded(bits[q], width)).sum(axis=1, dtype=np.int64)
                both = (sizes[q] + size - differ) // 2
                near = m[(100 * both >= percent * (sizes[q] + size - both)) & (m != q)]
                stay[near] = True
                stay[q] |= len(near) > 0
        return table.filter(pa.array(stay)).select(["grp", "lot", "node", "asks"])

    return check


_COMPARED = "grp long, lot long, node long, asks boolean"


def _links(members: list[np.ndarray], queries: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each query, which members are similar enough."""
    sizes = np.array([len(m) for m in members])
    tokens = np.concatenate(members)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
    for q in queries:
        low, high = np.searchsorted(tokens, q), np.searchsorted(tokens, q, "right")
        times = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        both = np.bincount(owner[at], minlength=len(members))
        yield np.flatnonzero(100 * both >= percent * (sizes + len(q) - both))


def _families(percent: int):
    """Per group of texts: (node, the smallest node it is linked to inside the group)."""

    def combine(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = list(shingle_sets(table["text"]))
        near = list(_links(sets, sets, percent))
        family = nodes.copy()
        while True:
            lower = np.array([family[x].min() for x in near])
            if (lower == family).all():
                return pa.table({"node": nodes, "family": family})
            family = lower

    return combine


def _matches(percent: int):
    """Per opened group: (node, the first one that similar queries and members lead to), so no more rows than it has."""

    def compare(table: pa.Table) -> pa.Table:
        asks, nodes, sets = table["asks"].to_numpy(), table["node"].to_numpy(), list(shingle_sets(table["text"]))
        members, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        root = np.arange(len(nodes))
        if len(members):
            for q, found in zip(queries, _links([sets[i] for i in members], [sets[i] for i in queries], percent)):
                link(root, np.full(len(found), q), members[found])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return compare


def _in_lots(nodes: DataFrame) -> DataFrame:
    """Add ``grp`` and ``lots``: nodes with the same smallest hash, in random lots of about GROUP_SIZE."""
    sizes = nodes.groupBy("least").count().where("count > 1")
    sizes = keep(sizes.select("least", F.ceil(F.col("count") / GROUP_SIZE).alias("lots")), "group-sizes")
    nodes = nodes.join(broadcast_if_bounded(sizes, sizes.count(), 64), "least", "left")
    # No lots: alone with its smallest hash.
    return nodes.withColumn("grp", F.xxhash64("least", F.pmod(F.xxhash64("node"), F.coalesce("lots", F.lit(1)))))


def _texts_of(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """(node, text) of some nodes."""
    nodes = broadcast_if_bounded(nodes, nodes.count(), 64)
    return rows.join(nodes, rows.key == nodes.node).select("node", "text").dropDuplicates(["node"])


def _linked_inside(leaders: DataFrame, family: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """(node, family) after linking the leaders in each group. Where a smallest hash fills several groups, go on with one text for each family."""
    texts = None
    while True:
        inside = leaders.where("lots is not null").select("grp", F.lit(0).cast("long").alias("lot"), "node", F.lit(True).alias("asks"), "n", "bits")
        inside = keep(inside.groupBy("grp").applyInArrow(_hopeful(percent, True), _COMPARED), "hopeful-sets")
        if texts is None:
            again = leaders.where("lots > 1").select("node")
            texts = keep(_texts_of(inside.select("node").union(again).distinct(), rows), "grouped-texts")
        members = texts.join(broadcast_if_bounded(inside.select("grp", "node"), inside.count(), 64), "node")
        linked = keep(members.groupBy("grp").applyInArrow(_families(percent), "node long, family long"), "families")
        step = keep(linked.where("node != family").select(F.col("node").alias("family"), F.col("family").alias("next")), "merged-families")
        merged = step.count()
        step = broadcast_if_bounded(step, merged, 64)
        family = family.join(step, "family", "left")
        family = keep(family.select("node", F.coalesce("next", "family").alias("family")), "family-steps")
        if not merged:
            break
        leaders = leaders.where("lots > 1").select("node", "n", "least", "bits").join(step, F.col("node") == F.col("family"), "left_anti")
        leaders = keep(_in_lots(leaders), "leaders")
        if leaders.where("lots is not null").isEmpty():
            break
    return family


def similar_sets(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, key, n_shingles, component_id) for every document.

    Documents link when their shingle sets share at least ``percent`` in a
    hundred of their union. ``component_id`` is the smallest id that links
    lead to, the own one included. Null and wordless texts link with nothing.
    Rows that repeat an id are documents of their own; ``key`` tells rows with
    different ids or texts apart. Shingles and rows are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    frequent = rows.select("text").mapInArrow(_repeated_shingles, "token long, texts long")
    frequent = frequent.groupBy("token").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "token")
    frequent = frequent.limit(FREQUENT_SHINGLES).toArrow()["token"].to_numpy().view(np.uint64)
    sets = rows.select("doc_id", "key", _set_features(frequent, percent)("text").alias("set")).select("doc_id", "key", "set.*")
    sets = keep(sets, "shingle-sets")

    # Equal sets: one stands for all.
    same = sets.where("n > 0").groupBy("mark").agg(F.min("key").alias("node"), F.count("*").alias("rows")).where("rows > 1")
    same = keep(same.select("mark", "node"), "equal-sets")
    copies = sets.select("mark", "key").join(broadcast_if_bounded(same, same.count(), 96), "mark").select("key", "node").distinct()
    copies = keep(copies, "copied-sets")
    others = copies.where("key != node").select("key")
    first = sets.join(broadcast_if_bounded(others, others.count(), 64), "key", "left_anti")

    # The rarest shingles that several sets share, and the sets that have them.
    posts = first.select(F.col("key").alias("node"), "n", "least", F.explode("rare").alias("token"))
    shared = posts.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("token")
    shared = keep(shared, "shared-shingles")
    posts = keep(posts.join(broadcast_if_bounded(shared, shared.count(), 64), "token").distinct(), "postings")
    nodes = first.select(F.col("key").alias("node"), "n", "least", "most", "bits")
    nodes = keep(nodes.join(posts.select("node").distinct(), "node", "left_semi").distinct(), "contested-sets")

    # Link inside the groups, then the families so found by another hash: an edit seldom hits both.
    groups = keep(_in_lots(nodes.drop("most")), "groups")
    family = _linked_inside(groups, groups.select("node", F.col("node").alias("family")), rows, percent)
    leaders = nodes.select("node", "n", F.col("most").alias("least"), "bits").join(family.where("node = family").select("node"), "node")
    family = _linked_inside(keep(_in_lots(leaders), "leaders"), family, rows, percent)

    # The token-group matrix over shingles that occur in several families.
    # A group is opened by parts of like size: the closer the sizes, the more two sets must share.
    step = lambda size: F.floor(F.log(size) * SIZE_STEPS)
    groups = groups.select("node", "n", "grp", step(F.col("n")).alias("band")).withColumn("part", F.xxhash64("grp", "band"))
    posts = posts.select("token", "node").join(groups.join(family, "node"), "node")
    # Shingles that the same sets have, as those of one passage, count as one shingle with a weight.
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "node")).alias(f"mark{k}") for k in (0, 1)]
    counts = posts.groupBy("token", "family").agg(F.count("*").alias("count"), *marks).groupBy("token")
    marks = [F.bit_xor(m).alias(m) for m in ("mark0", "mark1")]
    split = counts.agg(F.max(F.struct("count", "family")).alias("main"), F.count("*").alias("k"), F.sum("count").alias("count"), *marks).where("k > 1")
    split = split.groupBy("count", "mark0", "mark1").agg(F.min(F.struct("token", "main.family")).alias("first"), F.count("*").alias("weight"))
    split = split.select("first.token", F.col("first.family").alias("main"), "weight")
    posts = keep(posts.join(split, "token"), "split-postings")
    matrix = posts.select("token", "grp", "part", F.col("band").alias("size_band")).distinct()
    spans = groups.groupBy("part").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    # A shingle is asked for by all but its main family. So of what two sets share, one of them asks for half at least.
    asked = posts.where("family != main").select("token", "weight", "node", "n", F.col("grp").alias("own"))
    fits = F.col("size_band").between(step(F.col("n") * percent / 100 - 1), step(F.col("n") * 100 / percent + 1))
    held = asked.join(matrix, "token").where((F.col("grp") != F.col("own")) & F.coalesce(fits, F.lit(True)))
    held = held.groupBy("node", "n", "part").agg(F.sum("weight").alias("held")).join(spans, "part")
    share = percent / 100
    low, high = F.greatest("low", F.col("n") * share), F.least("high", F.col("n") / share)
    # |a & b| is at most what the rarest shingles share plus all of the rest of the larger-prefixed set.
    need = lambda size, rest: share / (1 + share) * (F.col("n") + size) - share * rest
    opened = held.where(low <= high + 1).where(
        2 * F.col("held") + 2 >= F.least(need(low, F.greatest(F.col("n"), low)), need(high, F.greatest(F.col("n"), high)))
    )
    opened = keep(opened.select(F.col("part").alias("grp"), "node"), "opened-groups")

    # Open the groups: many queries of one group are dealt out in lots, each with the group's members.
    lots = opened.groupBy("grp").agg(F.ceil(F.count("*") / QUERIES_PER_LOT).alias("lots"))
    asks = opened.join(lots, "grp").select("grp", F.pmod(F.xxhash64("node"), "lots").alias("lot"), "node", F.lit(True).alias("asks"))
    members = groups.select(F.col("part").alias("grp"), "node").join(lots, "grp")
    members = members.select("grp", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), "node", F.lit(False).alias("asks"))
    both = asks.unionByName(members).join(nodes.select("node", "n", "bits"), "node")
    both = keep(both.groupBy("grp", "lot").applyInArrow(_hopeful(percent, False), _COMPARED), "comparisons")
    texts = _texts_of(both.select("node").distinct(), rows)
    both = texts.join(broadcast_if_bounded(both, both.count(), 64), "node")
    links = both.groupBy("grp", "lot").applyInArrow(_matches(percent), "a long, b long")
    edges = links.unionByName(family.where("node != family").select(F.col("node").alias("a"), F.col("family").alias("b")))
    linked = connected_components(edges)

    # From sets back to documents.
    ends = copies.select("key", "node").join(linked, "node", "left").select("key", F.coalesce("component", "node").alias("root"))
    ends = ends.unionByName(linked.select(F.col("node").alias("key"), F.col("component").alias("root"))).distinct()
    ends = keep(ends, "linked-rows")
    placed = sets.select("doc_id", "key", "n").join(broadcast_if_bounded(ends, ends.count(), 64), "key", "left")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    smallest = keep(smallest, "smallest-ids")
    placed = placed.join(broadcast_if_bounded(smallest, smallest.count(), 64), "root", "left")
    return placed.select("doc_id", "key", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of linked ones, the one with the smallest id, with the input's own columns.

    Rows that repeat the id that stays all stay; drop exact copies first.
    """
    inner = packed(docs, doc_id=F.col(id_col), text=F.col(text_col), key=F.xxhash64(id_col, text_col))
    placed = similar_sets(inner.select("doc_id", "text"), percent)
    gone = keep(placed.where("doc_id != component_id").select("key").distinct(), "similar-rows")
    return inner.join(broadcast_if_bounded(gone, gone.count(), 64), "key", "left_anti").select("row.*")
