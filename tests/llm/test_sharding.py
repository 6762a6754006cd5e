from collections import Counter, defaultdict

from ledgerlens.llm.sharding import assign_shards
from tests.llm.odd_rows import documents


def test_equal_gapless_and_mixed(spark):
    sources = ["a", "a", "a", None, "b", "b"]
    df = documents(spark, [str(i) for i in range(1003)], sources)
    rows = assign_shards(df, 8).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {125, 126}
    for counts in mixture.values():
        assert abs(counts["a"] - 62.7) <= 2 and abs(counts["b"] - 41.8) <= 2 and abs(counts[None] - 20.9) <= 2
    again = assign_shards(df.repartition(5), 8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_repeated_ids_and_few_rows(spark):
    df = documents(spark, ["x", None])
    rows = assign_shards(df.union(df), 24).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 4
    assert assign_shards(df.limit(0), 24).count() == 0
