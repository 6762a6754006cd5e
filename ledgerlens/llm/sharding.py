"""Shards that each hold the same mixture of sources.

Inside its source, a document's random rank divided by the source's size gives
a fraction between 0 and 1. Ordered by these fractions, the sources interleave
in proportion, so any contiguous cut holds nearly the corpus's mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed, partitions, unpacked
from ledgerlens.llm.running import key_bucket, random_key, stratum, total_before

SEED = 7
ADDED = ("shard", "slot")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    Shards differ by at most one row. The same rows give the same shards.
    Null is a source of its own. Rows that repeat an id get slots of their own.
    With fewer rows than shards, some shards stay empty.
    """
    buckets = partitions(docs)
    rows = packed(docs, id=F.col(id_col), stratum=stratum(F.col(source_col)), key=random_key(seed, F.col(id_col)))
    rows = rows.withColumn("bucket", key_bucket(F.col("key"), buckets))
    sizes = docs.groupBy(stratum(F.col(source_col)).alias("stratum")).agg(F.count("*").alias("source_rows"))
    sizes = sizes.withColumn("total", F.sum("source_rows").over(Window.partitionBy(F.lit(0))))
    rows = total_before(rows, ["stratum"], "bucket", ["key", "id"], F.lit(1), "rank", sizes)
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
    rows = rows.withColumn("bucket", F.floor(F.col("fraction") * buckets).cast("int"))
    rows = total_before(rows, [], "bucket", ["fraction", "stratum"], F.lit(1), "place")
    rows = rows.withColumn("shard", F.floor(F.col("place") * shards / F.col("total")).cast("int"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return unpacked(rows.withColumn("slot", (F.col("place") - first).cast("long")), *ADDED)
