"""Mix sources to target weights, counted in words.

Documents get random keys from their ids and are ordered by them inside their
source. Running word counts then cut each source at its budget; a budget above
the source's size repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import WORD, packed, partitions, unpacked
from ledgerlens.llm.running import key_bucket, random_key, stratum, total_before

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 20240607
ADDED = ("source_size", "target", "taken", "copies")


def source_targets(sources: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget per source, from one row per source (``stratum``, ``source_size``).

    The weights repeat along the sources in code-point order. All sizes
    together are shared out by weight; a source takes at most ``max_epochs``
    times its own size, and what it cannot take is shared out again. That
    fills every source to the same level per unit of weight, or to its cap.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy("stratum")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    sources = sources.withColumn("weight", weight).withColumn("cap", cap)
    fuller = everything.orderBy(F.col("cap") / F.col("weight"), "stratum").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    )
    sources = sources.withColumn("capped", F.col("cap") <= level * F.col("weight"))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    rest = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0)
    )
    target = F.when(F.col("capped"), F.col("cap")).otherwise(rest * F.col("weight") / free)
    return sources.select("stratum", "source_size", target.alias("target"))


def word_count(text: Column) -> Column:
    """Words of a whole text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    size_col: str = "size",
    source_col: str = "source",
    weights=WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Every document, its size in words given, with how often the mix takes it.

    Adds ``source_size``, ``target`` (its source's budget in
    words), ``copies`` and ``taken`` (words taken, repeats counted). Only whole
    documents are taken, so a source misses its budget by at most half of its
    last document. The same rows give the same mix, however they are dealt out.

    A null size counts as none; null is a source of its own, the last. Rows that
    repeat an id are separate documents. An empty table gives an empty result.
    """
    buckets = partitions(docs)
    rows = packed(
        docs,
        id=F.col(id_col),
        stratum=stratum(F.col(source_col)),
        size=F.coalesce(F.col(size_col), F.lit(0)).cast("long"),
        key=random_key(seed, F.col(id_col)),
    ).withColumn("bucket", key_bucket(F.col("key"), buckets))
    targets = source_targets(rows.groupBy("stratum").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    rows = total_before(rows, ["stratum"], "bucket", ["key", "id", "size"], F.col("size"), "before", targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs)
    left = F.col("target") - F.col("epochs") * F.col("source_size")
    once_more = (F.col("before") + F.col("size") / 2 <= left) & (left > 0)
    rows = rows.withColumn("copies", (F.col("epochs") + once_more.cast("int")).cast("int"))
    rows = rows.withColumn("taken", F.col("size") * F.col("copies"))
    return unpacked(rows, *ADDED)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus with the input's own columns; a document taken twice is there twice."""
    inner = packed(docs, id=F.col(id_col), size=word_count(F.col(text_col)), source=F.col(source_col))
    planned = plan_mix(inner, "id", "size", "source", **options).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
