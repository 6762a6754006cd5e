"""Exact duplicates, found by combining in three steps that each compare whole texts.

Texts that share no fingerprint with another row are unique and never move.
The others are grouped first inside each task, then per (fingerprint, salt),
then across salts. A text with any number of copies is thereby spread over as
many tasks as there are salts and leaves each of them as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import ascii_lower, packed, partitions, unpacked
from ledgerlens.llm.scratch import keep
from ledgerlens.sources.sizing import broadcast_if_bounded

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with the row that stands for its text.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Adds ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    Exactly one row of each group has ``kept``, also when rows repeat their id.
    A null id loses against any other. An empty table gives an empty result.
    Columns of the input that bear an added name are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Full lower-casing is cheaper than A-Z only and never separates equal texts.
    rows = packed(docs, id=F.col(id_col), text=text, mark=F.xxhash64(F.lower(text)))
    shared = keep(rows.groupBy("mark").count().where("count > 1").select("mark"), "shared-marks")
    shared = broadcast_if_bounded(shared, shared.count(), 64)

    copies = rows.join(shared, "mark", "left_semi").withColumn("row_no", F.monotonically_increasing_id())
    copies = keep(copies.drop("text"), "copies").withColumn("text", ascii_lower(F.coalesce(f"row.{text_col}", F.lit(""))))
    copies = copies.withColumn("salt", F.pmod(F.xxhash64("row_no"), F.lit(partitions(docs))))

    salted = copies.groupBy("mark", "salt", "text").agg(
        F.max(F.struct("id", "row_no")).alias("best"), F.count("*").alias("n")
    )
    salted = keep(salted, "salted-winners")
    winners = salted.groupBy("mark", "text").agg(F.max("best").alias("winner"), F.sum("n").alias("group_size"))
    winners = salted.select("mark", "salt", "text").join(winners, ["mark", "text"])
    grouped = copies.join(winners, ["mark", "salt", "text"]).select(
        "row",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("winner.row_no") == F.col("row_no")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    alone = rows.join(shared, "mark", "left_anti").select(
        "row",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.sha2(ascii_lower("text"), 256).alias("text_sha256"),
    )
    return unpacked(alone.unionByName(grouped), *ADDED)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with the input's own columns."""
    marked = mark_exact_copies(packed(docs, id=F.col(id_col), text=F.col(text_col)), "id", "text")
    return marked.where("kept").select("row.*")
