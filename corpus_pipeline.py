"""Turn raw documents into a tokenized training corpus.

Each stage takes what the one before kept. Between stages the documents lie as
Parquet in the session's shared folder, so a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, exact_copies, shingle_join, source_mixing, toxicity
from ledgerlens.llm.jobs import tokenizer_spec
from ledgerlens.llm.scratch import keep, share_package
from ledgerlens.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return shingle_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source up to its budget; small favoured sources repeat."""
    return source_mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.replace_text(docs.select("doc_id", "lang", "source", "text"), tokenizer_spec())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    share_package(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
