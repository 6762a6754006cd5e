"""The corpus operators as jobs over a folder of tables.

Each function takes the session and the folder that holds the tables and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    exact_copies,
    main_text,
    quality_votes,
    repeated_passages,
    sharding,
    shingle_join,
    source_mixing,
    token_links,
    toxicity,
    url_rules,
    vector_clusters,
    vector_join,
)
from ledgerlens.llm.scratch import share_package
from ledgerlens.sources.tables import table_path

SHARDS = 24

# Host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, over all documents."""
    marked = exact_copies.mark_exact_copies(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return marked.select("doc_id", *exact_copies.ADDED)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, quality and verdict of every document."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    scored = quality_votes.score_quality(docs)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "source")
    docs = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    return source_mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    pages = _read(spark, tables_dir, "pages", "page_id", "url")
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES)
    return url_rules.apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document; shards hold equally many rows."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "source", "text")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted on the labelled ones."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    score = toxicity.fit_toxicity(docs, _read(spark, tables_dir, "labels", "doc_id", "toxic"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of each text's tokens, and checksum of the text they decode to."""
    spec = tokenizer_spec(tokenizer_dir)
    ids = docs.select("doc_id", bpe.token_ids(spec)("text").alias("ids"))
    both = ids.select("doc_id", "ids", bpe.token_text(spec)("ids").alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document."""
    return token_digests(_read(spark, tables_dir, "documents", "doc_id", "text"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of linked documents of every document."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    return shingle_join.similar_sets(docs).select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.main_text()("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that occur earlier."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of close vectors with the same label, and group of linked ones, of every vector."""
    vectors = _read(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    return vector_join.similar_vectors(vectors).select("vec_id", *vector_join.ADDED)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common its links are in the corpus."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    return token_links.link_tokens(docs, tokenizer_spec(name="byte_bpe_50k.json"), piece_model)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every vector, and how tight the clusters are."""
    vectors = _read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return vector_clusters.cluster_vectors(vectors).select("vec_id", *vector_clusters.ADDED)
