"""The operators applied to a folder of tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import (
    benchmark_passages,
    context_tree,
    exact_duplicates,
    languages,
    near_duplicates,
    packing,
    passages,
    pieces,
    quality,
    spelling,
    token_alignment,
    vectors,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed division of the documents, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in packed sequences of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.tokenize(docs, _tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_duplicates.find_exact_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    profiles = languages.learn_profiles(docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return languages.identify(docs, profiles).select("doc_id", held_out, "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return quality.score(docs, quality.train_on_labels(docs, labels)).select(
        "doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups among all embeddings of one label."""
    return vectors.find_similar_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document, and the digest of what remains."""
    cut = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out")
    scored = context_tree.score_texts(docs, _fold(10) != 0)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every text, and the digest of the text it decodes to."""
    model = _tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.sample_pieces(_table(spark, tables_dir, "documents"), model)
    return pieces.join_pieces(encoded, model).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and of which items."""
    docs, items = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = benchmark_passages.find_benchmark_passages(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document."""
    docs = _table(spark, tables_dir, "documents")
    aligned = token_alignment.align_texts(
        docs, _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated long word of the documents with its usual form."""
    return spelling.group_spelling_variants(spelling.count_words(_table(spark, tables_dir, "documents")))
