"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them with its
own decisions applied.  Results are stored between stages, so a stage that fails can
be repeated without the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm import exact_duplicates, near_duplicates, packing, quality, secrets
from ratingscope.llm.stages import free_name, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels rejects."""
    weights = quality.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, weights, carry=docs.columns).where("score >= 0.5").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, and one row of repeated rows."""
    code, place = free_name("row_code", docs.columns), free_name("row_place", docs.columns)
    found = exact_duplicates.find_exact_duplicates(docs)
    kept = found.where("kept").select(F.xxhash64("doc_id", "text_sha256").alias(code))
    digest = F.sha2(exact_duplicates.normalised(F.col("text")), 256)
    coded = docs.withColumn(code, F.xxhash64(F.col("doc_id").cast("long"), digest))
    order = Window.partitionBy(code).orderBy(F.length("text").desc())
    rows = coded.join(kept, code, "left_semi").withColumn(place, F.row_number().over(order))
    return rows.where(F.col(place) == 1).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_duplicates.find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    redacted = secrets.redact_secrets(docs, secrets.find_secrets(docs))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast("long"))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, tokenizer))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
