"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns the documents that go on; the last one
returns the packed pieces.  Stages hand over Parquet tables, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import mixing, near_copies, packing, quality_model, secret_scan
from saleslake.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    model = quality_model.train(docs, read(spark, tables, "labels"))
    scored = quality_model.scored(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("score >= 0.5").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows are told apart by a key of their own, so ids may be null or repeated; null comes last.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("doc")), "rows")
    groups = near_copies.near_copies(rows.select("id", "doc.text"), "id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = (groups.join(rows.select("id", "doc.doc_id"), "id").groupBy("group")
             .agg(F.min_by("id", order).alias("id")).select("id"))
    return rows.join(first, "id", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the mix into sequences for training, with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
