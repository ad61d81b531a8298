"""From raw documents to packed training sequences, stage by stage.

Each stage reads all that the stage before it kept, as Parquet, and every stage
but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.document_join import similar_documents
from airlake.llm.line_dedup import without_repeated_lines
from airlake.llm.mixing import mix, mixed_documents
from airlake.llm.packing import pack, token_pieces
from airlake.llm.storage import stored
from airlake.llm.text import word_count
from airlake.llm.toxicity import learn, score_toxicity

TOXIC = 0.3
SEQUENCE = 2048


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely than TOXIC to be abusive, by the labels beside them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_toxicity(rows, model).where(F.col("toxicity") < TOXIC).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; one that had nothing else goes."""
    kept = without_repeated_lines(docs.withColumn("n_chars", word_count("text")))
    return _measured(kept.where((F.col("n_chars") == 0) | (word_count("text") > 0)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id, NULL last.

    Rows are told apart by what they hold, not by doc_id: different texts that share one both stay, and copies
    without one go. Documents without words stay, but for repeated rows.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("id"), "doc_id", "text")
    groups = similar_documents(rows, key="id").select(F.col("doc_id").alias("id"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = groups.join(rows.select("id", "doc_id"), "id").groupBy("component_id").agg(F.min_by("id", order).alias("id")).select("id")
    return rows.join(first, "id", "left_semi").dropDuplicates(["id", "text"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: documents repeated, cut or left out."""
    return _measured(mixed_documents(mix(docs, word_count("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of SEQUENCE tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack(token_pieces(docs, tokenizer, end=1, capacity=SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
