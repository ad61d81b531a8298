"""The operators applied to whole tables of a corpus: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import language_model
from airlake.llm.document_join import similar_documents
from airlake.llm.importance import resample
from airlake.llm.language_id import identify, learn_profiles
from airlake.llm.line_dedup import without_repeated_lines
from airlake.llm.mixing import mix
from airlake.llm.neighbour_graph import nearest_by_graph
from airlake.llm.packing import pack, token_pieces
from airlake.llm.ranked_search import search
from airlake.llm.text import word_count
from airlake.llm.token_archive import read_archive, write_archive
from airlake.llm.toxicity import learn, score_toxicity
from airlake.sources.workspace import run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(folds: int):
    """A document's fold, by a checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of its sources at weights 5, 2, 1 and 150 % of all words."""
    mixed = mix(documents(spark, root).select("doc_id", "source", word_count("text").alias("words")), F.col("words"))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def corpus_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of four fifths of them, and under word counts alone."""
    docs = documents(spark, root)
    model = language_model.train(docs.where(fold(5) != 1), order=3)
    scored = language_model.score_texts(docs, model, {"doc_id": F.col("doc_id"), "held_out": fold(5) == 1})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.words.total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def archived_token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to an archive, read it back, and give each document's place and checksum."""
    folder = run_folder(spark, "token-archive")
    write_archive(documents(spark, root), folder, tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end=0)
    ids = F.col("ids")
    return read_archive(spark, folder).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                                              F.crc32(ids).alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    pieces = token_pieces(documents(spark, root), tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end=1, capacity=2048)
    return pack(pieces, 2048)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = learn(docs.where(fold(4) != 2).join(labels, "doc_id"))
    return score_toxicity(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, less the lines that repeat an earlier one."""
    return without_repeated_lines(documents(spark, root))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(documents(spark, root), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth, by inner product."""
    found = nearest_by_graph(spark.read.parquet(f"{root}/embeddings.parquet"), lambda i: i % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/benchmark.parquet")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, those most like the benchmark's texts likeliest."""
    return resample(documents(spark, root), benchmark(spark, root), percent=10, width=1, buckets=10_000, least=20, seed=2024)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, root)
    profiles = learn_profiles(docs.where(fold(5) != 0))
    found = docs.select("doc_id", (fold(5) == 0).alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark text."""
    return search(documents(spark, root), benchmark(spark, root), k=20)
