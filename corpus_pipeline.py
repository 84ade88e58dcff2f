"""From raw documents to packed training sequences, one stored table per stage.

``run(spark, folder)`` reads ``documents`` (and ``labels``, for the quality model) from a folder of
Parquet tables. Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm import language_id, line_quality, ngram_join, packing, passage_dedup
from cropscope.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents too far from every language that the documents themselves state."""
    model = language_id.fit_languages(docs)
    return docs.where(~language_id.language_of(model, F.col("text"))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line model, fitted on the labelled ones, holds for bad."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    model = line_quality.fit_line_quality(docs, labels)
    return line_quality.score_quality(docs, model, out="__quality").where("__quality >= 0.5").drop("__quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest ``doc_id``."""
    return ngram_join.keep_one_per_class(docs, ngram_join.ngram_classes(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already holds out of the texts; drop documents that held nothing else."""
    cleaned = passage_dedup.remove_repeats(docs, removed="__cuts").where("size(__cuts) = 0 or text rlike '[^\\\\s]'")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and place their pieces in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("passage deduplication", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the workspace and read again."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    base = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
