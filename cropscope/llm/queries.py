"""The operators applied to whole tables: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm import (
    embedding_dedup, fingerprints, html_text, language_id, line_quality, ngram_join, packing, passage_dedup, piece_encoder, resampling,
    token_counts, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text; rows without a key have none."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that state one."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(_fold("doc_id", 4) != 2))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the documents."""
    docs, fold = _table(spark, folder, "documents"), _fold("doc_id", 3)
    model = line_quality.fit_line_quality(docs, _table(spark, folder, "labels").where(fold != 1))
    scored = line_quality.score_quality(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(fold == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to, and how many documents it is linked to.

    Documents are linked when their sets of word five-grams have a Jaccard similarity of 0.8 or more.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    classes = ngram_join.ngram_classes(docs)
    return docs.select("doc_id", ngram_join.text_key(F.col("text")).alias("node")).join(classes, "node").select(
        "doc_id", "class_id", "n_links", (F.col("keeper") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place, already holds."""
    return passage_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), file)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they and the next one are."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components among embeddings with the same label and a cosine of at least 0.93."""
    return embedding_dedup.embedding_classes(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the text again."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoder.encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold for each page, read back from the files.

    Damage in an archive that was just written stops the job, since a page would be missing.
    """
    pages = _table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType.simpleString()
    damage = F.raise_error(F.concat_ws(" ", F.lit("damaged archive:"), "path", "offset", "gap")).cast("boolean")
    records = warc.archived(pages).where(F.when(F.col("gap").isNull(), True).otherwise(damage))
    return records.select(
        warc.key_of("record_id", kind).alias("page_id"), F.col("full_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), warc.key_of("refers_to", kind).alias("refers_to"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document for the benchmark's texts, and the quarter drawn by it."""
    return resampling.importance_ranks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
