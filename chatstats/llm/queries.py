"""Each operator over the stored tables: functions of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatstats.llm import (
    attention_lm,
    byte_bpe,
    contamination,
    personal_data,
    quality_crf,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    warc,
)
from chatstats.session import fresh_dir, materialize
from chatstats.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the line model, fitted on two of three folds of the labels."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    field = quality_crf.train(documents, read(spark, data_dir, "labels").where(~held_out))
    return quality_crf.score(documents, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts by kind, a digest of those
    found by fixed rules, and the list of all, with passwords and keys."""
    documents = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train_secrets(documents))
    ruled = F.filter("found", lambda span: span["kind"] < 4)
    counts = [personal_data.number_of(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts[:4],
        F.sha2(personal_data.listing(ruled).cast("binary"), 256).alias("base_sha256"),
        personal_data.listing(F.col("found")).alias("spans"),
        counts[4],
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, repetition and compression rules for every document."""
    return quality_rules.quality_rules(read(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token window."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), vocabulary(WORD_TOKENIZER))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and their containment."""
    return contamination.contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a language model fitted on six of
    seven folds, beside that by word counts."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scored = attention_lm.score_texts(documents, ~held_out, vocabulary(WORD_TOKENIZER), end_id=49_407)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: each document's
    place in the whole sequence of ids, its number of ids and their CRC-32."""
    folder = f"{fresh_dir(spark, 'token-ids')}/files"
    token_files.write_token_files(
        read(spark, data_dir, "documents"), vocabulary(WORD_TOKENIZER), folder, end_id=1
    )
    stored = materialize(
        token_files.read_token_files(spark, folder).select(
            "shard",
            "doc_id",
            "position",
            (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("token_ids").alias("ids_crc32"),
        )
    )
    # One row a file, with what all files before it hold.
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))
    return stored.join(offsets, "shard").select(
        "doc_id", (F.col("offset") + F.col("position")).alias("start"), "n_tokens", "ids_crc32"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with the byte-level vocabulary and decodes the ids:
    number of ids, their SHA-256, and the SHA-256 of the decoded bytes."""
    documents = read(spark, data_dir, "documents")
    return byte_bpe.round_trip(documents, vocabulary(BYTE_RANKS)).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and reads their captures back: size and
    digest of each page's content, and for content that other pages have too,
    the page that keeps it."""
    folder = f"{fresh_dir(spark, 'archives')}/warc"
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    found = warc.captures(warc.read_archives(spark, folder).drop("payload"))
    return found.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.named_page(F.col("response.refers_to")).alias("refers_to"),
    )
