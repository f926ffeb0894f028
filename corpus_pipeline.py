"""From raw documents to token ids for training, in five stages.

``run`` applies ``STAGES`` to the table ``documents`` of a data folder. Each
stage takes the documents that the stage before has kept, as it stored them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatstats.llm import byte_bpe, contamination, personal_data, quality_crf, simhash
from chatstats.llm.queries import BYTE_RANKS, read, vocabulary
from chatstats.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_crf.good_documents(docs, quality_crf.train(docs, read(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_bits=4)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact(docs, personal_data.train_secrets(docs))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return byte_bpe.encode_texts(docs, vocabulary(BYTE_RANKS))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", redacted_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages: ``doc_id``, ``token_ids``."""
    docs = read(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
