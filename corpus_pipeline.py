"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of stored tables).  A stage's result
is written as Parquet and read again as the next stage's documents.

Null and empty texts and texts without a letter leave in the first stage.  Very
long texts pass through whole.  Rows with one id are one document: they stay or
go together.  Other columns are kept up to the last stage, and empty tables give
empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.decontamination import index_words, search_index
from marginkit.llm.language import UNDETERMINED, held_out, identify_languages, train_languages
from marginkit.llm.near_duplicates import near_duplicates
from marginkit.llm.packing import pack_documents
from marginkit.llm.personal_data import label_sample, mask_personal_data, train_field
from marginkit.session import fresh_location
from marginkit.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Documents whose id is not in ``ids``; few ids travel to the documents, many meet them in a shuffle."""
    ids = ids.select("doc_id").checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, "doc_id", "left_anti").select(
        docs.columns
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    found = identify_languages(docs, train_languages(docs.where(~held_out())))
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return _without(docs, near_duplicates(docs).where("doc_id != class_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = search_index(index_words(docs), read_table(spark, folder, "benchmark"))
    return _without(docs, found.where(F.size("spans") > 0))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return mask_personal_data(docs, train_field(label_sample(docs))).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = fresh_location(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
