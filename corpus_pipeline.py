"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage reads the documents that the one before it left and returns the
documents it keeps, with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import read_vocabulary
from quarry.llm.exact_dedup import drop_copies
from quarry.llm.packing import pack
from quarry.llm.repeated_passages import cut_repeats
from quarry.llm.shingle_join import keep_one_of_near_copies
from quarry.llm.toxicity import drop_toxic
from quarry.session import read_table, work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels of the data folder finds clean."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_near_copies(docs, words=5, similarity=80)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words or 400 bytes that stand in the corpus more than once."""
    return cut_repeats(docs, min_words=51)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop exact copies", without_copies),
    ("drop near copies", without_near_copies),
    ("cut repeated passages", without_repeats),
    ("pack into sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a data folder; each result is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result, path = stage(spark, docs, sf_dir), work_dir(spark, "corpus")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
