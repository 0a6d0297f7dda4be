"""Exact copies of a text, in two passes over a Bloom filter.

The first pass counts, for each bit of a blocked Bloom filter, how many rows
set it; bits that two rows or more have set stay. The second pass looks up
every row. A row with a bit that no other row has set is unique and passes
straight through; only the others, the copies and a few false alarms, are
shuffled and compared by the whole SHA-256 of their text.

The filter has 32 bits for each row and never more than ``max_filter_bits``,
so its broadcast has a fixed bound. Beyond that bound more rows are shuffled,
and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import MAX_FILTER_BITS, look_up
from quarry.session import read_table, reliable_checkpoint

def text_key(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def with_repeat_test(rows: DataFrame, keys: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``rows`` with the boolean ``_maybe``: false only where at most one row of ``keys`` has their ``_key``.

    ``keys`` is read twice, so it should be a table or a checkpoint.
    """
    return look_up(rows, "_key", keys, "_maybe", least=2, max_filter_bits=max_filter_bits)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row for each row of ``docs``.

    Of the rows with equal texts, the one with the smallest id is kept and named
    by ``keep_id``. Null and empty texts are equal. Null ids come last. Of rows
    that repeat both id and text, exactly one can be kept. An empty table gives
    no rows; other columns of ``docs`` are not read.

    A large group of copies is counted in ``salts`` parts, and its result is
    handed back to each part, so no task gets a whole group.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("_key"))
    rows = reliable_checkpoint(keyed.withColumn("_no", F.monotonically_increasing_id()))
    tested = with_repeat_test(rows, rows.select("_key"), max_filter_bits)
    unique = tested.where(~F.col("_maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), F.col("_key").alias("text_sha256"),
    )
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = tested.where("_maybe").withColumn("_salt", F.pmod(F.xxhash64("_no"), F.lit(salts)))
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), F.col("doc_id").alias("id"), F.col("_no").alias("no")))
    groups = (
        copies.groupBy("_key", "_salt").agg(first.alias("_first"), F.count(F.lit(1)).alias("_size"))
        .groupBy("_key").agg(F.min("_first").alias("_first"), F.sum("_size").alias("_size"),
                             F.collect_list("_salt").alias("_salts"))
        .select("_key", "_first", "_size", F.explode("_salts").alias("_salt"))
    )
    marked = copies.join(groups, ["_key", "_salt"]).select(
        "doc_id", F.col("_first.id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_no") == F.col("_first.no")).alias("kept"), F.col("_key").alias("text_sha256"),
    )
    return unique.unionByName(marked)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` would keep, with all their columns.

    Rows with a unique text are never shuffled. Copies are reduced to one row a
    group before and after their shuffle.
    """
    rows = docs.select(F.struct("*").alias("_row"), text_key(F.col(text_col)).alias("_key"))
    tested = with_repeat_test(rows, reliable_checkpoint(rows.select("_key")), max_filter_bits)
    row_id = F.col("_row").getField(id_col)
    first = F.min_by("_row", F.struct(F.isnull(row_id), row_id)).alias("_row")
    copies = tested.where("_maybe").groupBy("_key").agg(first)
    return tested.where(~F.col("_maybe")).select("_row.*").unionByName(copies.select("_row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays in its place."""
    return mark_copies(read_table(spark, data_dir, "documents"))
