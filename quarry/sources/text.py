"""Readers for line-oriented text files.

Every reader reads with Spark's text source and parses with built-in
expressions, so files are split across tasks and nothing passes through the
driver. Fields are found by position; quotes have no special meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from quarry.functions.numbers import strip_space
from quarry.functions.text import field


def read_lines(spark: SparkSession, path: str | Sequence[str], separator: str | None = None) -> DataFrame:
    """(line): one row per text line of every file under ``path`` (local, HDFS or s3a).

    Lines end at ``separator``, by default at any of ``\\n``, ``\\r`` and ``\\r\\n``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths, lineSep=separator).withColumnRenamed("value", "line")


def drop_header_lines(lines: DataFrame, header: str | None = None, col: str = "line") -> DataFrame:
    """Lines other than the header, every repeat of it included (files that each
    start with the header). Without ``header`` the first line read is taken."""
    if header is None:
        header = lines.first()[col]
    return lines.where(F.col(col) != F.lit(header))


def parse_fields(lines: DataFrame, separator: str, fields: Sequence[tuple[int, str, str]],
                 lenient: bool = True, col: str = "line") -> DataFrame:
    """Typed columns taken by position from delimited lines.

    ``fields`` lists (0-based index, name, Spark type). ``separator`` is literal
    text such as ``\\t``, ``,`` or ``::``. Fields beyond those listed are
    ignored; an empty or missing field is null. In lenient mode a value that
    does not parse becomes null; otherwise it raises.
    """
    out = []
    for index, name, type_ in fields:
        text = field(F.col(col), separator, index)
        value = F.when(text != "", text.try_cast(type_) if lenient else text.cast(type_))
        if type_ == "string":
            value = F.when(text != "", text)
        out.append(value.alias(name))
    return lines.select(*out)


def read_delimited(spark: SparkSession, path: str | Sequence[str], separator: str,
                   fields: Sequence[tuple[int, str, str]], lenient: bool = True) -> DataFrame:
    """Read delimited text files by field position; see ``parse_fields``."""
    return parse_fields(read_lines(spark, path), separator, fields, lenient)


def read_dictionary(spark: SparkSession, path: str | Sequence[str], separator: str = "|") -> DataFrame:
    """(item_id, name): id-to-name dictionary from the first two fields of each line.

    Undecodable bytes become U+FFFD; lines with an empty name are skipped; an id
    listed more than once keeps its greatest name in binary order.
    """
    lines = read_lines(spark, path).select(F.make_valid_utf8("line").alias("line"))
    pairs = lines.select(
        field(F.col("line"), separator, 0).try_cast("bigint").alias("item_id"),
        field(F.col("line"), separator, 1).alias("name"),
    ).where((F.col("name") != "") & F.col("item_id").isNotNull())
    return pairs.groupBy("item_id").agg(F.max("name").alias("name"))


def read_quoted_names(spark: SparkSession, path: str | Sequence[str], max_id: int | None = None) -> DataFrame:
    """(hero_id, name) from lines ``id "name"``.

    The id is the trimmed text before the first quote, the name the trimmed
    text between the first and second quote. Lines without a quote or with an
    empty name are skipped; repeated ids stay. ``max_id`` keeps ids up to it.
    """
    line = F.col("line")
    parsed = read_lines(spark, path).where(F.instr(line, '"') > 0).select(
        strip_space(F.substring_index(line, '"', 1)).try_cast("bigint").alias("hero_id"),
        strip_space(F.split_part(line, F.lit('"'), F.lit(2))).alias("name"),
    ).where((F.col("name") != "") & F.col("hero_id").isNotNull())
    if max_id is not None:
        parsed = parsed.where(F.col("hero_id") <= F.lit(max_id))
    return parsed


def read_adjacency(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """(hero_id, neighbors): whitespace-separated id and neighbour ids per line.

    An id may span several lines; each line gives one row. Blank lines are skipped.
    """
    parts = read_lines(spark, path).select(F.split(strip_space(F.col("line")), r"\s+").alias("p"))
    parts = parts.where(F.get(F.col("p"), 0) != "")
    return parts.select(
        F.get(F.col("p"), 0).cast("bigint").alias("hero_id"),
        F.transform(F.slice(F.col("p"), 2, F.size(F.col("p"))), lambda v: v.cast("bigint")).alias("neighbors"),
    )


def read_labeled_points(spark: SparkSession, path: str | Sequence[str], separator: str = ",",
                        as_vector: bool = False) -> DataFrame:
    """(label, features): the first field as label, the rest as the feature values.

    Features are ``array<double>``, or an ML vector with ``as_vector``.
    """
    parts = read_lines(spark, path).where(F.col("line") != "").select(
        F.split(F.col("line"), separator, -1).alias("p")
    )
    features = F.transform(F.slice(F.col("p"), 2, F.size(F.col("p"))), lambda v: v.cast("double"))
    out = parts.select(F.get(F.col("p"), 0).cast("double").alias("label"), features.alias("features"))
    if as_vector:
        out = out.withColumn("features", array_to_vector("features"))
    return out


def to_typed_table(lines: DataFrame, ddl: str, separator: str = ",", col: str = "line") -> DataFrame:
    """Named, typed columns from delimited lines already loaded, via ``from_csv``."""
    opts = {"sep": separator, "quote": "", "mode": "PERMISSIVE"}
    return lines.select(F.from_csv(F.col(col), ddl, opts).alias("_r")).select("_r.*")
