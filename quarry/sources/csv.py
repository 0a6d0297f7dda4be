"""CSV readers: declared schemas, header names, legacy encodings and many files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_schema(spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = ",") -> DataFrame:
    """Headerless CSV with declared types. Empty fields are null, and a field that
    does not parse as its type becomes null while the rest of the row is kept.
    Fields are not quoted."""
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("sep", sep)
        .option("quote", "")
        .csv(path)
    )


def read_csv_header(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """CSV whose column names come from the header line; every column is text."""
    return spark.read.option("header", True).option("sep", sep).option("quote", "").csv(path)


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java charsets such as windows-1252 in the CSV source and sink."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv_encoded(spark: SparkSession, path: str | Sequence[str], sep: str = ";",
                     encoding: str = "windows-1252", file_col: str | None = "source_file",
                     glob: str = "*.csv") -> DataFrame:
    """Headed CSV files in a legacy encoding, every column text.

    Reads every file matching ``glob`` under ``path``; ``file_col`` records the
    name of the file each row came from. The session is switched to accept
    legacy charsets, which must stay on until the read runs.
    """
    if encoding.lower().replace("_", "-") not in ("utf-8", "utf8"):
        enable_legacy_charsets(spark)
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", glob)
        .csv(path)
    )
    if file_col:
        df = df.withColumn(file_col, F.col("_metadata.file_name"))
    return df


def read_many(spark: SparkSession, paths: Sequence[str], default: str | None = None, **options) -> DataFrame:
    """Read every argument ending in ``.csv`` (or ``default`` when there is none)
    as one headed CSV relation, with the file of each row in ``source_path``."""
    chosen = [p for p in paths if p.endswith(".csv")] or ([default] if default else [])
    if not chosen:
        raise ValueError("no .csv paths given and no default")
    reader = spark.read.option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(chosen).withColumn("source_path", F.col("_metadata.file_path"))
