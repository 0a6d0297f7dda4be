"""Web server log reports over raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import last_number_after_space
from quarry.functions.text import first_token
from quarry.operators.relational import count_by_key
from quarry.session import read_table


def client_requests(log: DataFrame) -> DataFrame:
    """(client, n): lines per client address, the text before the first space.

    Malformed and empty lines count too; an empty line's client is ''.
    """
    return count_by_key(log.select(first_token(F.col("line")).alias("client")), "client")


def client_bytes(log: DataFrame) -> DataFrame:
    """(client, total_bytes, n_lines): sum of the last number after a space per client.

    Lines without such a number are skipped. Clients without any go after the
    sum: a filter on the lines would search each of them twice.
    """
    parsed = log.select(first_token(F.col("line")).alias("client"), last_number_after_space(F.col("line")).alias("bytes"))
    return parsed.groupBy("client").agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"), F.count("bytes").alias("n_lines")
    ).where("n_lines > 0")


def requests_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per client address."""
    return client_requests(read_table(spark, data_dir, "access_log"))


def bytes_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response bytes per client address."""
    return client_bytes(read_table(spark, data_dir, "access_log"))


REQUESTS_BY_CLIENT_SQL = """
SELECT CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) ELSE line END AS client, count(*) AS n
FROM access_log GROUP BY 1
"""
BYTES_BY_CLIENT_SQL = """
WITH p AS (
  SELECT CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) ELSE line END AS client,
         regexp_extract(line, '.* ([0-9]+).*', 1) AS digits
  FROM access_log)
SELECT client, CAST(sum(CAST(digits AS BIGINT)) AS BIGINT) AS total_bytes, count(*) AS n_lines
FROM p WHERE digits <> '' GROUP BY client
"""
