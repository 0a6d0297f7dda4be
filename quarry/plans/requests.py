"""Typed requests from raw web server lines, and the visits of each client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table, work_dir

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
#: A whole line: client and two more fields, the time, the quoted request, status and bytes; then anything after a space.
LINE = (
    r"(?s)\A([^ ]+) [^ ]+ [^ ]+ "
    r"\[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{2})([0-9]{2})\] "
    r'"([A-Z]+) ?(/[^ "]*) HTTP/[^ "]*" ([0-9]{3}) ([0-9]{1,18}|-)(?: .*)?\z'
)
REQUEST_COLUMNS = ["log_file", "client", "requested_at", "method", "path", "status", "bytes"]
#: Silence after which a client's next request starts a new visit.
VISIT_GAP_SECONDS = 1800


def parse_lines(log: DataFrame) -> DataFrame:
    """The log rows with the columns of a request; ``requested_at`` is null where the line is not readable.

    One pattern match cuts a line into the parts that matter, none of which can
    hold a space. A line that doesn't match stays as it is, and a line that does
    always changes, since the match leaves out some of its spaces. The match is
    made by a generator of one row: filters on its parts stay above it, so that
    Spark doesn't match the line again for each of them.
    """
    parts = F.array(F.regexp_replace("line", LINE, "$4 $3 $2 $5 $6:$7 $8 $10 $11 $1 $9"))
    cut = log.select("line", "log_file", F.explode(parts).alias("_text")).withColumn(
        "_parts", F.when(F.col("_text") != F.col("line"), F.split("_text", " ")))
    part = [F.get("_parts", i) for i in range(10)]
    month = F.lpad(((F.instr(F.lit(MONTHS), part[1]) + 2) / 3).cast("int").cast("string"), 2, "0")
    time = F.concat(part[0], F.lit("-"), month, F.lit("-"), part[2], F.lit(" "), part[3], part[4])
    return cut.select(
        "line", "log_file", part[8].alias("client"), time.try_cast("timestamp").alias("requested_at"),
        part[5].alias("method"), part[9].alias("path"), part[6].cast("int").alias("status"),
        part[7].try_cast("bigint").alias("bytes"),
    )


def typed_requests(log: DataFrame) -> DataFrame:
    """One row for each readable line, repeats included."""
    return parse_lines(log).where("requested_at is not null").select(REQUEST_COLUMNS)


def unreadable_lines(log: DataFrame) -> DataFrame:
    """(log_file, line): the lines that are no request with a real time, unchanged."""
    return parse_lines(log).where("requested_at is null").select("log_file", "line")


def visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(client, started_at, ended_at, n_requests, n_errors, total_bytes) for requests with no longer gap between them.

    Requests of a client in the same stretch of ``gap_seconds`` always share a
    visit, so they are summed up first. What is left to put in order is one row
    for each client and stretch with a request, however many requests it sent.
    """
    seconds = F.unix_micros("requested_at") / 1_000_000
    stretches = requests.groupBy("client", F.floor(seconds / gap_seconds).alias("stretch")).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.sum(F.coalesce("bytes", F.lit(0))).alias("total"),
    )
    in_order = Window.partitionBy("client").orderBy("stretch")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = stretches.withColumn("_new", F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_visit", F.sum("_new").over(in_order))
    return numbered.groupBy("client", "_visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_requests"),
        F.sum("errors").alias("n_errors"), F.sum("total").alias("total_bytes"),
    ).drop("_visit")


def access_log_parsed(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The requests of the access log; unreadable lines are written to the quarantine table."""
    log = read_table(spark, data_dir, "access_log")
    unreadable_lines(log).write.parquet(quarantine_path or work_dir(spark, "unreadable-lines"))
    return typed_requests(log)


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each client, parted by half an hour of silence."""
    return visits(typed_requests(read_table(spark, data_dir, "access_log")))


_REQUESTS_SQL = r"""
m AS (
  SELECT log_file, line, regexp_extract(line, '(?s)^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([A-Z]+) ?(/[^ "]*) HTTP/[^ "]*" ([0-9]{3}) ([0-9]{1,18}|-)( .*)?$',
    ['client', 'time', 'method', 'path', 'status', 'bytes']) AS r
  FROM access_log),
q AS (
  SELECT log_file, r.client, CAST(try_strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS requested_at, r.method, r.path,
         TRY_CAST(r.status AS INTEGER) AS status, TRY_CAST(r.bytes AS BIGINT) AS bytes
  FROM m WHERE r.client <> '')
"""
ACCESS_LOG_PARSED_SQL = f"WITH {_REQUESTS_SQL} SELECT * FROM q WHERE requested_at IS NOT NULL"
CLIENT_SESSIONS_SQL = f"""
WITH {_REQUESTS_SQL},
g AS (SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY client ORDER BY requested_at) > INTERVAL 1800 SECONDS AS new
      FROM q WHERE requested_at IS NOT NULL),
v AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY client ORDER BY requested_at) AS visit FROM g)
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (status >= 400) AS n_errors, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes
FROM v GROUP BY client, visit
"""
