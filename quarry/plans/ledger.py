"""The travel expense ledger: monthly files combined into one typed table with each trip once.

Monthly files repeat trips of earlier months, with corrections. The ledger keeps
each trip as the latest file lists it. Rows that can't be typed are set aside as
they were delivered, so that no line of a file is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_month_year
from quarry.functions.numbers import parse_decimal_comma, strip_space
from quarry.operators.relational import union_all
from quarry.sources.csv import read_many

TEXT_COLUMNS = ["trip_id", "source_file", "parent_agency", "requesting_agency", "traveler_name", "job_title", "destinations"]
#: Columns of a monthly file, in any order.
FILE_COLUMNS = [c for c in TEXT_COLUMNS if c != "source_file"] + ["start_date", "end_date", "fare_text", "per_diem_text"]


def read_expense_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of the ``.csv`` files among ``paths`` as text, with the name of each row's file.

    Files are separated by semicolons and headed; their columns are matched by
    name, so files may order them differently.
    """
    by_header = [
        read_many(spark, [path], sep=";", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        for path in paths if path.endswith(".csv")
    ]
    if not by_header:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*FILE_COLUMNS, "source_file"]))
    name = F.url_decode(F.regexp_replace(F.element_at(F.split("source_path", "/"), -1), r"\+", "%2B"))
    return union_all(by_header).select(*FILE_COLUMNS, name.alias("source_file"))


def _amount_is_bad(text: str) -> Column:
    return F.coalesce(strip_space(F.col(text)) != "", F.lit(False)) & parse_decimal_comma(F.col(text)).isNull()


def is_bad_row() -> Column:
    """True for rows with a date that doesn't exist, or an amount that is neither blank nor a plain number that fits."""
    return (
        day_month_year(F.col("start_date")).isNull() | day_month_year(F.col("end_date")).isNull()
        | _amount_is_bad("fare_text") | _amount_is_bad("per_diem_text")
    )


def trip_ledger(expenses: DataFrame) -> DataFrame:
    """One typed row for each trip among the good rows: that of the file with the greatest name.

    The latest row is the greatest of a trip, so Spark keeps one for each trip
    and task before it shuffles, and neither the order of the files nor that of
    their rows matters.
    """
    typed = expenses.where(~is_bad_row()).select(
        *TEXT_COLUMNS,
        day_month_year(F.col("start_date")).alias("start_date"), day_month_year(F.col("end_date")).alias("end_date"),
        parse_decimal_comma(F.col("fare_text")).alias("fare"), parse_decimal_comma(F.col("per_diem_text")).alias("per_diem"),
    )
    rest = [c for c in typed.columns if c not in ("trip_id", "source_file")]
    latest = typed.groupBy("trip_id").agg(F.max(F.struct("source_file", *rest)).alias("row"))
    return latest.select("trip_id", "row.*").select(typed.columns)


def load_ledger(spark: SparkSession, paths: Sequence[str], ledger_path: str, quarantine_path: str) -> DataFrame:
    """The ledger of the given files, written to ``ledger_path`` in place of the previous one.

    Bad rows go to ``quarantine_path`` with all columns as text.
    """
    expenses = read_expense_files(spark, paths)
    expenses.where(is_bad_row()).write.mode("overwrite").parquet(quarantine_path)
    ledger = trip_ledger(expenses)
    ledger.write.mode("overwrite").parquet(ledger_path)
    return spark.read.schema(ledger.schema).parquet(ledger_path)


_TYPED_EXPENSES_SQL = r"""
t AS (
  SELECT *, regexp_replace(fare_text, '^\s+|\s+$', '', 'g') AS ft, regexp_replace(per_diem_text, '^\s+|\s+$', '', 'g') AS pt,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(start_date, '%d/%m/%Y') AS DATE) END AS sd,
         CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(end_date, '%d/%m/%Y') AS DATE) END AS ed
  FROM travel_expenses),
a AS (
  SELECT *,
    CASE WHEN regexp_full_match(ft, '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(ft, ',', '.') AS DECIMAL(18,2)) END AS fare,
    CASE WHEN regexp_full_match(pt, '-?[0-9]+(,[0-9]{1,2})?') THEN TRY_CAST(replace(pt, ',', '.') AS DECIMAL(18,2)) END AS per_diem
  FROM t)
"""
EXPENSE_LEDGER_SQL = "WITH" + _TYPED_EXPENSES_SQL + """
SELECT trip_id, source_file, nullif(parent_agency, '') AS parent_agency, nullif(requesting_agency, '') AS requesting_agency,
       nullif(traveler_name, '') AS traveler_name, nullif(job_title, '') AS job_title, nullif(destinations, '') AS destinations,
       sd AS start_date, ed AS end_date, fare, per_diem
FROM a
WHERE sd IS NOT NULL AND ed IS NOT NULL AND (coalesce(ft, '') = '' OR fare IS NOT NULL) AND (coalesce(pt, '') = '' OR per_diem IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file DESC) = 1
"""
