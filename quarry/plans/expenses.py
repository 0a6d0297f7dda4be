"""Government travel expense reports.

Amounts arrive as decimal-comma text (``1234,56``). They are parsed once, in
lenient mode: anything that is not a plain decimal-comma number becomes null.
Aggregates are exact decimals; a trip listed in two monthly files counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal_comma
from quarry.operators.relational import amount_summary, count_distinct_values
from quarry.session import read_table, reliable_checkpoint, work_dir
from quarry.sources.sinks import write_csv, write_partitioned_reports

# (report name, key column, amount column) of the amount-range reports.
REPORTS = [
    ("fare_by_parent_agency", "parent_agency", "fare"),
    ("fare_by_destination", "destinations", "fare"),
    ("fare_by_job_title", "job_title", "fare"),
    ("fare_by_requesting_agency", "requesting_agency", "fare"),
    ("per_diem_by_parent_agency", "parent_agency", "per_diem"),
]


def with_amounts(expenses: DataFrame) -> DataFrame:
    """The expense rows plus decimal ``fare`` and ``per_diem`` columns."""
    return expenses.withColumns(
        {"fare": parse_decimal_comma(F.col("fare_text")), "per_diem": parse_decimal_comma(F.col("per_diem_text"))}
    )


def parsed_amounts(expenses: DataFrame) -> DataFrame:
    """(trip_id, source_file, parent_agency, fare, per_diem), one row per input row."""
    return with_amounts(expenses).select("trip_id", "source_file", "parent_agency", "fare", "per_diem")


def agency_summary(expenses: DataFrame, export_path: str | None = None) -> DataFrame:
    """(parent_agency, maximum, total, n, mean) of parsed fares per agency.

    With ``export_path`` the detail rows and their parsed fare are first written
    there as a multi-part CSV without header, replacing earlier output.
    """
    detail = with_amounts(expenses)
    if export_path:
        write_csv(detail.drop("per_diem"), export_path, header=False)
    return amount_summary(detail, "parent_agency", "fare")


def file_agency_summary(expenses: DataFrame, export_path: str | None = None) -> DataFrame:
    """(source_file, parent_agency, maximum, total, n, mean): the agency summary of
    each input file, stacked; exported as CSV without header when a path is given."""
    summary = amount_summary(with_amounts(expenses), ["source_file", "parent_agency"], "fare")
    if export_path:
        summary = reliable_checkpoint(summary)
        write_csv(summary, export_path, header=False)
    return summary


def range_reports(expenses: DataFrame, output_path: str | None = None) -> DataFrame:
    """(report, key, maximum, mean, minimum, total) for the five reports in REPORTS.

    All five come from one scan and one aggregation: each row is expanded into
    one (report, key, amount) row per report and combined on the map side.
    With ``output_path`` each report is written as a single CSV with a header,
    sorted by key, under ``<output_path>/report=<name>/``.
    """
    detail = with_amounts(expenses)
    stacked = detail.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("report"), F.col(k).alias("key"), F.col(a).alias("amount"))
                    for r, k, a in REPORTS
                ]
            )
        ).alias("r")
    ).select("r.*")
    reports = stacked.groupBy("report", "key").agg(
        F.max("amount").alias("maximum"),
        F.avg("amount").alias("mean"),
        F.min("amount").alias("minimum"),
        F.sum("amount").alias("total"),
    )
    if output_path:
        reports = reliable_checkpoint(reports)
        write_partitioned_reports(reports, output_path, "report", ["key"])
    return reports


# ---- jobs over a data folder ------------------------------------------------

def expense_amounts_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fare and per-diem amounts."""
    return parsed_amounts(read_table(spark, data_dir, "travel_expenses"))


def expenses_by_agency(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Fare summary per parent agency; detail rows exported as CSV."""
    path = export_path or work_dir(spark, "expenses_by_agency")
    return agency_summary(read_table(spark, data_dir, "travel_expenses"), path)


def expenses_by_file(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Fare summary per source file and agency; exported as CSV."""
    path = export_path or work_dir(spark, "expenses_by_file")
    return file_agency_summary(read_table(spark, data_dir, "travel_expenses"), path)


def expense_reports(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The five amount-range reports, each written as one sorted CSV."""
    path = output_path or work_dir(spark, "expense_reports")
    return range_reports(read_table(spark, data_dir, "travel_expenses"), path)


def expense_agency_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct parent agencies (null counts as one)."""
    return count_distinct_values(read_table(spark, data_dir, "travel_expenses"), "parent_agency")


def expense_agency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (parent agency, requesting agency) pairs."""
    return read_table(spark, data_dir, "travel_expenses").select("parent_agency", "requesting_agency").distinct()


# ---- expected answers as DuckDB SQL over the tables as views ---------------

_PARSED = r"""
WITH trimmed AS (
  SELECT *, regexp_replace(fare_text, '^\s+|\s+$', '', 'g') AS ft,
            regexp_replace(per_diem_text, '^\s+|\s+$', '', 'g') AS pt
  FROM travel_expenses),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ft, '-?[0-9]+(,[0-9]{1,2})?') THEN CAST(replace(ft, ',', '.') AS DECIMAL(18,2)) END AS fare,
    CASE WHEN regexp_full_match(pt, '-?[0-9]+(,[0-9]{1,2})?') THEN CAST(replace(pt, ',', '.') AS DECIMAL(18,2)) END AS per_diem
  FROM trimmed)
"""


def _mean_sql(amount: str) -> str:
    # total / n rounded half-up (away from zero) to 6 places, in exact integer arithmetic.
    cents = f"CAST(sum({amount}) * 100 AS HUGEINT)"
    n = f"count({amount})"
    return (
        f"CAST(CAST(CASE WHEN {n} > 0 THEN sign({cents}) * ((abs({cents}) * 20000 + {n}) // (2 * {n})) END"
        f" AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6))"
    )


EXPENSE_AMOUNTS_PARSED_SQL = _PARSED + "SELECT trip_id, source_file, parent_agency, fare, per_diem FROM parsed"

EXPENSES_BY_AGENCY_SQL = _PARSED + f"""
SELECT parent_agency, max(fare) AS maximum, CAST(sum(fare) AS DECIMAL(28,2)) AS total, count(fare) AS n,
       {_mean_sql('fare')} AS mean
FROM parsed GROUP BY parent_agency
"""

EXPENSES_BY_FILE_SQL = _PARSED + f"""
SELECT source_file, parent_agency, max(fare) AS maximum, CAST(sum(fare) AS DECIMAL(28,2)) AS total,
       count(fare) AS n, {_mean_sql('fare')} AS mean
FROM parsed GROUP BY source_file, parent_agency
"""

EXPENSE_REPORTS_SQL = _PARSED + " UNION ALL ".join(
    f"""
SELECT '{r}' AS report, {k} AS key, max({a}) AS maximum, {_mean_sql(a)} AS mean, min({a}) AS minimum,
       CAST(sum({a}) AS DECIMAL(28,2)) AS total
FROM parsed GROUP BY {k}
"""
    for r, k, a in REPORTS
)

EXPENSE_AGENCY_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT parent_agency FROM travel_expenses)"
EXPENSE_AGENCY_PAIRS_SQL = "SELECT DISTINCT parent_agency, requesting_agency FROM travel_expenses"
