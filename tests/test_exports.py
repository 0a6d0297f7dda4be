"""Files that jobs write beside their result: read back and held against that result."""

import glob

from pyspark.sql import functions as F

from quarry.plans.expenses import expense_reports, expenses_by_agency
from tests.conftest import data_dir


def test_exported_fares_are_complete(spark, scratch):
    path = f"{scratch}/fares"
    totals = expenses_by_agency(spark, data_dir("odd"), path)
    expenses = spark.read.parquet(f"{data_dir('odd')}/travel_expenses.parquet")
    lines = spark.read.csv(path)
    assert lines.count() == expenses.count()
    agency = lines.columns[expenses.columns.index("parent_agency")]
    assert lines.select(agency).distinct().count() == totals.count()


def test_each_report_is_one_sorted_file(spark, scratch):
    reports = expense_reports(spark, data_dir("odd"), scratch + "/reports")
    names = {row.report for row in reports.select("report").distinct().collect()}
    folders = glob.glob(scratch + "/reports/report=*")
    assert {f.split("report=")[1] for f in folders} == names
    for folder in folders:
        files = glob.glob(folder + "/*.csv")
        assert len(files) == 1
        rows = spark.read.option("header", True).csv(files[0])
        name = folder.split("report=")[1]
        assert rows.count() == reports.where(F.col("report") == name).count()
        keys = [row.key for row in rows.collect()]
        assert keys == sorted(keys, key=lambda key: (key is not None, (key or "").encode()))
