"""Busiest travel days of agencies, with the steps as functions that the caller may replace.

Dates, days and summaries differ between the systems that deliver expense
records. So each of these steps is a pandas function: the defaults read
``dd/mm/yyyy``, count every calendar day of a trip and report the busiest one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.udf import aggregate_groups, apply_scalar_udf, expand_rows
from quarry.session import read_table

DAYS = "parent_agency string, trip_id string, day date"
PEAKS = "parent_agency string, month date, trip_days bigint, peak_day date, peak_trips bigint"


def parse_day_month_year(text: pd.Series) -> pd.Series:
    """``dd/mm/yyyy`` as dates; null for other text and for days that don't exist."""
    plain = text.where(text.str.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}").fillna(False).astype(bool))
    iso = plain.str[6:] + "-" + plain.str[3:5] + "-" + plain.str[:2]
    return pd.to_datetime(iso, format="%Y-%m-%d", errors="coerce").dt.date


def every_day(trips: pd.DataFrame) -> pd.DataFrame:
    """One row for each day from ``start`` to ``end``, both included."""
    start, end = (trips[c].to_numpy().astype("datetime64[D]") for c in ("start", "end"))
    length = np.maximum((end - start).astype(np.int64) + 1, 0)
    row = np.repeat(np.arange(len(trips)), length)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    out = trips[["parent_agency", "trip_id"]].iloc[row]
    return out.assign(day=(start[row] + nth).astype(object))


def busiest_day(days: pd.DataFrame) -> pd.DataFrame:
    """The days of one agency and month (``day``, ``n_trips``) as one row."""
    peak = days.sort_values(["n_trips", "day"], ascending=[False, True]).iloc[0]
    return pd.DataFrame({"parent_agency": [peak["parent_agency"]], "month": [peak["month"]],
                         "trip_days": [days["n_trips"].sum()], "peak_day": [peak["day"]], "peak_trips": [peak["n_trips"]]})


def travel_peaks(expenses: DataFrame, parse_date: Callable[[pd.Series], pd.Series] = parse_day_month_year,
                 expand_days: Callable[[pd.DataFrame], pd.DataFrame] = every_day,
                 summarize: Callable[[pd.DataFrame], pd.DataFrame] = busiest_day, schema: str = PEAKS) -> DataFrame:
    """One summary for each agency and month with a trip under way.

    ``parse_date`` turns a series of text into dates; rows without both dates
    are left out. ``expand_days`` gives (parent_agency, trip_id, day) for frames
    of (parent_agency, trip_id, start, end). ``summarize`` gets the days of one
    agency and month (parent_agency, month, day, n_trips) and returns rows of
    ``schema``. A trip counts once a day, however many rows list it. Trips are
    counted by Spark before the last step, so its frames never exceed 31 rows.
    """
    listed = expenses.select("parent_agency", "trip_id", "start_date", "end_date").distinct()
    dated = apply_scalar_udf(apply_scalar_udf(listed, parse_date, "date", ["start_date"], "start"),
                             parse_date, "date", ["end_date"], "end")
    spans = dated.where("start is not null and end is not null").select("parent_agency", "trip_id", "start", "end")
    daily = expand_rows(spans, expand_days, DAYS).distinct().groupBy("parent_agency", "day").agg(
        F.count(F.lit(1)).alias("n_trips"))
    months = daily.select("parent_agency", F.trunc("day", "month").alias("month"), "day", "n_trips")
    return aggregate_groups(months, ["parent_agency", "month"], summarize, schema)


def agency_travel_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest travel day of each agency and month."""
    return travel_peaks(read_table(spark, data_dir, "travel_expenses"))


AGENCY_TRAVEL_PEAKS_SQL = """
WITH t AS (
  SELECT parent_agency, trip_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(start_date, '%d/%m/%Y') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(end_date, '%d/%m/%Y') AS DATE) END AS e
  FROM travel_expenses),
d AS (SELECT DISTINCT parent_agency, trip_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM t WHERE s <= e),
n AS (SELECT parent_agency, day, count(*) AS n FROM d GROUP BY ALL)
SELECT parent_agency, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS trip_days,
       min_by(day, (-n, day)) AS peak_day, max(n) AS peak_trips
FROM n GROUP BY parent_agency, date_trunc('month', day)
"""
