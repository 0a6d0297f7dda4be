"""Station temperature extremes and reading-kind labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.labels import READING_KIND_LABELS, recode
from quarry.functions.numbers import fixed_text, to_fahrenheit
from quarry.operators.relational import count_by_key, max_by_key, min_by_key
from quarry.session import read_table


def station_extreme(readings: DataFrame, kind: str, highest: bool) -> DataFrame:
    """(station, fahrenheit, text): min (or max) reading of ``kind`` per station.

    ``kind`` matches case-sensitively; the filter reaches the Parquet scan.
    Values are tenths of a degree Celsius.
    """
    rows = readings.where((F.col("kind") == F.lit(kind)) & F.col("value").isNotNull())
    extreme = max_by_key if highest else min_by_key
    per_station = extreme(rows, "station", "value", name="_v")
    fahrenheit = to_fahrenheit(F.col("_v"))
    return per_station.select(
        "station", fahrenheit.alias("fahrenheit"), fixed_text(fahrenheit, 2, " F").alias("text")
    ).orderBy("station")


def kind_labels(readings: DataFrame) -> DataFrame:
    """(kind, label, known, n): rows per reading kind with its label."""
    counts = count_by_key(readings, "kind")
    label, known = recode(F.col("kind"), READING_KIND_LABELS, "other")
    return counts.select("kind", label.alias("label"), known.alias("known"), "n")


def daily_maximum(readings: DataFrame) -> DataFrame:
    """(station, day, tmax, is_filled) for every day between a station's first and last known maximum.

    A missing day lies on the straight line between the known days around it.
    Each known day brings the missing ones that follow it.
    """
    known = readings.where((F.col("kind") == "TMAX") & F.col("value").isNotNull()).groupBy("station", F.col("obs_date").alias("known")).agg(
        F.max("value").cast("double").alias("value"))
    in_order = Window.partitionBy("station").orderBy("known")
    spans = known.withColumns({"after": F.lead("known").over(in_order), "next": F.lead("value").over(in_order)})
    gap = F.coalesce(F.datediff("after", "known"), F.lit(1))
    days = spans.withColumn("gap", gap).withColumn("n", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    between = F.col("value") + (F.col("next") - F.col("value")) * F.col("n") / F.col("gap")
    return days.select("station", F.date_add("known", F.col("n")).alias("day"),
                       F.when(F.col("n") == 0, F.col("value")).otherwise(between).alias("tmax"), (F.col("n") > 0).alias("is_filled"))


# ---- jobs over a data folder ------------------------------------------------

def complete_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum temperatures of every station, without gaps."""
    return daily_maximum(read_table(spark, data_dir, "weather_readings"))


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station in Fahrenheit."""
    return station_extreme(read_table(spark, data_dir, "weather_readings"), "TMIN", highest=False)


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX per station in Fahrenheit."""
    return station_extreme(read_table(spark, data_dir, "weather_readings"), "TMAX", highest=True)


def weather_kind_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per kind with labels."""
    return kind_labels(read_table(spark, data_dir, "weather_readings"))


# ---- expected answers as DuckDB SQL over the tables as views ---------------

STATION_MIN_TEMPERATURE_SQL = """
WITH s AS (SELECT station, CAST(min(value) AS DOUBLE) * 0.18 + 32 AS f FROM weather_readings
           WHERE kind = 'TMIN' AND value IS NOT NULL GROUP BY station)
SELECT station, f AS fahrenheit, printf('%.2f F', f) AS text FROM s ORDER BY station
"""
STATION_MAX_TEMPERATURE_SQL = """
WITH s AS (SELECT station, CAST(max(value) AS DOUBLE) * 0.18 + 32 AS f FROM weather_readings
           WHERE kind = 'TMAX' AND value IS NOT NULL GROUP BY station)
SELECT station, f AS fahrenheit, printf('%.2f F', f) AS text FROM s ORDER BY station
"""
WEATHER_KIND_LABELS_SQL = """
SELECT kind,
       CASE kind WHEN 'TMAX' THEN 'maximum temperature' WHEN 'TMIN' THEN 'minimum temperature'
                 WHEN 'PRCP' THEN 'precipitation' ELSE 'other' END AS label,
       kind IN ('TMAX', 'TMIN', 'PRCP') AS known,
       count(*) AS n
FROM weather_readings GROUP BY kind
"""
COMPLETE_TEMPERATURES_SQL = """
WITH k AS (SELECT station, obs_date AS day, CAST(max(value) AS DOUBLE) AS v FROM weather_readings WHERE kind = 'TMAX' AND value IS NOT NULL GROUP BY ALL),
d AS (SELECT station, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k GROUP BY station),
b AS (SELECT d.station, d.day, p.day AS pd, p.v AS pv, n.day AS nd, n.v AS nv
      FROM d ASOF JOIN k p ON p.station = d.station AND p.day <= d.day ASOF JOIN k n ON n.station = d.station AND n.day >= d.day)
SELECT station, day, CASE WHEN pd = nd THEN pv ELSE pv + (nv - pv) * (day - pd) / (nd - pd) END AS tmax, pd <> nd AS is_filled FROM b
"""
