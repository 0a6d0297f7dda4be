"""Next-day maximum temperatures, from the readings of the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import fit_scaled_gradient_descent
from quarry.session import read_table

KINDS = ["TMAX", "TMIN", "PRCP"]


def full_days(readings: DataFrame) -> DataFrame:
    """(station, forecast_date, TMAX, TMIN, PRCP, actual) for days with all three readings.

    A maximum serves twice: as a reading of its day and as the outcome of the
    day before. Each is sent to both days, so one aggregation finds both.
    """
    known = readings.where(F.col("kind").isin(KINDS) & F.col("value").isNotNull())
    uses = F.array(
        F.struct(F.date_add("obs_date", 1).alias("forecast_date"), F.col("kind").alias("use")),
        F.when(F.col("kind") == "TMAX", F.struct(F.col("obs_date").alias("forecast_date"), F.lit("actual").alias("use"))),
    )
    rows = known.select("station", F.col("value").cast("double").alias("value"), F.inline(F.array_compact(uses)))
    value = {use: F.max(F.when(F.col("use") == use, F.col("value"))).alias(use) for use in [*KINDS, "actual"]}
    days = rows.groupBy("station", "forecast_date").agg(*value.values())
    return days.where(" and ".join(f"{kind} is not null" for kind in KINDS))


def forecast_maximum(readings: DataFrame) -> DataFrame:
    """(station, forecast_date, actual, predicted) in tenths of a degree Celsius, learned from all days with an outcome."""
    days = full_days(readings)
    model = fit_scaled_gradient_descent(days.where("actual is not null"), KINDS, "actual")
    predicted: Column = F.lit(None).cast("double") if model is None else model.predict()
    return days.select("station", "forecast_date", "actual", predicted.alias("predicted"))


def next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's maximum temperature for the day after each full day of readings."""
    return forecast_maximum(read_table(spark, data_dir, "weather_readings"))
