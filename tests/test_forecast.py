"""The next-day forecast against the same model computed with numpy."""

import numpy as np

from quarry.plans.forecast import forecast_maximum, next_day_temperature
from tests.compare import duck_over
from tests.conftest import data_dir

DAYS_SQL = """
WITH v AS (SELECT DISTINCT station, obs_date, kind, CAST(value AS DOUBLE) AS v FROM weather_readings WHERE value IS NOT NULL),
d AS (SELECT a.station, CAST(a.obs_date + INTERVAL 1 DAY AS DATE) AS day, a.v AS tmax, b.v AS tmin, c.v AS prcp
      FROM v a JOIN v b USING (station, obs_date) JOIN v c USING (station, obs_date)
      WHERE a.kind = 'TMAX' AND b.kind = 'TMIN' AND c.kind = 'PRCP')
SELECT d.*, n.v AS actual FROM d LEFT JOIN v n ON n.station = d.station AND n.obs_date = d.day AND n.kind = 'TMAX' ORDER BY 1, 2
"""


def test_forecast_is_the_gradient_descent_of_scaled_days(spark):
    got = next_day_temperature(spark, data_dir("odd")).toPandas().sort_values(["station", "forecast_date"])
    days = duck_over(data_dir("odd")).execute(DAYS_SQL).df()
    assert got["actual"].fillna(-999).tolist() == days["actual"].fillna(-999).tolist()
    known = days[days["actual"].notna()]
    x, y = known[["tmax", "tmin", "prcp"]].to_numpy(), known["actual"].to_numpy()
    scaled, label, w = (x - x.mean(0)) / x.std(0), (y - y.mean()) / y.std(), np.zeros(3)
    for t in range(1, 101):
        eta = 1 / np.sqrt(t)
        new = w * (1 - eta * 0.01) - eta * (scaled.T @ (scaled @ w - label)) / len(y)
        change, w = np.linalg.norm(new - w), new
        if t > 1 and change < 0.001 * max(np.linalg.norm(w), 1):
            break
    want = y.mean() + y.std() * ((days[["tmax", "tmin", "prcp"]].to_numpy() - x.mean(0)) / x.std(0)) @ w
    assert np.allclose(got["predicted"], want, rtol=1e-6)
    assert np.sqrt(((got["predicted"].to_numpy() - days["actual"]) ** 2).mean()) < y.std() / 2


def test_constant_readings_and_no_training_days(spark):
    schema = "station string, obs_date string, kind string, value float"
    rows = [("a", f"2025-01-0{d}", k, 5.0) for d in (1, 2, 3) for k in ("TMAX", "TMIN", "PRCP")]
    readings = spark.createDataFrame(rows, schema).selectExpr("station", "date(obs_date) AS obs_date", "kind", "value")
    assert [tuple(r)[2:] for r in forecast_maximum(readings).orderBy("forecast_date").collect()] == [(5.0, 5.0), (5.0, 5.0), (None, 5.0)]
    assert [tuple(r)[2:] for r in forecast_maximum(readings.where("obs_date = '2025-01-01'")).collect()] == [(None, None)]
    assert forecast_maximum(readings.limit(0)).collect() == []
