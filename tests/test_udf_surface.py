"""User-function operators agree with their built-in equivalents."""

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal_comma
from quarry.operators.udf import aggregate_groups, apply_scalar_udf, expand_rows


def test_scalar_udf_matches_builtin_parser(spark):
    df = spark.createDataFrame([("1234,56",), ("n/d",), (None,), (" 87,50 ",), ("-3",)], "t string")

    def parse(s: pd.Series) -> pd.Series:
        s = s.str.strip()
        ok = s.str.fullmatch(r"-?[0-9]+(,[0-9]{1,2})?").fillna(False).astype(bool)
        return s.where(ok).str.replace(",", ".").astype(float)

    got = apply_scalar_udf(df, parse, "double", ["t"], "v").select(
        "t", "v", parse_decimal_comma(F.col("t")).cast("double").alias("b")
    )
    for row in got.collect():
        assert row["v"] == row["b"] or (row["v"] is None and row["b"] is None)


def test_expand_rows_matches_explode(spark):
    df = spark.createDataFrame([(1, [2, 3]), (2, []), (3, [3])], "src bigint, nbrs array<bigint>")

    def edges(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.explode("nbrs").dropna(subset=["nbrs"])
        return pd.DataFrame({"src": out["src"].astype("int64"), "dst": out["nbrs"].astype("int64")})

    got = sorted(tuple(r) for r in expand_rows(df, edges, "src bigint, dst bigint").collect())
    want = sorted(tuple(r) for r in df.select("src", F.explode("nbrs").alias("dst")).collect())
    assert got == want


def test_aggregate_groups_matches_builtin(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0)], "k string, x double")

    def mean(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "m": [pdf["x"].mean()]})

    got = sorted(tuple(r) for r in aggregate_groups(df, ["k"], mean, "k string, m double").collect())
    want = sorted(tuple(r) for r in df.groupBy("k").agg(F.avg("x").alias("m")).collect())
    assert got == want
