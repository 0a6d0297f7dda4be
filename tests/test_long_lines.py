"""Text functions on single long lines, which must take time in proportion to their length."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import last_number_after_space, parse_decimal_comma, strip_space
from quarry.functions.text import space_tokens, word_tokens
from quarry.operators.graph import connected_components
from quarry.sources.text import read_lines


@pytest.mark.parametrize("function, line, expected", [
    (lambda c: F.size(space_tokens(c)), "a" + " " * 100_000 + "b ", 100_001),
    (lambda c: F.size(word_tokens(c)), "a" + "-" * 100_000 + "b--", 2),
    (lambda c: F.length(strip_space(c)), " a" + " " * 100_000 + "b\t", 100_002),
    (last_number_after_space, "x" * 100_000, None),
    (last_number_after_space, "x 12 3y " + " " * 100_000, 3),
])
def test_long_line(spark, function, line, expected):
    frame = spark.createDataFrame([(line,)], "line string").select(function(F.col("line")).alias("v"))
    began = time.monotonic()
    assert frame.first().v == expected
    assert time.monotonic() - began < 10


def test_amount_too_large_is_null(spark):
    frame = spark.createDataFrame([("1" * 30,), ("12,5",)], "t string")
    assert [r.v for r in frame.select(parse_decimal_comma(F.col("t")).cast("string").alias("v")).collect()] == [None, "12.50"]


def test_carriage_return_stays_in_its_line(spark, scratch):
    with open(os.path.join(scratch, "lines.txt"), "w", newline="") as file:
        file.write("a\rb\nc\n")
    assert [r.line for r in read_lines(spark, scratch, separator="\n").collect()] == ["a\rb", "c"]


def test_connected_components(spark):
    chain = [(i + 1, i) for i in range(10, 40)]
    edges = spark.createDataFrame([*chain, (1, 2), (3, 2), (5, 5), (None, 1), (60, 41), (60, 50), (2, 1)], "src bigint, dst bigint")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 1: 1, 2: 1, 3: 1, 60: 41, 50: 41, 41: 41}
