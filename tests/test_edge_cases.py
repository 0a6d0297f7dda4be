"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import fixed_text, parse_decimal_comma, to_fahrenheit
from quarry.functions.text import space_tokens, word_tokens
from quarry.operators.graph import adjacency_to_edges, connection_counts, separation, shortest_hops, vertex_degrees
from quarry.operators.positions import with_global_position, with_group_position
from quarry.operators.regression import elastic_net_closed_form, fit_elastic_net, gradient_descent_weight
from quarry.operators.relational import (
    arg_max,
    collect_sorted_by_key,
    count_by_key,
    greatest_name,
    integer_mean_by_key,
    top_k,
)
from quarry.operators.splits import kfold_split, per_group_holdout
from quarry.plans.expenses import file_agency_summary, range_reports
from quarry.plans.hashtags import csv_line_tags
from quarry.sources.csv import read_csv_encoded, read_csv_schema
from quarry.sources.text import read_adjacency, read_dictionary, read_labeled_points, read_quoted_names
from quarry.streaming.messages import sliding_counts


def _tokens(spark, fn, text):
    return spark.createDataFrame([(text,)], "line string").select(fn(F.col("line")).alias("t")).first()["t"]


def test_space_split_keeps_leading_and_inner_empties(spark):
    assert _tokens(spark, space_tokens, " a  b  ") == ["", "a", "", "b"]
    assert _tokens(spark, space_tokens, "") == [""]
    assert _tokens(spark, space_tokens, "  ") == []
    assert _tokens(spark, lambda c: space_tokens(c, drop_empty=True), " a  b  ") == ["a", "b"]


def test_ascii_and_unicode_word_split(spark):
    assert _tokens(spark, word_tokens, "Niterói é.") == ["niter", "i"]
    assert _tokens(spark, lambda c: word_tokens(c, unicode=True), "Niterói é.") == ["niterói", "é"]
    assert _tokens(spark, word_tokens, "...") == []
    assert _tokens(spark, word_tokens, " Ab") == ["", "ab"]
    assert _tokens(spark, lambda c: word_tokens(c, drop_empty=True), " Ab") == ["ab"]


def test_integer_mean_truncates(spark):
    df = spark.createDataFrame([(18, 3), (18, 4)], "age int, f int")
    assert integer_mean_by_key(df, "age", "f").first()["mean"] == 3


def test_decimal_money_and_fahrenheit_text(spark):
    money = spark.createDataFrame([(decimal.Decimal("0.10"),)] * 10, "a decimal(12,2)")
    assert money.agg(F.sum("a")).first()[0] == decimal.Decimal("1.00")
    temp = spark.createDataFrame([(-100.0,)], "v float").select(fixed_text(to_fahrenheit(F.col("v")), 2, " F"))
    assert temp.first()[0] == "14.00 F"


def test_decimal_comma_amounts(spark):
    df = spark.createDataFrame(
        [("900,00",), ("1000,50",), (None,), ("1.234,56",), ("n/d",), ("-",), ("12,3,4",), ("€ 310,00",), (" 87,5 ",)],
        "t string",
    ).select(parse_decimal_comma(F.col("t")).alias("a"))
    vals = [r["a"] for r in df.collect()]
    assert vals == [decimal.Decimal("900.00"), decimal.Decimal("1000.50"), None, None, None, None, None, None,
                    decimal.Decimal("87.50")]
    summary = df.agg(F.max("a"), F.min("a"), F.avg("a"), F.count("a")).first()
    assert summary[0] == decimal.Decimal("1000.50") and summary[1] == decimal.Decimal("87.50")
    two = spark.createDataFrame([("900,00",), ("1000,50",), (None,)], "t string").select(
        parse_decimal_comma(F.col("t")).alias("a")
    )
    s = two.agg(F.max("a"), F.min("a"), F.avg("a"), F.count("a")).first()
    assert (s[0], s[1], s[2], s[3]) == (decimal.Decimal("1000.50"), decimal.Decimal("900.00"),
                                        decimal.Decimal("950.250000"), 2)


def test_windows_1252_files_read_back_unchanged(spark, scratch):
    # Made-up expense rows for the test, encoded as a legacy monthly file.
    text = "parent_agency;fare_text\nMinistério da Saúde – €;1234,56\n"
    with open(os.path.join(scratch, "viagens_test.csv"), "wb") as f:
        f.write(text.encode("windows-1252"))
    with open(os.path.join(scratch, "ignored.txt"), "wb") as f:
        f.write(b"not a csv\n")
    rows = read_csv_encoded(spark, scratch).collect()
    assert [(r["parent_agency"], r["fare_text"], r["source_file"]) for r in rows] == [
        ("Ministério da Saúde – €", "1234,56", "viagens_test.csv")
    ]


def test_raw_csv_line_hashtags(spark):
    # Made-up message lines; the text field ends at its first comma.
    header = "msg_id,author,posted_at,text"
    lines = spark.createDataFrame(
        [(header,), ("1,@x,2025-01-01,#A #a # #b!,#c",), (header,)], "line string"
    )
    got = {r["tag"]: r["n"] for r in csv_line_tags(lines).collect()}
    assert got == {"#a": 2, "#": 1, "#b!": 1}
    got2 = {r["tag"]: r["n"] for r in csv_line_tags(lines, min_length=2).collect()}
    assert got2 == {"#a": 2, "#b!": 1}


def test_names_missing_and_repeated(spark):
    names = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "item_id bigint, title string")
    counts = spark.createDataFrame([(1,), (2,), (3,)], "item_id bigint")
    got = counts.join(greatest_name(names, "item_id", "title"), "item_id", "left").orderBy("item_id").collect()
    assert [(r["item_id"], r["name"]) for r in got] == [(1, "b"), (2, None), (3, None)]


def test_ties_in_top_k_and_arg_max(spark):
    df = spark.createDataFrame([(7, 5), (3, 5), (1, 2)], "id bigint, n bigint")
    assert [r["id"] for r in top_k(df, [F.desc("n"), F.asc("id")], 1).collect()] == [3]
    assert arg_max(df, "n", "id").first()["id"] == 7


def _diamond(spark):
    return spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1)], "src bigint, dst bigint")


def test_separation_counts_arrivals(spark):
    edges = _diamond(spark)
    assert tuple(separation(edges, 1, 4).first()) == (2, 2)
    assert tuple(separation(edges, 1, 5).first()) == (3, 1)
    assert tuple(separation(edges, 1, 1).first()) == (0, 0)
    assert tuple(separation(edges, 1, 99).first()) == (None, 0)


def test_hop_distance_cap(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 12)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(1, 13)], "id bigint")
    got = dict(shortest_hops(vertices, edges, 1, 10).select("id", "distance").collect())
    assert got[1] == 0 and got[11] == 10 and 12 not in got


def test_connection_counts_and_degrees(spark):
    adj = spark.createDataFrame([(1, [2]), (2, [1]), (3, [])], "hero_id bigint, neighbors array<bigint>")
    assert dict(connection_counts(adj).collect()) == {1: 1, 2: 1, 3: 0}
    assert dict(vertex_degrees(adjacency_to_edges(adj)).collect()) == {1: 2, 2: 2}


def test_regression_on_five_points(spark):
    pts = spark.createDataFrame(
        [(-1.0, 1.1), (0.5, -0.4), (1.2, -1.3), (0.1, 0.0), (-0.6, 0.5)], "label double, x double"
    )
    assert round(gradient_descent_weight(pts).first()["weight"], 6) == -0.936361
    closed = elastic_net_closed_form(pts).first()
    assert (round(closed["slope"], 6), round(closed["intercept"], 6)) == (-0.61199, 0.02776)
    model = fit_elastic_net(pts, ["x"])
    assert abs(model.coefficients[0] - closed["slope"]) < 1e-6
    assert abs(model.intercept - closed["intercept"]) < 1e-6


def test_windows_are_half_open(spark):
    base = dt.datetime(2025, 1, 1, 0, 0, 0)
    tags = spark.createDataFrame([(base, "#t"), (base + dt.timedelta(seconds=300), "#t")], "ts timestamp, tag string")
    counts = sliding_counts(tags, lateness_seconds=None)
    assert counts.agg(F.max("n")).first()[0] == 1
    assert counts.count() == 600


def test_repeated_and_distinct_lists(spark):
    df = spark.createDataFrame([("c", "x"), ("c", "x"), ("c", "y")], "city string, p string")
    assert collect_sorted_by_key(df, "city", "p", "ps").first()["ps"] == ["x", "x", "y"]
    assert collect_sorted_by_key(df, "city", "p", "ps", distinct=True).first()["ps"] == ["x", "y"]


def test_expense_files_stack_and_reports_merge(spark):
    # Made-up expense rows: one agency in two monthly files.
    rows = [("1/2025", "a.csv", "Ag", "R", "D", "T", "10,00", "1,00"),
            ("2/2025", "b.csv", "Ag", "R", "D", "T", "20,00", None)]
    df = spark.createDataFrame(
        rows, "trip_id string, source_file string, parent_agency string, requesting_agency string, "
              "destinations string, job_title string, fare_text string, per_diem_text string")
    assert file_agency_summary(df).count() == 2
    reports = range_reports(df)
    assert reports.count() == 5
    per_diem = reports.where(F.col("report") == "per_diem_by_parent_agency").first()
    assert per_diem["total"] == decimal.Decimal("1.00") and per_diem["mean"] == decimal.Decimal("1.000000")


def test_holdout_ranges_and_cap(spark):
    rows = [(1, i, 3.0, dt.datetime(2025, 1, 1) + dt.timedelta(days=i)) for i in range(12)]
    rows += [(2, i, 4.0, dt.datetime(2025, 2, 1) + dt.timedelta(days=i)) for i in range(3)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    order = [F.asc("rated_at"), F.asc("item_id"), F.asc_nulls_first("rating")]
    first = per_group_holdout(df, "user_id", order, 1, 10)
    second = per_group_holdout(df, "user_id", order, 11, 20)
    assert first.where("user_id = 1 AND is_test").count() == 10
    assert second.where("user_id = 1 AND is_test").count() == 2
    both = first.alias("a").join(second.alias("b"), ["user_id", "item_id"]).where("a.is_test AND b.is_test")
    assert both.count() == 0
    capped = per_group_holdout(df, "user_id", order, 1, 10, max_test=11)
    assert capped.where("is_test").count() == 11
    assert capped.where("user_id = 2 AND is_test").count() == 1


def test_positions_split_a_dominant_group(spark):
    # One group holds a third of the rows; positions must still be exact.
    rows = [(0, i % 97, i) for i in range(3000)] + [(g, i, i) for g in range(1, 200) for i in range(30)]
    df = spark.createDataFrame(rows, "g bigint, k bigint, v bigint").repartition(8)
    numbered = with_group_position(df, ["g"], [F.asc("k"), F.asc("v")], "num").toPandas()
    want = numbered.sort_values(["g", "k", "v"]).groupby("g").cumcount() + 1
    assert (numbered.sort_values(["g", "k", "v"])["num"].to_numpy() == want.to_numpy()).all()
    pos = with_global_position(df, [F.asc("g"), F.asc("k"), F.asc("v")], "p").toPandas()
    assert sorted(pos["p"]) == list(range(1, len(rows) + 1))
    folds = kfold_split(df, [F.asc("g"), F.asc("k"), F.asc("v")], 7).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_csv_schema_turns_bad_values_to_null(spark, scratch):
    # Made-up member lines, one with an age that is not a number.
    with open(os.path.join(scratch, "m.csv"), "w", encoding="utf-8") as f:
        f.write("1,Niterói ,F,30\n2,,M,abc\n3,Rio,,\n")
    got = read_csv_schema(spark, scratch, "member_id bigint, city string, sex string, age int").orderBy("member_id")
    assert [tuple(r) for r in got.collect()] == [(1, "Niterói ", "F", 30), (2, None, "M", None), (3, "Rio", None, None)]


def test_text_readers(spark, scratch):
    # Made-up catalog lines; the first holds a deliberately undecodable byte.
    d1 = os.path.join(scratch, "dict")
    os.makedirs(d1)
    with open(os.path.join(d1, "t.txt"), "wb") as f:
        f.write(b"1|Caf\xe9 (1999)|x\n1|Abc|y\n2||z\n3|Ok\n")
    got = dict(read_dictionary(spark, d1).collect())
    assert got == {1: "Caf� (1999)", 3: "Ok"}
    # Made-up hero names.
    d2 = os.path.join(scratch, "names")
    os.makedirs(d2)
    with open(os.path.join(d2, "n.txt"), "w", encoding="utf-8") as f:
        f.write('5 "  Spider "\n6\n7 ""\n8 "Storm"\n')
    assert sorted(tuple(r) for r in read_quoted_names(spark, d2).collect()) == [(5, "Spider"), (8, "Storm")]
    d3 = os.path.join(scratch, "adj")
    os.makedirs(d3)
    with open(os.path.join(d3, "a.txt"), "w", encoding="utf-8") as f:
        f.write("1  2 3  \n4\n\n1 5\n")
    assert sorted((r[0], tuple(r[1])) for r in read_adjacency(spark, d3).collect()) == [
        (1, (2, 3)), (1, (5,)), (4, ())
    ]
    d4 = os.path.join(scratch, "pts")
    os.makedirs(d4)
    with open(os.path.join(d4, "p.txt"), "w", encoding="utf-8") as f:
        f.write("-1.0,1.1\n0.5,-0.4,2.0\n")
    assert [(r[0], list(r[1])) for r in read_labeled_points(spark, d4).collect()] == [(-1.0, [1.1]), (0.5, [-0.4, 2.0])]


def test_counting_keeps_null_groups(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "c string")
    assert {r["c"]: r["n"] for r in count_by_key(df, "c").collect()} == {None: 2, "x": 1}


def test_hub_parts_keep_search_exact(spark):
    # Vertex 1 is a hub with many out-edges; dealing them into parts must not change answers.
    edges = spark.createDataFrame(
        [(1, i) for i in range(2, 40)] + [(i, i + 100) for i in range(2, 40)] + [(139, 1), (5, 5), (1, 2)],
        "src bigint, dst bigint",
    )
    vertices = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    plain = sorted(tuple(r) for r in shortest_hops(vertices, edges, 1).collect())
    dealt = sorted(tuple(r) for r in shortest_hops(vertices, edges, 1, part_edges=5).collect())
    assert plain == dealt and len(plain) == 1 + 38 + 38
    assert tuple(separation(edges, 1, 139, part_edges=5).first()) == (2, 1)
    assert tuple(separation(edges, 1, 102, part_edges=5).first()) == (2, 1)


# Made-up final seconds: (second, tag, n).
SECONDS = [(100, "#a", 2), (101, "#a", 1), (400, "#a", 1), (100, "#b", 5), (90, "#c", 3), (899, "#c", 3), (-5, "#d", 1), (2000, "#b", 1)]


def direct_windows(after, until):
    counts = {}
    for second, tag, n in SECONDS:
        for start in range(max(second - 299, after + 1), min(second, until) + 1):
            counts[start, tag] = counts.get((start, tag), 0) + n
    return counts


@pytest.mark.parametrize("after,until", [(-(2**62), 150), (-(2**62), 10_000), (0, 395), (120, 120), (150, 151)])
def test_window_runs_match_direct_windows(spark, after, until):
    from quarry.streaming.panes import SECOND_SCHEMA, single_windows, window_runs

    runs = window_runs(spark.createDataFrame(SECONDS, SECOND_SCHEMA), 300, F.lit(after), F.lit(until))
    windows = single_windows(runs).collect()
    got = {(r.start, r.tag): r.n for r in windows}
    assert len(got) == len(windows) and got == direct_windows(after, until)


@pytest.mark.parametrize("k", [1, 2, 10])
def test_window_ranks_equal_ranked_counts(spark, k):
    from quarry.streaming.messages import rank_windows
    from quarry.streaming.panes import SECOND_SCHEMA, window_counts, window_ranks, window_runs

    runs = window_runs(spark.createDataFrame(SECONDS, SECOND_SCHEMA), 300, F.lit(-1000), F.lit(3000))
    want = sorted(tuple(r) for r in rank_windows(window_counts(runs, 300), k).collect())
    assert want and sorted(tuple(r) for r in window_ranks(runs, 300, k).collect()) == want


def test_union_and_seeded_split(spark):
    from quarry.operators.relational import union_all
    from quarry.operators.splits import random_split_column

    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id bigint")
    assert sorted(tuple(r) for r in union_all([a, b, a]).collect()) == [(1, "x"), (1, "x"), (2, "y")]
    df = spark.range(2000).repartition(4)
    first = random_split_column(df, [0.5, 0.5], seed=7).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in first}
    assert set(sizes) == {0, 1} and sum(sizes.values()) == 2000 and 800 < sizes[0] < 1200


def test_dominant_group_is_sorted_across_partitions(spark):
    # Group 0 holds two thirds of the rows; the range-partitioned sort must split it.
    from quarry.operators.positions import with_global_position

    rows = [(0, i) for i in range(4000)] + [(g, 0) for g in range(1, 2001)]
    df = spark.createDataFrame(rows, "g bigint, v bigint").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = df.orderBy("g", "v").select("g", F.spark_partition_id().alias("p"))
        assert ordered.where("g = 0").select("p").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    pos = with_global_position(df, [F.asc("g"), F.asc("v")], "p").where("g = 0").agg(F.min("p"), F.max("p")).first()
    assert tuple(pos) == (1, 4000)


def test_hub_edges_spread_over_partitions(spark):
    # Vertex 1 is a hub; its edges must not sit in a single partition.
    from quarry.operators.graph import SearchGraph

    edges = spark.createDataFrame([(1, i) for i in range(2, 200)] + [(i, 1) for i in range(2, 50)],
                                  "src bigint, dst bigint")
    graph = SearchGraph(edges, part_edges=25, edges_per_partition=20)
    assert graph.partitions > 1 and graph.several.count() == 1
    spread = graph.edges.where("src = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    reached = graph.step(spark.createDataFrame([(1,)], "id bigint"))
    assert reached.count() == 198
