"""Hard negatives against scores computed pair by pair over small, made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, block string, score string"


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.3) for _ in range(12)] for _ in range(3)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)], draw.randrange(3)) for i in range(150)]
    rows += [(i, centres[0], i % 2) for i in range(150, 190)]  # ties
    rows += [(200, None, 1), (201, [0.5, None], 1), (202, [math.nan] * 12, 1), (203, [math.inf] * 12, 0), (204, centres[1], None),
             (None, centres[1], 1), (210, [], 1), (211, [0.9, -0.5], 1), (220, centres[1] * 2, 2), rows[10], rows[10]]
    return rows


def expected(rows, positives=5, negatives=5):
    whole = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = label, [math.floor(256 * x) for x in vector]
    out = []
    for a, (label, vector) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 16])
def test_same_as_pair_by_pair(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 2)
    rows = made_up_rows()
    vectors = spark.createDataFrame([(*r, "clash", None, "clash") for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    want = expected(rows)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_anchors_or_rows(spark):
    vectors = spark.createDataFrame([(1, [0.5], 1, "", "", ""), (2, [0.5], 2, "", "", "")], SCHEMA)
    assert mine_hard_negatives(vectors, F.col("vec_id") > 5).collect() == []
    assert mine_hard_negatives(vectors, F.col("vec_id") > 0).collect() == []
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") > 0).collect() == []


@pytest.mark.parametrize("size", [1, 2, 300, 2**20, 2**24])
def test_scores_are_inner_products(size):
    draw = np.random.default_rng(1)
    vectors, anchors = draw.integers(-size, size, (300, 24)), draw.integers(-size, size, (7, 24))
    bits = bit_planes(vectors)
    assert (scores(subset_sums(anchors, len(bits)), bits) == anchors @ vectors.T).all()


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(ValueError, match="64 bits"):
        subset_sums(np.full((1, 8), 2**40), 40)


def test_repeated_blocks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 8)
    vectors = spark.createDataFrame([(*r, "", "", "") for r in made_up_rows()], SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin [block" in plan
    assert "BroadcastHashJoin [block" not in plan
