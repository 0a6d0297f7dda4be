"""Importance and closeness of vertices, from an edge list ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

#: Rounds between two checkpoints, each of which also measures the change.
ROUNDS_PER_CHECKPOINT = 5


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
              max_rounds: int = 500) -> DataFrame:
    """(id, score): the stationary scores of a walk that follows a random edge with probability ``damping``.

    Otherwise, and where no edge leaves, the walk goes on at any vertex. Scores
    sum to 1. Repeated edges and self links count each time. ``vertices`` has
    one row for each end of an edge.

    What the walk brings to all vertices alike only scales the scores. So the
    rounds leave it out, and the sum is set to 1 at the end. Scores grow in every
    round by a part of the growth before. After a few rounds that part is nearly
    the same for all vertices, so the growth still to come is added in advance.
    Scores are final once this estimate changes by no more than ``tolerance`` of
    itself from one checkpoint to the next. Parallel edges are summed up first,
    and shares are added on the map side, so a vertex with very many edges costs
    no more than its edges.
    """
    leaving = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    shares = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n")).join(leaving, "src").select(
        "src", "dst", (F.lit(damping) * F.col("_n") / F.col("_out")).alias("share"))
    shares = reliable_checkpoint(shares.repartition("src"))
    vertices = reliable_checkpoint(vertices.select("id"))
    scores = vertices.select("id", F.lit(1.0).alias("score"), *(F.lit(0.0).alias(c) for c in ("before", "earlier", "estimate")))
    for _ in range(0, max_rounds, ROUNDS_PER_CHECKPOINT):
        for _ in range(ROUNDS_PER_CHECKPOINT):
            known = scores.select(F.col("id").alias("src"), "score")
            received = shares.join(known, "src").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("share") * F.col("score")).alias("_received"))
            scores = scores.join(received, "id", "left").select(
                "id", (1 + F.coalesce("_received", F.lit(0.0))).alias("score"), F.col("score").alias("before"),
                F.col("before").alias("earlier"), "estimate")
        scores = reliable_checkpoint(scores)
        last, previous = scores.agg(F.sum(F.col("score") - F.col("before")), F.sum(F.col("before") - F.col("earlier"))).first()
        part = last / previous if previous else 0.0
        estimate = F.col("score") + (F.col("score") - F.col("before")) * F.lit(part / (1 - part))
        change, total = scores.agg(F.max(F.abs(1 - F.col("estimate") / estimate)), F.sum(estimate)).first()
        if change is None or change <= tolerance:
            return scores.select("id", (estimate / F.lit(total)).alias("score"))
        scores = scores.withColumn("estimate", estimate)
    raise RuntimeError(f"scores still change after {max_rounds} rounds")


def partner_closeness(edges: DataFrame) -> DataFrame:
    """(id, n_partners, n_triangles, closeness): how many of a vertex's partners are partners of one another.

    Partners share an edge in at least one direction; repeats count once and
    self links never. ``closeness`` is the part of all pairs of partners that
    are partners, null with a single one.

    Every pair is turned towards the end with more partners. A vertex then keeps
    a list of at most sqrt(2 * pairs) partners, however many it has, and a
    triangle is found once: at its two lesser corners, whose lists share the third.
    """
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs = reliable_checkpoint(pairs)
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    degrees = reliable_checkpoint(degrees)
    of = {end: degrees.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}")) for end in "ab"}
    swapped = F.struct("n_a", "a") > F.struct("n_b", "b")
    turned = pairs.join(of["a"], "a").join(of["b"], "b").select(
        F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("low"),
        F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("high"))
    lists = reliable_checkpoint(turned.groupBy("low").agg(F.collect_list("high").alias("highs")))
    sides = lists.select("low", "highs", F.explode("highs").alias("high")).join(
        lists.select(F.col("low").alias("high"), F.col("highs").alias("others")), "high")
    third = F.explode(F.array_intersect("highs", "others"))
    corners = sides.select("low", "high", third.alias("third")).select(F.explode(F.array("low", "high", "third")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("t"))
    n, t = F.col("n"), F.coalesce("t", F.lit(0))
    return degrees.join(triangles, "id", "left").select(
        "id", n.alias("n_partners"), t.alias("n_triangles"), F.when(n > 1, 2 * t / (n * (n - 1))).alias("closeness"))
