"""Communities, importance and partners of partners in the co-appearance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.centrality import page_rank, partner_closeness
from quarry.operators.graph import adjacency_to_edges, connected_components
from quarry.plans.heroes import vertices_of
from quarry.session import read_table, reliable_checkpoint


def communities(links: DataFrame, names: DataFrame) -> DataFrame:
    """(id, community, n_members): heroes joined by any chain of links share the smallest id among them."""
    found = connected_components(adjacency_to_edges(links)).withColumnRenamed("component", "community")
    members = reliable_checkpoint(vertices_of(links, names).select("id").join(found, "id", "left").select(
        "id", F.coalesce("community", "id").alias("community")))
    # Counted by community and joined back, since one community may hold nearly all heroes.
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(sizes, "community").select("id", "community", "n_members")


def importance(links: DataFrame, names: DataFrame) -> DataFrame:
    """(id, name, score): links from important heroes count for more; scores sum to 1."""
    vertices = reliable_checkpoint(vertices_of(links, names))
    return vertices.join(page_rank(vertices, adjacency_to_edges(links)), "id").select("id", "name", "score")


def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every hero and its size."""
    return communities(read_table(spark, data_dir, "hero_links"), read_table(spark, data_dir, "hero_names"))


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero's importance."""
    return importance(read_table(spark, data_dir, "hero_links"), read_table(spark, data_dir, "hero_names"))


def hero_partner_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each hero's partners are also partners of one another."""
    return partner_closeness(adjacency_to_edges(read_table(spark, data_dir, "hero_links"))).withColumnRenamed("id", "hero_id")


_PARTNERS_SQL = """
e AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM hero_links),
p AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst, src FROM e) WHERE a <> b)
"""
HERO_PARTNER_CLOSENESS_SQL = f"""
WITH {_PARTNERS_SQL},
n AS (SELECT a AS hero_id, count(*) AS n FROM p GROUP BY a),
t AS (SELECT x.a AS hero_id, count(*) AS t FROM p x JOIN p y ON x.a = y.a AND x.b < y.b JOIN p z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT hero_id, n AS n_partners, coalesce(t, 0) AS n_triangles, CASE WHEN n > 1 THEN 2 * coalesce(t, 0) / (n * (n - 1)) END AS closeness
FROM n LEFT JOIN t USING (hero_id)
"""
