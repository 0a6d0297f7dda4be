"""Co-appearance graph of heroes: connection counts, the most connected hero,
edges, vertices, degrees, hop distances and degrees of separation.

Names come from ``hero_names`` trimmed of surrounding white space; empty and
null names are ignored and an id listed twice takes the greatest name in
binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.arrays import distinct_sorted, head, tail
from quarry.operators.graph import (
    adjacency_to_edges,
    build_vertices,
    connection_counts,
    separation,
    shortest_hops,
    vertex_degrees,
)
from quarry.operators.relational import arg_max, attach_names, attach_names_to_few, greatest_name, top_k
from quarry.session import read_table


def hero_dictionary(names: DataFrame) -> DataFrame:
    """(id, name): one trimmed, non-empty name per hero id."""
    return greatest_name(names, "hero_id", "name", trim=True, out_key="id")


def vertices_of(links: DataFrame, names: DataFrame, default: str = "Nobody") -> DataFrame:
    """(id, name) of every named hero and every edge endpoint."""
    ids = names.select(F.col("hero_id").alias("id"))
    return build_vertices(ids, hero_dictionary(names), adjacency_to_edges(links), default)


def hop_distances(links: DataFrame, names: DataFrame, source: int = 1, max_depth: int = 10) -> DataFrame:
    """(id, name, distance) for every vertex; distance null when not reached."""
    vertices = vertices_of(links, names)
    reached = shortest_hops(vertices, adjacency_to_edges(links), source, max_depth)
    return vertices.join(reached, on="id", how="left").select("id", "name", "distance")


def list_profile(links: DataFrame, probe: int = 1) -> DataFrame:
    """Per adjacency line: head, rest, size, distinct sorted, maximum, membership of ``probe``."""
    n = F.col("neighbors")
    return links.select(
        "hero_id",
        head(n).alias("first_neighbor"),
        tail(n).alias("rest"),
        F.size(n).alias("n_neighbors"),
        distinct_sorted(n).alias("distinct_sorted"),
        F.array_max(n).alias("max_neighbor"),
        F.array_contains(n, F.lit(probe)).alias("has_probe"),
    )


# ---- jobs over a data folder ------------------------------------------------

def _links(spark, data_dir):
    return read_table(spark, data_dir, "hero_links")


def _names(spark, data_dir):
    return read_table(spark, data_dir, "hero_names")


def hero_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed neighbours per hero."""
    return connection_counts(_links(spark, data_dir))


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero with the most co-appearances, ties to the larger id, with its name."""
    best = arg_max(connection_counts(_links(spark, data_dir)), "n", "hero_id")
    names = hero_dictionary(_names(spark, data_dir)).withColumnRenamed("id", "hero_id")
    return attach_names_to_few(best, names, "hero_id").select("hero_id", "name", "n")


def hero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per listed neighbour."""
    return adjacency_to_edges(_links(spark, data_dir))


def hero_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named hero and edge endpoint, with a default name."""
    return vertices_of(_links(spark, data_dir), _names(spark, data_dir))


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree plus out-degree per hero."""
    return vertex_degrees(adjacency_to_edges(_links(spark, data_dir)))


def hero_top_degrees_named(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-degree heroes that have a name."""
    degrees = vertex_degrees(adjacency_to_edges(_links(spark, data_dir)))
    named = degrees.join(hero_dictionary(_names(spark, data_dir)), on="id", how="inner")
    return top_k(named.select("id", "name", "degree"), [F.desc("degree"), F.asc("id")], k)


def hero_hop_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Hop distance from ``source`` to every vertex."""
    return hop_distances(_links(spark, data_dir), _names(spark, data_dir), source, max_depth)


def hero_named_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Hop distances to heroes that carry a name."""
    names = _names(spark, data_dir)
    distances = hop_distances(_links(spark, data_dir), names, source, max_depth)
    named = hero_dictionary(names).select("id")
    return distances.join(named, on="id", how="left_semi")


def hero_distance_sample(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10,
                         k: int = 100) -> DataFrame:
    """The ``k`` named heroes with the smallest ids and their hop distance from ``source``."""
    named = hero_named_distances(spark, data_dir, source, max_depth)
    return top_k(named, [F.asc("id")], k)


def hero_target_distance(spark: SparkSession, data_dir: str, source: int = 1, target: int = 1014,
                         max_depth: int = 10) -> DataFrame:
    """The target's (id, name, distance); a target that is not a vertex gives nulls."""
    links, names = _links(spark, data_dir), _names(spark, data_dir)
    vertices = vertices_of(links, names)
    reached = shortest_hops(vertices, adjacency_to_edges(links), source, max_depth, stop_at=target)
    wanted = spark.createDataFrame([(target,)], "id bigint")
    mine = vertices.join(F.broadcast(wanted), on="id", how="left_semi")
    return (
        wanted.join(mine, on="id", how="left")
        .join(reached.where(F.col("id") == F.lit(target)), on="id", how="left")
        .select("id", "name", "distance")
    )


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 1001, target: int = 1014,
                          max_depth: int = 10) -> DataFrame:
    """Distance and arrival count between two heroes."""
    return separation(adjacency_to_edges(_links(spark, data_dir)), source, target, max_depth)


def neighbor_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array facts per adjacency line."""
    return list_profile(_links(spark, data_dir))


# ---- expected answers as DuckDB SQL over the tables as views ---------------

_EDGES = "edges AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM hero_links)"
_NAMES = (
    "nm AS (SELECT hero_id AS id, max(trim(name, ' \t\n\r')) AS name FROM hero_names "
    "WHERE name IS NOT NULL AND trim(name, ' \t\n\r') <> '' GROUP BY hero_id)"
)
_VERTICES = (
    "vx AS (SELECT i.id, coalesce(nm.name, 'Nobody') AS name FROM "
    "(SELECT hero_id AS id FROM hero_names UNION SELECT src FROM edges UNION SELECT dst FROM edges) i "
    "LEFT JOIN nm USING (id))"
)


def _bfs(source: int) -> str:
    return (
        f"bfs(id, d) AS (SELECT {source}::BIGINT, 0 UNION "
        "SELECT e.dst, b.d + 1 FROM bfs b JOIN (SELECT DISTINCT src, dst FROM edges) e ON e.src = b.id "
        "WHERE b.d < 10), dist AS (SELECT id, CAST(min(d) AS INTEGER) AS distance FROM bfs GROUP BY id)"
    )


HERO_CONNECTION_COUNTS_SQL = "SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS n FROM hero_links GROUP BY hero_id"
MOST_CONNECTED_HERO_SQL = f"""
WITH {_NAMES}, c AS ({HERO_CONNECTION_COUNTS_SQL}),
best AS (SELECT hero_id, n FROM c ORDER BY n DESC, hero_id DESC LIMIT 1)
SELECT best.hero_id, nm.name, best.n FROM best LEFT JOIN nm ON nm.id = best.hero_id
"""
HERO_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges"
HERO_VERTICES_SQL = f"WITH RECURSIVE {_EDGES}, {_NAMES}, {_VERTICES} SELECT id, name FROM vx"
HERO_DEGREES_SQL = f"""
WITH {_EDGES} SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)
GROUP BY id
"""
HERO_TOP_DEGREES_NAMED_SQL = f"""
WITH {_EDGES}, {_NAMES},
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
SELECT deg.id, nm.name, deg.degree FROM deg JOIN nm USING (id) ORDER BY degree DESC, id LIMIT 10
"""
HERO_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_EDGES}, {_NAMES}, {_VERTICES}, {_bfs(1)}
SELECT vx.id, vx.name, dist.distance FROM vx LEFT JOIN dist USING (id)
"""
HERO_NAMED_DISTANCES_SQL = f"""
WITH RECURSIVE {_EDGES}, {_NAMES}, {_VERTICES}, {_bfs(1)}
SELECT vx.id, vx.name, dist.distance FROM vx LEFT JOIN dist USING (id) WHERE vx.id IN (SELECT id FROM nm)
"""
HERO_DISTANCE_SAMPLE_SQL = f"""
WITH RECURSIVE {_EDGES}, {_NAMES}, {_VERTICES}, {_bfs(1)}
SELECT vx.id, vx.name, dist.distance FROM vx LEFT JOIN dist USING (id) WHERE vx.id IN (SELECT id FROM nm)
ORDER BY vx.id LIMIT 100
"""
HERO_TARGET_DISTANCE_SQL = f"""
WITH RECURSIVE {_EDGES}, {_NAMES}, {_VERTICES}, {_bfs(1)}
SELECT t.id, vx.name, dist.distance FROM (SELECT 1014::BIGINT AS id) t
LEFT JOIN vx USING (id) LEFT JOIN dist USING (id)
"""
DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_EDGES}, {_bfs(1001)},
t AS (SELECT distance FROM dist WHERE id = 1014)
SELECT t.distance, (SELECT count(*) FROM edges e JOIN dist d ON d.id = e.src
                    WHERE e.dst = 1014 AND d.distance = t.distance - 1) AS n_arrivals FROM t
UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM t)
"""
NEIGHBOR_LIST_PROFILE_SQL = """
SELECT hero_id, neighbors[1] AS first_neighbor, neighbors[2:] AS rest, CAST(len(neighbors) AS INTEGER) AS n_neighbors,
       list_sort(list_distinct(neighbors)) AS distinct_sorted, list_max(neighbors) AS max_neighbor,
       list_contains(neighbors, 1) AS has_probe
FROM hero_links
"""
