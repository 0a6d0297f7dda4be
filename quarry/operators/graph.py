"""Graph operators over an edge list ``(src, dst)``.

Search runs level by level as joins: the frontier is joined to the edges on
``src``, new vertices are kept with an anti-join against the visited set, and
the new vertices of every level are added to a table in the shared folder, so lost
executors do not replay earlier levels. The deduplicated edge table is
hash-partitioned once and reused by every level, so only the (usually much
smaller) frontier is shuffled per level; a vertex's edges are dealt into parts
in proportion to their number (see ``SearchGraph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint, work_dir


def adjacency_to_edges(adjacency: DataFrame, id_col: str = "hero_id", neighbors_col: str = "neighbors") -> DataFrame:
    """(src, dst): one directed edge per listed neighbour; repeats and self links kept."""
    return adjacency.select(F.col(id_col).alias("src"), F.explode(neighbors_col).alias("dst"))


def connection_counts(adjacency: DataFrame, id_col: str = "hero_id", neighbors_col: str = "neighbors") -> DataFrame:
    """(id, n): listed neighbours summed over all lines of an id; a bare id counts 0."""
    return adjacency.groupBy(id_col).agg(F.sum(F.size(neighbors_col)).cast("bigint").alias("n"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """(id, degree): in-degree plus out-degree; a self link adds 2; isolated ids have no row."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def build_vertices(ids: DataFrame, names: DataFrame, edges: DataFrame, default: str = "Nobody") -> DataFrame:
    """(id, name): every id of ``ids`` and every edge endpoint, named from the
    one-row-per-id dictionary ``names`` or ``default``."""
    all_ids = (
        ids.select("id")
        .unionByName(edges.select(F.col("src").alias("id")))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    return all_ids.join(names, on="id", how="left").select(
        "id", F.coalesce(F.col("name"), F.lit(default)).alias("name")
    )


#: Distinct edges of one vertex that a part holds.
PART_EDGES = 100_000
#: Search tables get one partition per this many distinct edges, up to the
#: session's shuffle partition count.
EDGES_PER_PARTITION = 2_000_000


class SearchGraph:
    """Distinct edges laid out for repeated frontier joins.

    Each vertex has one part for every ``part_edges`` of its out-edges, and an
    edge's part comes from the hash of its target. Edges are hash-partitioned by
    (src, part) and checkpointed once, so each search level shuffles only the
    frontier, in which a vertex stands once for each of its parts. Visited
    vertices are a Parquet table with one folder for each distance.
    """

    def __init__(self, edges: DataFrame, part_edges: int = PART_EDGES, edges_per_partition: int = EDGES_PER_PARTITION):
        self.spark, self.path = edges.sparkSession, work_dir(edges.sparkSession, "search")
        distinct = reliable_checkpoint(edges.select("src", "dst").distinct())
        ceiling = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.partitions = max(1, min(ceiling, -(-distinct.count() // edges_per_partition)))
        degrees = distinct.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("_parts"))
        # Vertices with a single part need no row, so Spark can pick a cheap join by the table's size.
        self.several = reliable_checkpoint(degrees.where(F.col("_parts") > 1))
        part = F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1))).cast("int")
        laid_out = distinct.join(self.several, on="src", how="left").select("src", "dst", part.alias("part"))
        self.edges = reliable_checkpoint(laid_out.repartition(self.partitions, "src", "part"))

    def step(self, frontier: DataFrame) -> DataFrame:
        """(id): targets of the edges leaving the vertices in ``frontier`` (column id), deduplicated."""
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
        fanned = frontier.select(F.col("id").alias("src")).join(self.several, on="src", how="left").select(
            "src", parts.alias("part"))
        return fanned.join(self.edges, on=["src", "part"]).select(F.col("dst").alias("id")).distinct()

    def visit(self, vertices: DataFrame, distance: int) -> DataFrame:
        """(id): ``vertices``, after they were written as those at ``distance``."""
        path = f"{self.path}/distance={distance}"
        vertices.select(F.col("id").cast("bigint")).write.parquet(path)
        return self.spark.read.schema("id bigint").parquet(path)

    def visited(self) -> DataFrame:
        """(id, distance) of all vertices written so far."""
        return self.spark.read.schema("id bigint, distance int").parquet(self.path)

    def next_level(self, frontier: DataFrame, distance: int) -> DataFrame:
        """(id): vertices one edge from ``frontier`` that no earlier level has."""
        return self.visit(self.step(frontier).join(self.visited(), on="id", how="left_anti"), distance)


def shortest_hops(vertices: DataFrame, edges: DataFrame, source: int, max_depth: int = 10,
                  stop_at: int | None = None, **layout) -> DataFrame:
    """(id, distance): least hops from ``source`` along edge direction, for every
    vertex reached within ``max_depth``; the source has distance 0.

    Each level writes only its new vertices and costs one small aggregate, which
    tells whether there are any (and whether ``stop_at`` is among them). With
    ``stop_at`` the search ends after the level that reaches that vertex.
    """
    graph = SearchGraph(edges, **layout)
    level = graph.visit(vertices.where(F.col("id") == F.lit(source)).select("id").distinct(), 0)
    for depth in range(1, max_depth + 1):
        level = graph.next_level(level, depth)
        hit = F.lit(False) if stop_at is None else F.max(F.col("id") == F.lit(stop_at))
        found = level.agg(F.count(F.lit(1)).alias("n"), hit.alias("hit")).first()
        if found["n"] == 0 or found["hit"]:
            break
    return graph.visited()


def separation(edges: DataFrame, source: int, target: int, max_depth: int = 10, **layout) -> DataFrame:
    """(distance, n_arrivals): breadth-first search from ``source`` that stops at ``target``.

    ``n_arrivals`` counts the edges (repeats included) from vertices at
    distance - 1 into the target. Source equal to target gives (0, 0); no path
    within ``max_depth`` gives (null, 0). Each level costs one aggregate (the
    frontier size and its edges into the target) and one write of its new vertices.
    """
    spark = edges.sparkSession
    schema = "distance int, n_arrivals bigint"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    graph = SearchGraph(edges, **layout)
    # Edges into the target, repeats counted, per source vertex.
    into_target = reliable_checkpoint(
        edges.where(F.col("dst") == F.lit(target)).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_into"))
    )
    level = graph.visit(graph.edges.where(F.col("src") == F.lit(source)).select(F.col("src").alias("id")).distinct(), 0)
    for depth in range(1, max_depth + 1):
        found = level.join(into_target, on="id", how="left").agg(
            F.count(F.lit(1)).alias("size"), F.sum(F.coalesce("_into", F.lit(0))).alias("arrivals")
        ).first()
        if found["size"] == 0:
            break
        if found["arrivals"] > 0:
            return spark.createDataFrame([(depth, int(found["arrivals"]))], schema)
        level = graph.next_level(level, depth)
    return spark.createDataFrame([(None, 0)], schema)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component): for each vertex of an edge, the smallest vertex that it can reach, direction ignored.

    Edges are turned towards ever smaller vertices until each component is a
    star around its smallest one. First every vertex passes the smallest vertex
    it knows to its larger neighbours, then to its smaller ones. Both steps
    aggregate by vertex and join the result back, so a hub is no more than one
    value; each round is checkpointed. Self links and null ends are ignored.
    """
    ends = (F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    stars = reliable_checkpoint(edges.where("src is not null and dst is not null and src <> dst").select(*ends).distinct())
    seen = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
        larger = both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        larger = larger.where("src <> dst").distinct()
        lowest = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(lowest, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        stars = reliable_checkpoint(smaller.where("src <> dst").distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    roots = stars.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return stars.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)
