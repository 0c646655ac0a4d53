"""Iterative graph algorithms on edge DataFrames: connected components and weighted PageRank.

Each iteration joins the edge table with the current vertex state and
aggregates, so the work is spread over the cluster by vertex key (hub
vertices are combined map-side).  The state of every iteration is stored in
the session's shared checkpoint folder: lineage stays one iteration long,
and a lost executor only costs the work since the last stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir, save_table


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b``; self-loops dropped."""
    return (edges.where(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())


def _flatten(parents: DataFrame) -> DataFrame:
    """Replace every vertex's parent by the root of its tree (pointer jumping, log of the depth)."""
    while True:
        up = parents.select(F.col("id").alias("parent"), F.col("parent").alias("_up"))
        jumped = save_table(parents.join(up, "parent", "left")
                            .select("id", F.coalesce("_up", "parent").alias("parent"),
                                    F.col("_up").isNotNull().alias("_moved")), "components")
        parents = jumped.select("id", "parent")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    ``vertices`` has column ``id``; ``edges`` has undirected ``a``, ``b``.
    Rounds of contraction: every vertex with a smaller neighbour hooks onto
    the smallest one, the trees are flattened by pointer jumping, and the
    edges are rewritten between the roots, dropping those inside a tree.
    Of two neighbours at most one is a root, so each round removes at least
    half of the vertices that still have edges: the number of rounds grows
    with the log of the vertex count whatever the shape of the graph.  Every
    join reads two stored tables, so adaptive execution can split the rows of
    a hub or of a giant component over many tasks.
    """
    edges = save_table(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       "components")
    left = edges.where(F.col("a") != F.col("b"))
    labels = (vertices.select("id").unionByName(edges.select(F.col("a").alias("id")))
              .unionByName(edges.select(F.col("b").alias("id"))).distinct()
              .select("id", F.col("id").alias("label")))
    while not left.isEmpty():
        hooks = save_table(left.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent")), "components")
        roots = _flatten(hooks)
        for end in ("a", "b"):
            left = (left.join(roots.select(F.col("id").alias(end), F.col("parent").alias("_root")), end, "left")
                    .withColumn(end, F.coalesce("_root", end)).drop("_root"))
        left = save_table(undirected_edges(left, "a", "b"), "components")
        labels = (labels.join(roots.select(F.col("id").alias("label"), "parent"), "label", "left")
                  .select("id", F.coalesce("parent", "label").alias("label")))
    return labels


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank of the directed graph ``edges(src, dst, weight)`` (weights summed per pair).

    rank(v) = (1 - d)/N + d * (sum over in-edges of rank(u) * w(u,v) / out(u) + dangling / N),
    where dangling is the total rank of vertices without out-edges, so ranks
    sum to 1.  Iterates until the largest relative change is below ``tol``.
    Returns ``address``, ``rank`` and ``out_weight`` (NULL without out-edges).
    """
    ensure_checkpoint_dir(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = w.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = (w.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
            .checkpoint())
    vertices = (w.select(F.col("src").alias("address")).unionByName(w.select(F.col("dst").alias("address")))
                .distinct().join(out.withColumnRenamed("src", "address"), "address", "left").checkpoint())
    n = vertices.count()
    if n == 0:
        return vertices.select("address", F.lit(None).cast("double").alias("rank"), "out_weight")
    state = vertices.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = state.agg(F.sum(F.when(F.col("out_weight").isNull(), F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    while True:
        contrib = (norm.join(state.select(F.col("address").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("address")).agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        new = (state.join(contrib, "address", "left")
               .select("address", "out_weight", F.col("rank").alias("_old"),
                       (F.lit(base) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n)))
                       .alias("rank"))
               .checkpoint())
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("delta"),
                        F.sum(F.when(F.col("out_weight").isNull(), F.col("rank"))).alias("dangling")).first()
        state = new.drop("_old")
        dangling = stats.dangling or 0.0
        if stats.delta < tol:
            return state.select("address", "rank", "out_weight")
