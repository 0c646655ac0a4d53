"""Exact top-k search by inner product with a vector-approximation file.

The file holds one byte a component: the number of one of 256 cells between
the smallest and the largest component of its vector.  The cells bound a vector's score
against a query from both sides.  A search scans the file alone and keeps, per query,
the vectors that can still be among the best k.  Their exact components are then
read in the order of the bounds: the k most promising first, and after them only
those whose upper bound reaches the lowest exact score found so far.

Equal vectors share one entry, which names the k + 1 smallest of their ids; no
other of them can be a result.  Queries are a stated set.  They go to the tasks in
blocks of bounded size, and each block makes one pass over the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

CELLS = 256
# Queries whose bounds are held at once against one batch of the file.
_TILE = 128


def scaled(vector: Column, scale: int) -> Column:
    """The components as ``floor(scale * x)``; null if the vector or any component is missing or not finite."""
    values = F.transform(vector.cast("array<double>"), lambda x: x)
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))))


def distinct_vectors(usable: DataFrame, k: int) -> DataFrame:
    """Every distinct ``vector`` once, with a number ``entry`` and its ``k + 1`` smallest ``ids``."""
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    return few.groupBy("vector").agg(F.collect_set("vec_id").alias("ids")).withColumn("entry", F.monotonically_increasing_id())


def quantise(vector: np.ndarray) -> tuple[float, float, bytes]:
    """The lower end of the first cell, the width of a cell, and the cell of each component."""
    if not len(vector):
        return 0.0, 0.0, b""
    low, high = float(vector.min()), float(vector.max())
    # No narrower than the rounding errors of a score.
    width = max((high - low) / CELLS, 1e-6 * max(abs(low), abs(high)))
    if not width:
        return 0.0, 0.0, bytes(len(vector))
    return low, width, np.minimum((vector - low) / width, CELLS - 1).astype(np.uint8).tobytes()


def approximation_file(vectors: DataFrame) -> DataFrame:
    """The cells of every entry.  ``owner`` is its smallest id, and ``single`` says that it has no other."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = pd.DataFrame([quantise(np.asarray(v, dtype=float)) for v in batch["vector"]], columns=["low", "width", "cells"])
            yield pd.concat([batch[["entry", "owner", "single"]], cells], axis=1)

    return (vectors.select("entry", F.array_min("ids").alias("owner"), (F.size("ids") == 1).alias("single"), "vector")
            .mapInPandas(read, "entry long, owner long, single boolean, low double, width double, cells binary"))


def score_bounds(queries: np.ndarray, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of all queries (rows) against all entries of a batch (columns)."""
    cells = np.zeros((len(batch), queries.shape[1]), dtype=np.float32)
    sums, sizes = np.zeros((2, len(queries), len(batch)))
    lengths = batch["cells"].map(len).to_numpy()
    for length in np.unique(lengths):
        same, shared = np.flatnonzero(lengths == length), min(length, queries.shape[1])
        flat = np.frombuffer(b"".join(batch["cells"].iloc[same]), dtype=np.uint8)
        cells[same, :shared] = flat.reshape(len(same), length)[:, :shared]
        sums[:, same] = queries[:, :shared].sum(axis=1)[:, None]
        sizes[:, same] = np.abs(queries[:, :shared]).sum(axis=1)[:, None]
    low, width = batch["low"].to_numpy(), batch["width"].to_numpy()
    middle = (queries.astype(np.float32) @ cells.T) * width + sums * (low + width / 2)
    rounding = CELLS * (queries.shape[1] + 2) * float(np.finfo(np.float32).eps)
    slack = sizes * width * (0.5 + rounding)
    return middle - slack, middle + slack


def _scan(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """A function for ``mapInPandas`` that finds the entries of its task that can be among the best k of a query."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(query_ids), k), -np.inf)  # the highest lower bounds so far
        for batch in batches:
            owner, single, entry = (batch[name].to_numpy() for name in ("owner", "single", "entry"))
            for start in range(0, len(query_ids), _TILE):
                tile = slice(start, start + _TILE)
                lower, upper = score_bounds(queries[tile], batch)
                own = single & (owner == query_ids[tile, None])
                lower[own] = upper[own] = -np.inf
                better = np.flatnonzero(lower.max(axis=1, initial=-np.inf) > best[tile].min(axis=1))
                best[start + better] = np.partition(np.hstack([best[start + better], lower[better]]), -k, axis=1)[:, -k:]
                query, found = np.nonzero((upper >= best[tile].min(axis=1)[:, None]) & ~own)
                yield pd.DataFrame({"query_id": query_ids[start + query], "entry": entry[found], "upper": upper[query, found],
                                    "lower": lower[query, found]})

    return run


def _read_exact(found: DataFrame, vectors: DataFrame, asked: DataFrame) -> DataFrame:
    """The exact scores of the entries found."""
    products = F.zip_with("vector", "query", lambda x, y: F.coalesce(x * y, F.lit(0).cast("long")))
    return (found.select("query_id", "entry").join(vectors, "entry").join(asked, "query_id")
            .select("query_id", "ids", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector: str = "embedding",
          vec_id: str = "vec_id", query_block: int = 16384) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    ``is_query`` is a condition on column ``vec_id``.  Components count as
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by the smaller id.  Rows that are null,
    or hold a null or non-finite component, take no part, nor do rows without
    an id.  A repeated id asks once, with its smallest vector, and never finds
    itself; as a result each of its different vectors counts.  A shorter vector counts as if zeros
    followed.  Scores must fit a long.  ``query_block`` bounds how many queries are sent out for one pass.
    """
    usable = save_table(pick(vectors, vec_id, vector).toDF("vec_id", "vector")
                        .select("vec_id", scaled(F.col("vector"), scale).alias("vector"))
                        .where("vec_id is not null and vector is not null"), "vector_search")
    exact = save_table(distinct_vectors(usable, k), "vector_search")
    file = save_table(approximation_file(exact), "vector_search")
    asked = save_table(usable.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query")), "vector_search")
    blocks = max(1, -(-asked.count() // query_block))
    found: DataFrame | None = None
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toPandas()
        matrix = np.zeros((len(queries), int(queries["query"].map(len).max()) if len(queries) else 0))
        for row, query in zip(matrix, queries["query"]):
            row[:len(query)] = query
        scan = _scan(queries["query_id"].to_numpy(np.int64), matrix, k)
        part = save_table(file.mapInPandas(scan, "query_id long, entry long, upper double, lower double"), "vector_search")
        found = part if found is None else found.unionByName(part)

    query = Window.partitionBy("query_id")
    order = F.row_number().over(query.orderBy(F.desc("upper"), "entry"))
    near = save_table(found.withColumn("among", F.row_number().over(query.orderBy(F.desc("lower"), "entry")) <= k)
                      .withColumn("certain", F.min(F.when(F.col("among"), F.col("lower"))).over(query))
                      .where("upper >= certain").select("query_id", "entry", "upper", order.alias("place")), "vector_search")
    first = save_table(_read_exact(near.where(F.col("place") <= k), exact, asked), "vector_search")
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    rest = near.where(F.col("place") > k).join(reached, "query_id").where("upper >= reached")
    results = (first.unionByName(_read_exact(rest, exact, asked))
               .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id"))
    rank = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
