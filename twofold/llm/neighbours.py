"""Nearest neighbours by cosine, found by counting collisions on random projections."""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Windows of this half-width, in units of the search radius, on every projection.
HALF_WIDTH = 0.9
# Search radii between unit vectors; the last one holds every vector.
RADII = (0.25, 0.5, 0.7, 0.85, 1.0, 1.1, 1.2, 1.3, 1.4, 2.0)
FOUND = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of some vectors, each on its own random direction.

    A search opens a window around the query on every projection and widens
    all of them with the search radius.  A vector within the radius shares a
    known share of the windows on average; those that reach that share, less
    ``slack`` standard deviations, are compared exactly.  The search ends when
    as many vectors as asked for lie within the radius.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, slack: float):
        self.ids, self.vectors, self.norms = ids, vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(7).standard_normal((projections, vectors.shape[1]))
        values = self.directions @ (vectors / self.norms[:, None]).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)
        share = 2 * NormalDist().cdf(HALF_WIDTH) - 1
        self.needed = projections * share - slack * sqrt(projections * share * (1 - share))

    def nearest(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of up to ``k`` vectors, best first, ties by smaller id."""
        norm = np.sqrt((query * query).sum())
        at = self.directions @ (query / norm)
        middle = np.array([np.searchsorted(v, a) for v, a in zip(self.values, at)])
        low, high = middle, middle.copy()
        counts, scores = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), np.nan)
        for radius in RADII:
            if radius < 2:
                reach = HALF_WIDTH * radius
                further = [(np.searchsorted(v, a - reach), np.searchsorted(v, a + reach)) for v, a in zip(self.values, at)]
                rings = [o[x] for o, (a, b), c, d in zip(self.order, further, low, high) for x in (slice(a, c), slice(d, b))]
                counts += np.bincount(np.concatenate(rings), minlength=len(counts))
                low, high = np.array(further).T
                near = np.flatnonzero((counts >= self.needed) & np.isnan(scores))
            else:
                near = np.flatnonzero(np.isnan(scores))
            scores[near] = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
            known = np.flatnonzero(~np.isnan(scores) & (self.ids != own_id))
            if (2 - 2 * scores[known] <= radius * radius).sum() >= k:
                break
        best = known[np.lexsort((self.ids[known], -scores[known]))[:k]]
        return self.ids[best], scores[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, projections: int = 160, slack: float = 2.0,
    shard_rows: int = 32_768, block_rows: int = 2_048,
) -> DataFrame:
    """The ``k`` vectors of largest cosine to each query, over all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells the query
    rows.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the cosine of the original vectors in double precision; ties go to the
    smaller ``vec_id``.  Rows without an id, and vectors that are null, empty,
    zero or hold a null or non-finite component, take no part.  Vectors of
    different lengths are never compared.

    Every vector is indexed, in shards of about ``shard_rows``; queries come in
    blocks of about ``block_rows``.  One task searches one shard for one block,
    so its memory does not depend on the number of vectors or of copies.
    """
    embedding = F.col("embedding").cast("array<double>")
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    usable = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), embedding.alias("embedding"), is_query.alias("is_query"))
    usable = usable.where((norm > 0) & (norm < float("inf"))).withColumn("length", F.size("embedding"))
    rows, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-rows // shard_rows) or 1, -(-asked // block_rows) or 1

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and shard.num_rows:
            index = CollisionIndex(shard["vec_id"].to_numpy(), matrix(shard), projections, slack)
            for own_id, query in zip(queries["vec_id"].to_pylist(), matrix(queries)):
                found += ((own_id, i, s) for i, s in zip(*index.nearest(query, own_id, k)))
        columns = zip(*found) if found else [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    cell = ["length", "shard", "block"]
    found = (
        spread(usable.where("is_query"), "block", blocks, "shard", shards).groupBy(*cell)
        .cogroup(spread(usable, "shard", shards, "block", blocks).groupBy(*cell))
        .applyInArrow(search, FOUND)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
