"""Exact nearest neighbours of binary codes, by incremental multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import stage
from telemetra.sources.tables import table_path

BITS, SEGMENTS, SEGMENT_BITS = 64, 4, 16
NEIGHBOURS = 10
QUERY_EVERY = 20
# Rows and queries that one task holds at a time.
ROW_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 10


def sign_code(vector: Column) -> Column:
    """A vector's signs as 64 bits, 1 for components above 0; null unless it has exactly
    64 components."""
    code = F.aggregate(vector, F.lit(0).cast("long"), lambda bits, x: F.shiftleft(bits, 1).bitwiseOR(F.coalesce(x > 0, F.lit(False)).cast("long")))
    return F.when(F.size(vector) == BITS, code)


class SegmentIndex:
    """Codes of one block, found by each of their four 16-bit segments: for each
    segment its distinct values, and the rows that have them."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        self.codes, self.ids = codes, ids
        self.directory = []
        for segment in self._segments(codes).T:
            values, first, sizes = np.unique(np.sort(segment), return_index=True, return_counts=True)
            self.directory.append((values, first, sizes, np.argsort(segment, kind="stable")))

    @staticmethod
    def _segments(codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(codes).view(np.uint16).reshape(-1, SEGMENTS)

    def nearest(self, code: np.uint64, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest codes, ties by id, without ``own``.

        Segments are searched one after the other for values that differ in ``radius``
        bits, from 0 on. After segment s, every code within 4 * radius + s bits has been
        met: any other differs in more bits than that. The search ends once the k-th
        verified distance is covered.
        """
        parts = self._segments(np.array([code]))[0]
        apart = [np.bitwise_count(values ^ part) for (values, *_), part in zip(self.directory, parts, strict=True)]
        seen = self.ids == own
        met, counts = [], np.zeros(BITS + 1, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s, (_, first, sizes, order) in enumerate(self.directory):
                near = np.flatnonzero(apart[s] == radius)
                start, sizes = first[near], sizes[near]
                at = order[np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)]
                at = at[~seen[at]]
                seen[at] = True
                met.append(at)
                counts += np.bincount(np.bitwise_count(self.codes[at] ^ code), minlength=BITS + 1)
                if counts[: SEGMENTS * radius + s + 1].sum() >= k:
                    break
            else:
                continue
            break
        at = np.concatenate(met)
        distance = np.bitwise_count(self.codes[at] ^ code).astype(np.int64)
        best = np.lexsort((self.ids[at], distance))[:k]
        return distance[best], self.ids[at[best]]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance: query_id, rank from 1,
    id and distance. Both tables have id and code (64-bit long); others are ignored.

    Ties go to the smaller id. A row is never its own neighbour; equal codes with other
    ids are. Rows and queries without id or code are left out, and of repeated ids the
    smallest code counts. With fewer than ``k`` other rows all of them are returned.

    Each block of rows answers every block of queries with its own nearest, and the best
    of these are the result.
    """
    one = lambda x: stage(x.where("id is not null and code is not null").groupBy(F.col("id").cast("long").alias("id")).agg(F.min("code").alias("code")), "codes")
    rows, queries = one(rows), one(queries)
    row_blocks, query_blocks = 1 + rows.count() // ROW_BLOCK, 1 + queries.count() // QUERY_BLOCK
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn("query_block", spread(query_blocks))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("row_block", spread(row_blocks))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = SegmentIndex(block["code"].to_numpy(np.int64).view(np.uint64), block["id"].to_numpy(np.int64))
        found = [(own, *index.nearest(code, own, k)) for own, code in zip(asked["id"].to_numpy(np.int64), asked["code"].to_numpy(np.int64).view(np.uint64), strict=True)]
        sizes = [len(x[1]) for x in found]
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pd.DataFrame({"query_id": np.repeat([x[0] for x in found], sizes).astype(np.int64), "id": join(x[2] for x in found), "distance": join(x[1] for x in found).astype(np.int32)})

    both, tasks = ["row_block", "query_block"], 2 * row_blocks * query_blocks
    rows, queries = (x.repartition(tasks, *both) for x in (rows, queries))
    found = rows.groupBy(*both).cogroup(queries.groupBy(*both)).applyInPandas(search, "query_id long, id long, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours of every stored embedding whose id is divisible by 20, among all."""
    codes = spark.read.parquet(table_path(base, "embeddings")).select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_EVERY == 0))
