"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation is learned that turns their principal
axes so that the signs lose as little as possible.  A code is cut into
substrings, and each substring has an index of its own.  Two codes that differ in
at most ``radius`` bits differ in at most ``radius / substrings`` bits in one
substring, so looking up all values that near in every index finds every code
within the radius.  Those are ranked by their true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.storage import read_table

_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


class BinaryCodes:
    """Codes of whole bytes for vectors, learned from a sample; ``radius`` holds nearly all true neighbours in it."""

    def __init__(self, sample: np.ndarray, neighbours: int = 10, held: float = 0.995, rounds: int = 30, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        dimensions = sample.shape[1]
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
        bits = -(-dimensions // 8) * 8
        projected = centred @ axes
        turn = np.linalg.qr(draw.normal(size=(bits, bits)))[0][:dimensions]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0), full_matrices=False)
            turn = left @ right
        self.turn = axes @ turn
        asked = sample[draw.permutation(len(sample))[:200]]
        codes = self.encode(sample)
        farthest = [0]
        for vector, code in zip(asked, self.encode(asked), strict=True):
            nearest = np.argsort(((sample - vector) ** 2).sum(axis=1), kind="stable")[: neighbours + 1]
            farthest += np.bitwise_count(codes[nearest] ^ code).sum(axis=1).tolist()
        self.radius = int(np.ceil(np.quantile(farthest, held)))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.turn > 0, axis=1)


class MultiIndex:
    """An index of codes for each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.first = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for byte, order, first in zip(code, self.order, self.first, strict=True):
            for value in np.flatnonzero(_NEAR[byte] <= radius // len(code)):
                found[order[first[value] : first[value + 1]]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def _search(shared, count: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            model, ids = shared.value, rows["vec_id"].to_numpy()
            vectors, asked = _matrix(rows), _matrix(queries)
            index = MultiIndex(model.encode(vectors))
            for query, vector, code in zip(queries["vec_id"].to_numpy(), asked, model.encode(asked), strict=True):
                radius, near = model.radius, np.zeros(0, np.int64)
                while True:  # a wider search wherever the radius holds too few
                    near = index.within(code, radius)
                    near = near[ids[near] != query]
                    if len(near) >= count or radius >= 8 * len(code):
                        break
                    radius += len(code)
                distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:count]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(ids[near][best])
                found["score"].append(distance[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({k: np.concatenate([np.zeros(0, kinds[k]), *v]) for k, v in found.items()})

    return search


def _matrix(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that are not null or zero and hold finite numbers only."""
    real = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.where(F.col("vec_id").isNotNull() & real & F.exists("embedding", lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def nearest_neighbours(
    vectors: DataFrame, asked: Column, count: int = 10, sample: int = 10_000, block: int = 8192, queries: int = 8192
) -> DataFrame:
    """The ``count`` nearest other vectors of each one for which ``asked`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance; ties go to the smaller id.  Codes are
    learned from at most ``sample`` vectors, chosen by a hash of their id; all are
    indexed.  Blocks of about ``block`` vectors meet blocks of about ``queries``
    queries.  Vectors that are unusable, or not as long as most of the sample, take
    no part.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    learned = [r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    lengths = np.bincount([len(v) for v in learned]) if learned else np.zeros(1, int)
    rows = rows.where(F.size("embedding") == int(lengths.argmax()))
    if not learned:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = BinaryCodes(np.array([v for v in learned if len(v) == lengths.argmax()]), count)
    total, wanted = rows.agg(F.count("*"), F.count_if(asked)).first()
    blocks, parts = 1 + total // block, 1 + wanted // queries
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = rows.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    posed = rows.where(asked).withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    shared = spark.sparkContext.broadcast(model)
    found = held.groupBy("block", "part").cogroup(posed.groupBy("block", "part"))
    found = found.applyInArrow(_search(shared, count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
