"""Exact top-k inner products on an impact-ordered index.

Components become integers, floor(256 * x).  Vectors lie in blocks.  A block's index has
one segment per impact level: the postings (dimension, vector, impact) whose size falls
in that level, the largest first.  All queries of a query block go through the
segments together, score at a time.  After each segment, what is left of a vector can
add at most the product of its remaining length and the query's (Cauchy-Schwarz).  A
query stops when, by this bound, few vectors can still be among its best k.  These
possible members are then scored in full with 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
# Lowest impact of each segment.
LEVELS = (64, 40, 24, 12, 0)
# A query stops early once this many vectors are left for full scoring.
FEW = 64


def segments(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: (vector, dimension, impact) of its postings, and every vector's length left after it."""
    size = np.abs(block)
    above = np.inf
    for level in LEVELS:
        vector, dimension = np.nonzero((size >= level) & (size < above) & (size > 0))
        left = np.sqrt((np.where(size < level, block, 0).astype(float) ** 2).sum(axis=1))
        yield vector, dimension, block[vector, dimension], left
        above = level


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """(query row, vector row, score) of each query's k best vectors; ties go to smaller ids.
    `ids` must ascend."""
    wide = queries.astype(float)
    length = np.sqrt((wide**2).sum(axis=1))
    score = np.zeros((len(queries), len(block)))
    score[query_ids[:, None] == ids[None]] = -np.inf
    members: dict[int, np.ndarray] = {}
    open_rows = np.arange(len(queries))
    for vector, dimension, impact, left in segments(block):
        postings = np.zeros(block.shape)
        postings[vector, dimension] = impact
        score[open_rows] += wide[open_rows] @ postings.T
        now = score[open_rows]
        # One unit covers rounding of the floating-point sums.
        slack = length[open_rows, None] * left[None] * (1 + 1e-9) + 1
        sure = np.partition(now - slack, max(0, len(block) - k), axis=1)[:, max(0, len(block) - k)]
        possible = (now + slack >= sure[:, None]) & (now > -np.inf)
        done = (possible.sum(axis=1) <= FEW) | (not left.any())
        for row, mask in zip(open_rows[done].tolist(), possible[done]):
            members[row] = np.flatnonzero(mask)
        open_rows = open_rows[~done]
        if not len(open_rows):
            break
    for row, found in members.items():
        exact = block[found] @ queries[row]
        order = np.lexsort((found, -exact))[:k]
        yield row, found[order], exact[order]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = np.array(row["ids"], np.int64), np.array(row["query_ids"], np.int64)
            order = np.argsort(ids, kind="stable")
            block = np.array(row["vectors"], np.int64).reshape(len(ids), -1)[order]
            queries = np.array(row["queries"], np.int64).reshape(len(query_ids), -1)
            found = list(best_of_block(queries, query_ids, block, ids[order], k))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([np.full(len(v), query_ids[q]) for q, v, _ in found])),
                        pa.array(np.concatenate([ids[order][v] for _, v, _ in found])),
                        pa.array(np.concatenate([s for _, _, s in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )


def _blocks(rows: DataFrame, size: int, ids: str, values: str) -> DataFrame:
    """Rows in blocks of about `size` vectors of equal dimension, dealt by a hash of the id."""
    n = rows.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / size).alias("n"))
    dealt = rows.join(F.broadcast(n), "dims").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")))
    return dealt.groupBy("dims", "block").agg(
        F.collect_list(F.struct("id", "impacts")).alias("rows")
    ).select("dims", F.col("block").alias(f"{ids}_block"), F.col("rows.id").alias(ids), F.flatten("rows.impacts").alias(values))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    A query isn't compared with the row of its own id.  Ties go to the smaller id.  Vectors
    that are null or hold a null or a value that isn't finite take no part, and a vector meets
    only those of as many dimensions."""

    def impacts(rows: DataFrame) -> DataFrame:
        x = F.transform(vector_col, lambda v: v.cast("double"))
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        whole = F.transform(x, lambda v: F.floor(v * SCALE))
        kept = rows.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).where(finite)
        return kept.select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dims"), whole.alias("impacts"))

    stored = _blocks(impacts(vectors), BLOCK_VECTORS, "ids", "vectors")
    asked = _blocks(impacts(queries), BLOCK_QUERIES, "query_ids", "queries")
    # Every query block meets every vector block of its dimension, each pair as a task's row.
    places = stored.select("dims", "ids_block").join(asked.select("dims", "query_ids_block"), "dims")
    pairs = places.join(stored, ["dims", "ids_block"]).join(asked, ["dims", "query_ids_block"])
    pairs = pairs.select("ids", "vectors", "query_ids", "queries").repartition(F.xxhash64("ids", "query_ids"))
    found = pairs.mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
