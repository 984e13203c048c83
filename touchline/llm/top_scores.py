"""Exact top-k inner products by the threshold algorithm.

Each dimension of a block of vectors is a sorted list.  The lists are read in
step from both ends, so that either sign of a query finds its best entries
first.  A vector is scored against a whole group of queries when a list first
shows it.  No vector still unseen can score more than the sum of the values
at the lists' present ends, so a query leaves once its k-th best score is
above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import corpus_table

#: Vectors of a block, and queries that are answered over it together.
BLOCK, QUERIES = 16_384, 4_096


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of each query's k best vectors, its own id left out; ties go to the smaller id.

    ``vectors`` are in the order of ``ids``.  Missing places have position -1.
    """
    n, dims = vectors.shape
    ends = np.sort(vectors, axis=0)
    rank = np.empty((n, dims), np.int32)
    np.put_along_axis(rank, np.argsort(vectors, axis=0, kind="stable"), np.arange(n, dtype=np.int32)[:, None], axis=0)
    seen_at = np.minimum(rank, n - 1 - rank).min(axis=1)
    order = np.argsort(seen_at, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    place = np.full((len(queries), k), -1, np.int64)
    active, start, depth = np.arange(len(queries)), 0, max(k // dims, 1)
    while start < n and len(active):
        end = int(np.searchsorted(seen_at[order], depth, "left"))
        some = order[start:end]
        for at in range(0, len(some), 2048):
            part = np.sort(some[at : at + 2048])
            score = queries[active] @ vectors[part].T
            score[query_ids[active][:, None] == ids[part][None, :]] = -np.inf
            score = np.concatenate([best[active], score], axis=1)
            where = np.concatenate([place[active], np.broadcast_to(part, (len(active), len(part)))], axis=1)
            kth = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
            keep = np.argwhere((score >= kth) & (score > -np.inf))
            row, column = keep[:, 0], keep[:, 1]
            value, position = score[row, column], where[row, column]
            ranked = np.lexsort((position, -value, row))
            row, value, position = row[ranked], value[ranked], position[ranked]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            top = nth < k
            best[active[row[top]], nth[top]], place[active[row[top]], nth[top]] = value[top], position[top]
        start = end
        if start < n:
            low, high = ends[depth], ends[n - 1 - depth]
            q = queries[active]
            bound = np.maximum(q, 0) @ high + np.minimum(q, 0) @ low
            active = active[best[active, k - 1] <= bound]
        depth *= 2
    return place, best


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank, vec_id and score.

    Both frames have vec_id and embedding (array of double).  Rows with a null
    id, a null vector, or null or non-finite components take no part, nor do
    vectors of another length than the query's.  A query doesn't find rows
    with its own id; ties go to the smaller vec_id.  A repeated query row is
    answered once; different vectors with one id are queries of their own.  Blocks of vectors meet
    groups of queries, both of bounded size, in separate tasks.
    """
    def clean(rows: DataFrame) -> DataFrame:
        whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & whole
        ).withColumn("size", F.size("embedding"))

    vectors = clean(vectors)
    queries = clean(queries).dropDuplicates(["vec_id", "embedding"]).withColumn("query", F.xxhash64("embedding"))
    blocks = int(vectors.count() // BLOCK) + 1
    groups = int(queries.count() // QUERIES) + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", numbers(blocks))
    given = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("part", numbers(groups))

    def answer(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        given = given.sort_values("vec_id", kind="stable")
        ids, query_ids = given["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        place, score = threshold_top_k(np.stack(asked["embedding"]), query_ids, np.stack(given["embedding"]), ids, k)
        row, column = np.nonzero(place >= 0)
        return pd.DataFrame({"query_id": query_ids[row], "query": asked["query"].to_numpy()[row], "vec_id": ids[place[row, column]], "score": score[row, column]})

    keys = ["block", "part", "size"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(answer, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest scores of every 20th embedding, components being whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = corpus_table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    found = top_scores(rows, rows.where("vec_id % 20 = 0"), k=20)
    return found.withColumn("score", F.col("score").cast("long"))
