"""Exact search for the vectors with the highest inner products, by a threshold that all shares of a score have in common.

The components of all vectors are parted into a few shares, each of which adds its part to a score.  The search
takes three phases.  First every share lists its highest parts for each query; the scores of what they name give
a cutoff that the results reach for sure.  A score at the cutoff has a part of at least its uniform portion in some
share, so in the second phase the shares collect all that reach that portion.  The third resolves the scores of
what was collected, exactly.

Queries and vectors are dealt to cells of bounded size, one for each pair of a group of queries and a group of
vectors, so that tasks are alike and their memory is bounded however many queries and vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sums of up to 8,192 products of smaller integers than this are exact in double precision.
PLAIN = 1 << 20
#: The range of a score; what lies beyond counts as its end.
LEAST, MOST = -(1 << 63), (1 << 63) - 1
#: Queries and vectors whose parts are held at once.
TILE = (512, 4096)


def whole_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, each component x as floor(256 * x)."""
    rows = [chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for chunk in vectors.chunks]
    return np.floor(np.concatenate(rows) * 256).reshape(len(vectors), -1)


def tiles(queries: np.ndarray, vectors: np.ndarray, shares: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Places of some queries and some vectors, and what each share adds to their scores, for all pairs in turn."""
    columns = [s for s in np.array_split(np.arange(queries.shape[1]), shares) if len(s)] or [np.arange(0)]
    large_queries, large_vectors = (np.abs(x).max(axis=1, initial=0) >= PLAIN for x in (queries, vectors))
    for large_q in (False, True):
        for large_v in (False, True):
            some_q, some_v = np.flatnonzero(large_queries == large_q), np.flatnonzero(large_vectors == large_v)
            for q in (some_q[k:k + TILE[0]] for k in range(0, len(some_q), TILE[0])):
                for v in (some_v[k:k + TILE[1]] for k in range(0, len(some_v), TILE[1])):
                    a, b = queries[q], vectors[v]
                    if large_q or large_v:  # rare: integers of any size
                        a, b = (np.frompyfunc(int, 1, 1)(x).astype(object) for x in (a, b))
                    yield q, v, [a[:, s] @ b[:, s].T for s in columns]


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest values of every row, in no order."""
    if values.shape[1] <= k:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    return np.argsort(values, axis=1)[:, -k:] if values.dtype == object else np.argpartition(values, -k, axis=1)[:, -k:]


def best_pairs(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best pairs of every query: by score, then by the smaller ``vec_id``."""
    order = np.lexsort((vec_id, ~score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def listed_scores(ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int, shares: int) -> pa.Table:
    """First phase: scores of the vectors that a share lists among its ``k`` highest parts; the ``k`` best of each query."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q, v, parts in tiles(queries, vectors, shares):
        listed = np.sort(np.hstack([highest(part, k + 1) for part in parts]), axis=1)  # one may be the query itself
        rows = np.broadcast_to(np.arange(len(q))[:, None], listed.shape)
        new = np.diff(listed, axis=1, prepend=-1) > 0
        new &= vec_ids[v][listed] != ids[q][:, None]
        rows, cols = rows[new], listed[new]
        scores = np.clip(sum(part[rows, cols] for part in parts), LEAST, MOST)
        scores = np.array([int(s) for s in scores], np.int64) if scores.dtype == object else scores.astype(np.int64)
        best = best_pairs(rows, cols, scores, k)
        found[0].append(ids[q][rows[best]])
        found[1].append(scores[best])
    query, score = map(np.concatenate, found)
    best = best_pairs(query, np.zeros(len(query)), score, k)
    return pa.table({"query_id": query[best], "score": score[best]})


def resolved_scores(ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int, shares: int) -> pa.Table:
    """Second and third phase: collect the vectors with a part that reaches the portion of the cutoff, and resolve their
    scores; the ``k`` best of each query among those that reach the cutoff."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q, v, parts in tiles(queries, vectors, shares):
        enough = (cutoffs[q] // len(parts))[:, None]
        reached = (cutoffs[q] == LEAST)[:, None] | (parts[0] >= enough)
        for part in parts[1:]:
            reached |= part >= enough
        rows, cols = np.nonzero(reached)
        scores = np.clip(sum(part[rows, cols] for part in parts), LEAST, MOST)
        scores = np.array([int(s) for s in scores], np.int64) if scores.dtype == object else scores.astype(np.int64)
        wanted = (scores >= cutoffs[q][rows]) & (ids[q][rows] != vec_ids[v][cols])
        rows, cols, scores = ids[q][rows[wanted]], vec_ids[v][cols[wanted]], scores[wanted]
        best = best_pairs(rows, cols, scores, k)
        for column, values in zip(found, (rows, cols, scores)):
            column.append(values[best])
    query, vec_id, score = map(np.concatenate, found)
    best = best_pairs(query, vec_id, score, k)
    return pa.table({"query_id": query[best], "vec_id": vec_id[best], "score": score[best]})


def in_cells(queries: DataFrame, vectors: DataFrame, across: int, down: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to each of ``across`` groups of queries with each of ``down`` groups of vectors of their length."""
    def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))
                .withColumn("length", F.size("embedding")).groupBy("length", "across", "down"))

    return (dealt(queries, "across", across, "down", down).cogroup(dealt(vectors, "down", down, "across", across))
            .applyInArrow(search, schema))


def search_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5, shares: int = 2,
                   queries_per_cell: int = 16_384, vectors_per_cell: int = 65_536) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the highest scores for each of ``queries``; all, if there are fewer.

    Both have ``vec_id`` and ``embedding``, whose components x count as floor(256 * x).  A score is the inner product
    of two vectors of equal length.  Ties go to the smaller ``vec_id``; no query finds its own ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    A row whose ``vec_id`` or vector is NULL, or that holds a NULL, NaN or infinite component, takes no part.  Rows of
    ``embeddings`` that repeat a ``vec_id`` are results of their own; of such queries, the one with the smallest vector
    counts.  Scores beyond 64 bits count as the nearest such number.  Other columns are not used.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * 256) < float("inf")))  # NaN is above all
    vectors, asked = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null").where(finite)
                      for rows in (embeddings, queries))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_vectors, n_queries = vectors.count(), asked.count()
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    across = max(1, math.ceil(n_queries / queries_per_cell))
    down = max(1, math.ceil(n_vectors / vectors_per_cell), min(cores, n_vectors // 1024))

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), whole_vectors(table["embedding"])

    def first(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        return listed_scores(*columns(asked), *columns(vectors), k, shares) if len(asked) and len(vectors) else no_scores

    def rest(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(asked) or not len(vectors):
            return no_pairs
        return resolved_scores(*columns(asked), asked["cutoff"].to_numpy(), *columns(vectors), k, shares)

    no_scores = pa.schema({"query_id": pa.int64(), "score": pa.int64()}).empty_table()
    no_pairs = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}).empty_table()
    scores = in_cells(asked, vectors, across, down, first, "query_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    cutoffs = (scores.withColumn("place", place).where(F.col("place") <= k)  # lets every task drop lower places first
               .where(F.col("place") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    limited = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LEAST)))
    found = in_cells(limited, vectors, across, down, rest, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
