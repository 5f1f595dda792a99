"""Exact top-k vector scoring: for every query vector, the k best catalog vectors.

Both sides are cut into blocks of at most about ``block_rows`` vectors, and Spark
brings each pair of blocks together in one group.  A task scores one pair of blocks
with matrix products and keeps k candidates per query; a final top k merges the blocks.
Memory per task depends on the block size alone, no pair of vectors becomes a row, and no
vector passes through the driver.

A matrix product rounds, so it only tells which pairs can be among the best.  Their
scores are then computed in double from the stored float values.  Ties are broken by
catalog id ascending.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import top_k_per_group

BLOCK_ROWS = 100_000
# Pairs whose rounded scores are kept in memory at once, and pairs scored exactly at once.
_ROUGH_PAIRS = 4_000_000
_EXACT_PAIRS = 100_000


def _matrix(vectors: pd.Series, metric: str) -> np.ndarray:
    m = np.array(vectors.tolist(), dtype=np.float64)
    if metric == "cosine":
        with np.errstate(invalid="ignore"):
            return m / np.linalg.norm(m, axis=1, keepdims=True)
    return m


def _exact(q: np.ndarray, c: np.ndarray, row: np.ndarray, column: np.ndarray, metric: str) -> np.ndarray:
    """The scores of single pairs."""
    out = np.empty(len(row))
    for a in range(0, len(row), _EXACT_PAIRS):
        x, y = q[row[a:a + _EXACT_PAIRS]], c[column[a:a + _EXACT_PAIRS]]
        if metric == "euclidean":
            x = y = x - y
        out[a:a + _EXACT_PAIRS] = np.einsum("ij,ij->i", x, y)
    return np.sqrt(out) if metric == "euclidean" else out


def _rough(q: np.ndarray, c: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Two matrices whose product is higher for better pairs, and more than twice its error."""
    if metric == "cosine":
        return q.astype(np.float32), c.astype(np.float32).T, 1e-5
    longest = np.linalg.norm(q, axis=1).max() + np.linalg.norm(c, axis=1).max()
    half = np.einsum("ij,ij->i", c, c) / 2
    return np.column_stack([q, np.ones(len(q))]), np.column_stack([c, -half]).T, 1e-13 * longest ** 2


def _candidates(scores: np.ndarray, k: int, error: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that can be among the k best of its row.

    Columns are taken in runs.  The k-th best of the runs' maxima is reached by k scores at
    least, so only runs that reach it are looked at one by one."""
    n = scores.shape[1]
    width = max(1, min(256, n // (4 * k)))
    best = np.maximum.reduceat(scores, np.arange(0, n, width), axis=1)
    least = np.full(len(scores), -np.inf)
    if best.shape[1] >= k:
        least = np.partition(best, best.shape[1] - k, axis=1)[:, best.shape[1] - k] - error
    row, run = np.nonzero(best >= least[:, None])
    column = run[:, None] * width + np.arange(width)
    found = scores[row[:, None], np.minimum(column, n - 1)]
    at, place = np.nonzero((column < n) & (found >= least[row, None]) & (found > -np.inf))
    return row[at], column[at, place]


def _tiles(q: np.ndarray, c: np.ndarray, near: np.ndarray | None, k: int):
    """Pieces to score together: first and last query, and the catalog vectors that can be
    among their k best.

    The queries of a group, which follow one another, lie in one ball.  A vector can only be
    among the k best of any of them if its cosine with the centre is less than the ball's
    diameter below the k-th best, so only centres are compared with all vectors."""
    if near is None:
        step = max(1, _ROUGH_PAIRS // len(c))
        yield from ((a, a + step, slice(None)) for a in range(0, len(q), step))
        return
    start = np.flatnonzero(np.r_[True, near[1:] != near[:-1]])
    end = np.r_[start[1:], len(q)]
    low, high = np.minimum.reduceat(q, start), np.maximum.reduceat(q, start)
    centre, diameter = ((low + high) / 2).astype(np.float32), np.linalg.norm(high - low, axis=1) + 1e-5
    right, step = c.astype(np.float32).T, max(1, _ROUGH_PAIRS // len(c))
    for g in range(0, len(start), step):
        row, column = _candidates(centre[g:g + step] @ right, k, diameter[g:g + step])
        cuts = np.searchsorted(row, np.arange(len(start[g:g + step]) + 1))
        for i, (a, b) in enumerate(zip(start[g:g + step], end[g:g + step])):
            columns = column[cuts[i]:cuts[i + 1]]
            rows = max(1, _ROUGH_PAIRS // len(columns))
            yield from ((x, min(x + rows, b), columns) for x in range(a, b, rows))


def _best_of_block(k: int, metric: str, exclude_same_id: bool):
    """The k best catalog vectors of one block for each query of another."""
    def best(queries: pd.DataFrame, catalog: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"qid": queries["qid"][:0], "cid": catalog["cid"][:0], "value": np.zeros(0)})
        if queries.empty or catalog.empty or k < 1:
            return nothing
        catalog = catalog.sort_values("cid", kind="stable")
        if "near" in queries:
            queries = queries.sort_values("near", kind="stable")
        q, c = _matrix(queries["vec"], metric), _matrix(catalog["vec"], metric)
        # A vector with a number that isn't finite has no score with any other.
        whole_q, whole_c = np.isfinite(q).all(axis=1), np.isfinite(c).all(axis=1)
        q, c, qid, cid = q[whole_q], c[whole_c], queries["qid"].to_numpy()[whole_q], catalog["cid"].to_numpy()[whole_c]
        if not len(q) or not len(c):
            return nothing
        near = queries["near"].to_numpy()[whole_q] if "near" in queries else None
        left, right, error = _rough(q, c, metric)
        if exclude_same_id:
            own = np.searchsorted(cid, qid, "left"), np.searchsorted(cid, qid, "right")
        parts = []
        for a, b, columns in _tiles(q, c, near, k):
            scores = left[a:b] @ right[:, columns]
            if exclude_same_id:
                for i in np.flatnonzero(own[0][a:b] < own[1][a:b]):
                    scores[i, own[0][a + i]:own[1][a + i]] = -np.inf
            row, column = _candidates(scores, k, error)
            if near is not None:
                column = columns[column]
            value = _exact(q, c, row + a, column, metric)
            order = np.lexsort((column, -value if metric == "cosine" else value, row))
            row, column, value = row[order], column[order], value[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            parts.append((qid[a + row[kept]], cid[column[kept]], value[kept]))
        return pd.DataFrame(dict(zip(("qid", "cid", "value"), map(np.concatenate, zip(*parts)))))
    return best


def top_k_vectors(queries: DataFrame, catalog: DataFrame, k: int = 5, metric: str = "cosine",
                  exclude_same_id: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """queries(qid, vec), catalog(cid, vec) -> (qid, rank, cid, value).

    metric 'cosine' ranks by highest similarity; 'euclidean' by smallest distance.
    With ``exclude_same_id`` a catalog entry whose id equals the query id is skipped.
    Query ids must be distinct.

    Queries may have a column ``near`` (not null) that is equal for vectors of about the same
    direction.  They are then searched together, which is faster and gives the same result.
    That is for 'cosine' without ``exclude_same_id``.
    """
    near = [c for c in queries.columns if c == "near"]
    if near and (metric != "cosine" or exclude_same_id):
        raise ValueError("near needs metric 'cosine' without exclude_same_id")
    spark = queries.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_queries, n_catalog = queries.count(), catalog.count()
    catalog_blocks = 1 + n_catalog // block_rows
    # Small query sides are still dealt over all tasks.
    query_blocks = max(1 + n_queries // block_rows, min(tasks, 1 + n_queries // 1024))

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int, more=()) -> DataFrame:
        return (df.select(key, "vec", *more, F.pmod(F.xxhash64(*(more or [key])), F.lit(blocks)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
                .repartition(tasks, "q_block", "c_block").groupBy("q_block", "c_block"))

    ids = [f"{name} {df.schema[name].dataType.simpleString()}" for df, name in ((queries, "qid"), (catalog, "cid"))]
    found = (dealt(queries, "qid", "q_block", query_blocks, "c_block", catalog_blocks, near)
             .cogroup(dealt(catalog, "cid", "c_block", catalog_blocks, "q_block", query_blocks))
             .applyInPandas(_best_of_block(k, metric, exclude_same_id), f"{ids[0]}, {ids[1]}, value double"))
    order = [F.col("value").desc() if metric == "cosine" else F.col("value").asc(), F.col("cid").asc()]
    return top_k_per_group(found, ["qid"], k, order).select("qid", "rank", "cid", "value")


def is_zero(vec_col: str = "embedding"):
    return F.forall(vec_col, lambda x: x == 0)
