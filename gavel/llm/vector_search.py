"""Exact top-k inner-product search: term-at-a-time accumulation over blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 16384
# Queries of a block that have their dense score arrays at the same time.
AT_ONCE = 512


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components as integers, floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of integer lists as a dense matrix; shorter rows are filled with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    dense = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    dense[np.arange(dense.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return dense


def best_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of another, equal scores by smaller id.

    Each component is a term: its postings, the candidates where it isn't zero, are weighted by the
    queries that have the term and scattered into one score array per query.
    """
    order = np.argsort(candidates["vec_id"].to_numpy())
    ids, values = candidates["vec_id"].to_numpy()[order], _matrix(candidates["vector"])[order]
    query_ids, weights = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
    scores = np.zeros((len(query_ids), len(ids)), np.int64)
    for term in range(min(values.shape[1], weights.shape[1])):
        postings, having = np.flatnonzero(values[:, term]), np.flatnonzero(weights[:, term])
        added = np.multiply.outer(weights[having, term], values[postings, term])
        if len(postings) == len(ids) and len(having) == len(query_ids):
            scores += added
        else:
            scores[np.ix_(having, postings)] += added
    found: list[np.ndarray] = []
    for row, (query, score) in enumerate(zip(query_ids, scores, strict=True)):
        others = np.flatnonzero(ids != query)
        score = score[others]
        if len(score) > k:
            top = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        else:
            top = np.arange(len(score))
        top = top[np.argsort(-score[top], kind="stable")[:k]]
        found.append(np.stack([np.full(len(top), row), others[top], score[top]]))
    rows, columns, best = np.concatenate(found, axis=1)
    return pa.table({"query_id": query_ids[rows], "vec_id": ids[columns], "score": best})


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Exact k best inner products of every query vector among all candidates with another id.

    Both inputs have vec_id long and vector array<long>; ids are unique within each. Returns
    query_id, rank (from 1), vec_id, score; equal scores rank by smaller vec_id. Components missing
    at the end of a shorter vector count as zero. With fewer candidates than k all are returned;
    no queries or no candidates give no rows; vectors without an id take no part. Scores are exact while they fit 64 bits.

    Queries and candidates are dealt into blocks of bounded size by a hash of the id, and every
    query block meets every candidate block in a task of its own. A row travels once per block of
    the other side, which is small next to the thousands of products it then takes part in.
    """
    queries, candidates = queries.where("vec_id IS NOT NULL"), candidates.where("vec_id IS NOT NULL")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    left = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)

    def best(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        return pa.concat_tables([best_in_block(left_rows.slice(first, AT_ONCE), right_rows, k)
                                 for first in range(0, len(left_rows), AT_ONCE)])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.groupBy("candidate_block", "query_block").cogroup(right.groupBy("candidate_block", "query_block"))
            .applyInArrow(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
