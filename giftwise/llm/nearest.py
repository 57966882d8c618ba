"""Exact nearest vectors by inner product: columnar branch-and-bound.

Vectors are packed into blocks that hold one dimension after the other. Every block of
queries meets every block of candidates once. Products are added up a few dimensions at a time
for all candidates at once. After each step the lengths of what remains of two vectors bound
what they can still gain, candidates that can no longer reach a query's best are dropped,
and the rest are moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.llm.packing import narrowed, widened
from giftwise.session import stored

STEP = 8
BLOCK = 2048
PACKED = "slot int, ids binary, marks binary, dims int, data binary"


def pack_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of the rows (id, mark, vector): each component x becomes floor(scale * x), stored dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                lengths = part.column("vector").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                data = np.zeros((len(lengths), max(1, lengths.max())))
                data[np.arange(data.shape[1]) < lengths[:, None]] = np.floor(part.column("vector").flatten().to_numpy().astype(np.float64) * scale)
                row = [at, part.column("id").to_numpy().tobytes(), part.column("mark").to_numpy().tobytes(), data.shape[1], narrowed(np.ascontiguousarray(data.T))]
                yield pa.RecordBatch.from_arrays([pa.array([x]) if i not in (0, 3) else pa.array([x], pa.int32()) for i, x in enumerate(row)], ["slot", "ids", "marks", "dims", "data"])

    return vectors.mapInArrow(pack, PACKED)


def best_of_block(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of its k best candidates in a block, ties to smaller ids.

    queries: one in each row; candidates: one in each column; own: (query, candidate) pairs that do not count.
    """
    dims, n = candidates.shape

    def rest(x: np.ndarray) -> np.ndarray:
        """Length of what follows each step's dimensions."""
        squares = np.vstack([np.cumsum((x * x)[::-1], 0)[::-1], np.zeros((1, x.shape[1]))])
        return np.sqrt(squares)

    left_q, left_c = rest(queries.T), rest(candidates)
    first = queries[:, :STEP] @ candidates[:STEP]
    out = []
    for q, vector in enumerate(queries):
        alive, score = np.arange(n), first[q]
        if own[q].any():
            alive = np.flatnonzero(~own[q])
            score = score[alive]
        for at in range(STEP, dims + STEP, STEP):
            if len(alive) > k:
                # One unit more than the bound allows for rounding.
                gain = left_q[min(at, dims), q] * left_c[min(at, dims), alive] * (1 + 1e-9) + (1 if at < dims else 0)
                least = np.partition(score - gain, len(alive) - k)[len(alive) - k]
                stay = score + gain >= least
                alive, score = alive[stay], score[stay]
            if at < dims:
                score = score + vector[at : at + STEP] @ candidates[at : at + STEP, alive]
        order = np.lexsort((ids[alive], -score))[:k]
        out.append((alive[order], score[order]))
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank from 1, vec_id, score.

    Components count as floor(scale * x); scores are exact up to 2**53. Ties go to the smaller id. A vector that is null or
    holds a null or non-finite component, or whose id is null, takes no part; a shorter one counts as ending in zeros.
    Rows equal in id and vector are one row. Other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & vector.isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(vector).alias("mark"), vector.alias("vector"), is_query.alias("query"))
    queries = stored(pack_vectors(rows.filter("query").drop("query").dropDuplicates(["id", "mark"]), scale), "queries")
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = pack_vectors(rows.drop("query").dropDuplicates(["id", "mark"]), scale).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    # A copy of the queries, a stated part of the rows, goes to each slot; a candidate block is in one slot. All copies together are
    # far larger than the queries, so they are dealt out and never broadcast.
    sought = queries.select(F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "marks", "dims", "data")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].as_py() for c in batch.schema.names}
                ids, marks, q_ids, q_marks = (np.frombuffer(row[c], np.int64) for c in ("ids", "marks", "q_ids", "q_marks"))
                c, q = (widened(row[x], row[d] * n).reshape(row[d], n) for x, d, n in (("data", "dims", len(ids)), ("q_data", "q_dims", len(q_ids))))
                shared = min(len(c), len(q))
                own = (q_ids[:, None] == ids) & (q_marks[:, None] == marks)
                best = best_of_block(np.ascontiguousarray(q[:shared].T), c[:shared], ids, own, k)
                size = [len(p) for p, _ in best]
                place = np.concatenate([p for p, _ in best])
                columns = [np.repeat(q_ids, size), np.repeat(q_marks, size), ids[place], np.concatenate([s for _, s in best]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "mark", "vec_id", "score"])

    found = candidates.join(sought.hint("merge"), "slot").drop("slot").mapInArrow(search, "query_id long, mark long, vec_id long, score long")
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
