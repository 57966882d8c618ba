"""Mine hard negatives: vectors of another label that score almost as high with an anchor as its positives do.

Each positive of an anchor accepts a window of scores up to its own. The positives' scores cut all scores into slots that don't
overlap: of each slot the best few are enough, whichever windows hold it. They are chosen in each
block, then over all blocks; a window's answer is the best of its own slot and all lower ones.

Vectors are packed into blocks; every block of anchors meets every block of the others twice, first for positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.llm.packing import narrowed, widened
from giftwise.session import stored

BLOCK = 2048
PACKED = "ids binary, marks binary, labels binary, limits binary, dims int, data binary"
FOUND = "id long, mark long, slot int, other long, score long"


def _packed(rows: DataFrame, scale: int) -> DataFrame:
    """Blocks of the rows (id, mark, label, limits, vector): each component x becomes floor(scale * x); a shorter vector ends in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                length = part.column("vector").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                data = np.zeros((len(length), max(1, length.max())))
                data[np.arange(data.shape[1]) < length[:, None]] = np.floor(part.column("vector").flatten().to_numpy().astype(np.float64) * scale)
                own = [part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "mark", "label")]
                own.append(part.column("limits").flatten().to_numpy().tobytes())
                columns = [*(pa.array([x]) for x in own), pa.array([data.shape[1]], pa.int32()), pa.array([narrowed(data)])]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "marks", "labels", "limits", "dims", "data"])

    return rows.mapInArrow(pack, PACKED)


def best_of_each(groups: tuple[np.ndarray, ...], scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores of each group, ties to smaller ids."""
    order = np.lexsort((ids, -scores, *groups[::-1]))
    new = np.append(True, np.logical_or.reduce([g[order][1:] != g[order][:-1] for g in groups]))[: len(order)]
    begin = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return order[place < k]


def _met(anchors: DataFrame, others: DataFrame, slots: int, pick: Callable, k: int) -> DataFrame:
    """The k best of each slot of each anchor, over all blocks of others.

    pick: from an anchor block's row, scores (anchor, other), and which pairs share a label, to the pairs that count and their slots.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, marks, labels, a_ids, a_marks, a_labels = (np.frombuffer(row[p + c], np.int64) for p in ("", "a_") for c in ("ids", "marks", "labels"))
                data, a_data = (widened(row[p + "data"], n * row[p + "dims"]).reshape(n, -1) for p, n in (("", len(ids)), ("a_", len(a_ids))))
                shared = min(data.shape[1], a_data.shape[1])
                scores = a_data[:, :shared] @ data[:, :shared].T
                own = (a_ids[:, None] == ids) & (a_marks[:, None] == marks)
                anchor, other, slot = pick(row, scores, a_labels[:, None] == labels, own)
                score = scores[anchor, other].astype(np.int64)
                best = best_of_each((anchor, slot), score, ids[other], k)
                columns = a_ids[anchor[best]], a_marks[anchor[best]], slot[best].astype(np.int32), ids[other[best]], score[best]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "mark", "slot", "other", "score"])

    # A copy of the anchors, a stated part of the rows, goes to each place; a block of others is in one. All copies together are
    # far larger than the anchors, so they are dealt out and never broadcast.
    places = F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("place")
    sought = anchors.select(places, *(F.col(c).alias(f"a_{c}") for c in anchors.columns))
    found = others.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int")).join(sought.hint("merge"), "place").drop("place").mapInArrow(search, FOUND)
    order = Window.partitionBy("id", "mark", "slot").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """The best negatives of each anchor for each of its positives: anchor_id, positive_id, rank from 1, negative_id and both scores.

    A score is the inner product with the anchor, each component x taken as floor(scale * x); it is exact up to 2**53. An anchor's positives are
    the best other rows of its label. A negative has another label and between `least` hundredths of the positive's score and all of it, so a
    positive with a score below zero has none. Ties go to the smaller id. Rows without an id, label or vector and vectors with a null or non-finite
    component take no part. Rows equal in id, label and vector are one row; other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & finite)
    label = F.col(label_column).cast("long").alias("label")
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label, vector).alias("mark"), label, F.array().cast("array<long>").alias("limits"), vector.alias("vector"), is_anchor.alias("anchor"))
    places = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = stored(_packed(rows.drop("anchor").dropDuplicates(["id", "mark"]), scale), "negatives")
    chosen = rows.filter("anchor").drop("anchor").dropDuplicates(["id", "mark"])

    def same_label(row: dict, scores: np.ndarray, alike: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
        anchor, other = np.nonzero(alike & ~own)
        return anchor, other, np.zeros(len(anchor), np.int64)

    best = _met(_packed(chosen, scale), others, places, same_label, positives)
    pair = F.struct((-F.col("score")).alias("below"), "other")
    known = stored(best.groupBy("id", "mark").agg(F.sort_array(F.collect_list(pair)).alias("positives")), "negatives")
    # A positive that scores less than zero accepts nothing, as does one that is missing.
    limits = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(-F.get("positives", i)["below"], F.lit(-1)))
    limited = chosen.drop("limits").join(known.select("id", "mark", limits.alias("limits")), ["id", "mark"])

    def in_windows(row: dict, scores: np.ndarray, alike: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
        limit = np.frombuffer(row["a_limits"], np.int64).reshape(len(scores), -1)
        lowest = np.where(limit >= 0, limit, 2**53).min(1, keepdims=True)
        anchor, other = np.nonzero(~alike & (scores <= limit[:, :1]) & (100 * scores >= least * lowest))
        score = scores[anchor, other]
        slot = (limit[anchor] >= score[:, None]).sum(1) - 1
        near = 100 * score >= least * limit[anchor, slot]
        return anchor[near], other[near], slot[near]

    found = _met(_packed(limited, scale), others, places, in_windows, negatives)
    found = found.groupBy("id", "mark").agg(F.sort_array(F.collect_list(pair)).alias("negatives"))
    each = known.join(found, ["id", "mark"]).select("id", "negatives", F.explode("positives").alias("p"))
    below = F.slice(F.filter("negatives", lambda n: n["below"] >= F.col("p.below")), 1, negatives)
    near = F.filter(below, lambda n: n["below"] * 100 <= F.col("p.below") * least)
    return each.select("id", "p", F.posexplode(near).alias("rank", "n")).select(
        F.col("id").alias("anchor_id"), F.col("p.other").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("n.other").alias("negative_id"),
        (-F.col("p.below")).alias("positive_score"), (-F.col("n.below")).alias("negative_score"),
    )
