"""Find windows of text that stand in a corpus more than once, without one row for each window.

A text is a sequence of units (words or bytes). Every window of `width` units
takes as its anchor one position chosen from the window's own content, so equal
windows have equal anchors at equal offsets, and neighbouring windows mostly
share one. The windows that share an anchor form a stretch, which has two names:
that of the units around the anchor, which all its windows hold (core), and that of all its units (name).

1. Stretches are dealt to buckets by core. Equal names mean that every window in
   them repeats. Each task first keeps one stretch of each name in its batch, so
   that a passage held by a third of all texts sends a row per batch, not per text.
2. Only the edges of repeated passages are left: stretches whose core also stands
   in a stretch of another name. One of each name is looked at window by window,
   dealt out and compared the same way by two names of the whole window.

Names are 64-bit and compared within equal cores, so a chance match needs two
independent names to collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.llm.packing import DEALT, bucket_count, deal, opened
from giftwise.llm.text import SECOND_BASE, Names, chunks, sliding_min
from giftwise.session import stored

PLANES = (("core", "u4"), ("name", "u8"), ("id", "i8"), ("tag", "u4"), ("at", "u4"), ("n", "u2"), ("state", "u1"))
#: A stretch alone in its batch; one with equal stretches in its batch; one already known to repeat.
ALONE, TWIN, KNOWN = 0, 1, 2
FOUND = "id long, tag long, at long, n int, edge boolean"
NO_ID = -(2**63)


@dataclass(frozen=True)
class Windows:
    """Windows of `width` units; anchors lie from `lead` units after a window's start to `tail` before its end.

    parse: (bytes, row offsets) to (unit hashes, index of each row's first unit and one more).
    anchors: from these to each position's priority as an anchor, lowest first, which depends on the units from `lead`
    before the position to `tail` after it at most. All windows of an anchor hold these units, its core.
    earlier: if true a window counts as repeated only where it also starts earlier, by id and position.
    """

    width: int
    lead: int
    tail: int
    parse: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    anchors: Callable[[np.ndarray, np.ndarray], np.ndarray]
    earlier: bool

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """The stretches of a chunk: row, at (first window's start), n (windows), core and name."""
        units, first = self.parse(data, offsets)
        empty = {k: np.zeros(0, np.int64) for k in ("row", "at", "n")} | {k: np.zeros(0, np.uint64) for k in ("core", "name")}
        if len(units) < self.width:
            return empty
        ranked = (self.anchors(units, first).astype(np.uint64) << np.uint64(32)) | np.arange(len(units), dtype=np.uint64)
        choice = sliding_min(ranked, self.width - self.lead - self.tail + 1)
        windows = len(units) - self.width + 1
        anchor = (choice[self.lead : self.lead + windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:windows]
        whole = np.arange(windows) + self.width <= first[row + 1]
        start = whole.copy()
        start[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(start)
        if not len(begin):
            return empty
        last = np.append(begin[1:], windows)
        last = np.minimum(last, first[row[begin] + 1] - self.width + 1)
        names, core = Names(units), anchor[begin]
        return {
            "row": row[begin], "at": begin - first[row[begin]], "n": last - begin,
            "core": names.of(core - self.lead, core + self.tail), "name": names.of(begin, last - 1 + self.width),
        }

    def single(self, data: np.ndarray, offsets: np.ndarray, row: np.ndarray, at: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        """Each window of the given stretches as a stretch of its own, with two names of the whole window."""
        units, first = self.parse(data, offsets)
        row, at, step = np.repeat(row, n), np.repeat(at, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = first[row] + at + step
        return {
            "row": row, "at": at + step, "n": np.ones(len(row), np.int64),
            "core": Names(units, SECOND_BASE).of(begin, begin + self.width), "name": Names(units).of(begin, begin + self.width),
        }


def text_tag(column: str) -> Column:
    """32 bits that tell texts with the same id apart."""
    return F.xxhash64(F.col(column).cast("string")).bitwiseAND(0xFFFFFFFF)


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, tag, text): tag tells texts with the same id apart; rows equal in id and text are one text."""
    text = F.col(text_column).cast("string")
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        text_tag(text_column).alias("tag"),
        text.alias("text"),
    )


def with_short_tags(texts: DataFrame) -> DataFrame:
    """The same rows with tag 0 throughout if no id is repeated, which spares all later steps its bits."""
    repeated = texts.select("id").groupBy("id").count().filter("count > 1")
    return texts.withColumn("tag", F.lit(0).cast("long")) if repeated.isEmpty() else texts


def packed_texts(documents: DataFrame) -> DataFrame:
    """The same rows with each text compressed, which halves what a join by id has to move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            out, size = [], []
            for t in batch.column("text").cast(pa.large_binary()):
                raw = t.as_buffer() if t.is_valid else None
                size.append(raw.size if raw is not None else 0)
                out.append(codec.compress(raw, asbytes=True) if raw is not None and raw.size else b"")
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tag"), pa.array(size, pa.int64()), pa.array(out, pa.binary())], ["id", "tag", "size", "packed"])

    return documents.mapInArrow(pack, "id long, tag long, size long, packed binary")


def unpacked(sizes: pa.Array, packed: pa.Array) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [codec.decompress(p, n, asbytes=True) if n else b"" for n, p in zip(sizes.to_pylist(), packed.to_pylist(), strict=True)]


def _repeats(part: dict[str, np.ndarray], earlier: bool) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Sort stretches by core, name, id and place; also where a name begins, each name's rows, and which repeat."""
    order = np.lexsort((part["at"], part["tag"], part["id"], part["name"], part["core"]))
    part = {k: v[order] for k, v in part.items()}
    keys = ("core", "name", "id", "tag", "at")
    again = np.logical_and.reduce([part[k][1:] == part[k][:-1] for k in keys])
    if again.any():  # a repeated row of the table is the same text, not another one
        keep = np.append(True, ~again)
        part = {k: v[keep] for k, v in part.items()}
    first = np.append(True, (part["core"][1:] != part["core"][:-1]) | (part["name"][1:] != part["name"][:-1]))[: len(part["core"])]
    group = np.cumsum(first) - 1
    size = np.bincount(group, part["state"] == TWIN) + np.bincount(group)
    return part, first, group, ~first if earlier else size[group] > 1


def _dealt(rows: Iterator[dict[str, np.ndarray]], buckets: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one stretch of a name and pack it into one row for each bucket."""
    for part in rows:
        if not len(part["core"]):
            continue
        bucket = (part["core"] % np.uint64(buckets)).astype(np.int64)
        part["core"] = (part["core"] >> np.uint64(32)).astype(np.uint32)
        part["state"] = np.zeros(len(bucket), np.uint8)
        part["bucket"] = bucket
        part, first, group, repeated = _repeats(part, earlier)
        part["state"] = np.where(first, np.where(repeated, TWIN, ALONE), KNOWN).astype(np.uint8)
        part["name"] = np.where(first, part["name"], 0)
        yield deal(part, part["bucket"], buckets, PLANES)


def _decide(dealt: DataFrame, earlier: bool) -> DataFrame:
    """The stretches of each bucket whose windows all repeat, and the edges that need a look at each window."""

    def decide(table: pa.Table) -> pa.Table:
        part = opened(table.column("payload"), PLANES)
        known = part["state"] == KNOWN
        done = {k: v[known] for k, v in part.items()}
        part, first, group, repeated = _repeats({k: v[~known] for k, v in part.items()}, earlier)
        core = np.append(True, part["core"][1:] != part["core"][:-1])[: len(first)]
        core_group = np.cumsum(core) - 1
        edge = first & (np.bincount(core_group, first)[core_group] > 1) if len(first) else first
        columns = []
        for k in ("id", "tag", "at", "n"):
            columns.append(np.concatenate([done[k], part[k][repeated], part[k][edge]]).astype(np.int32 if k == "n" else np.int64))
        columns.append(np.arange(len(columns[0])) >= len(columns[0]) - edge.sum())
        return pa.table(dict(zip(("id", "tag", "at", "n", "edge"), map(pa.array, columns), strict=True)))

    return dealt.groupBy("bucket").applyInArrow(decide, FOUND)


def _gathered(found: DataFrame) -> DataFrame:
    """One row for each text with its stretches; a text has at most one for each of its windows."""
    return found.groupBy("id", "tag").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and number of windows of each stretch of a batch."""
    at, n = batch.column("at"), batch.column("n")
    length = np.nan_to_num(at.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.repeat(np.arange(len(length)), length), at.flatten().to_numpy(), n.flatten().to_numpy().astype(np.int64)


def repeated_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """(id, tag, at, n): from unit `at` of the text on, n windows in a row that also stand elsewhere.

    texts: as from `keyed`. Two written tables in the shared folder hold what the steps found.
    """
    buckets = bucket_count(texts)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            parts = []
            for row, data, offsets in chunks(batch.column("text")):
                part = windows.stretches(data, offsets)
                rows = part.pop("row") + row
                parts.append(part | {"id": ids[rows], "tag": tags[rows].astype(np.uint32)})
            if parts:
                yield {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}

    def first_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(stretches(batches), buckets, windows.earlier)

    found = stored(_decide(texts.mapInArrow(first_step, DEALT), windows.earlier), "repeats")

    def singles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            texts_here = pa.array(unpacked(batch.column("size"), batch.column("packed")), pa.large_binary())
            rows, at, n = _lists(batch)
            for row, data, offsets in chunks(texts_here):
                own = slice(*np.searchsorted(rows, [row, row + len(offsets) - 1]))
                part = windows.single(data, offsets, rows[own] - row, at[own], n[own])
                place = part.pop("row") + row
                yield part | {"id": ids[place], "tag": tags[place].astype(np.uint32)}

    def second_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(singles(batches), buckets, windows.earlier)

    edges = _gathered(found.filter("edge"))
    at_edges = packed_texts(texts).join(edges.hint("shuffle_hash"), ["id", "tag"])
    single = stored(_decide(at_edges.mapInArrow(second_step, DEALT), windows.earlier).filter("not edge"), "repeats")
    return found.filter("not edge").unionByName(single).select("id", "tag", "at", "n")


def with_repeats(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Each text, compressed, with the starts and lengths of its repeated windows (null: none)."""
    return packed_texts(texts).join(_gathered(repeats).hint("shuffle_hash"), ["id", "tag"], "left")


def covered(rows: np.ndarray, at: np.ndarray, n: np.ndarray, width: int, first: np.ndarray) -> np.ndarray:
    """Which units of a chunk lie in a repeated window; first: index of each row's first unit and one more."""
    change = np.zeros(first[-1] + 1, np.int64)
    begin = first[rows] + at
    np.add.at(change, begin, 1)
    np.add.at(change, begin + n - 1 + width, -1)
    return np.cumsum(change[:-1]) > 0
