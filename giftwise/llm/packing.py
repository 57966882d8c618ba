"""Deal many small records out to buckets as a few compressed columns, one row for each bucket and batch, and pack vectors of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DEALT = "bucket int, payload binary"
Planes = tuple[tuple[str, str], ...]


def bucket_count(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split(column: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: those that hardly differ then compress to nothing."""
    return np.ascontiguousarray(column.view(np.uint8).reshape(len(column), -1).T).tobytes()


def deal(part: dict[str, np.ndarray], bucket: np.ndarray, buckets: int, planes: Planes) -> pa.RecordBatch:
    """planes: names and numpy types of the columns to send."""
    codec, order = pa.Codec("zstd", 1), np.argsort(bucket, kind="stable")
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [part[k][order].astype(kind, copy=False) for k, kind in planes]
    full, payloads = np.flatnonzero(np.diff(cut)), []
    for b in full:
        raw = b"".join(_split(c[cut[b] : cut[b + 1]]) for c in columns)
        payloads.append(len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(payloads, pa.binary())], ["bucket", "payload"])


def opened(payloads: pa.ChunkedArray, planes: Planes) -> dict[str, np.ndarray]:
    codec, parts = pa.Codec("zstd"), {k: [] for k, _ in planes}
    width = sum(np.dtype(kind).itemsize for _, kind in planes)
    for p in payloads.to_pylist():
        raw = codec.decompress(p[8:], int.from_bytes(p[:8], "little"), asbytes=True)
        n, at = len(raw) // width, 0
        for k, kind in planes:
            size = np.dtype(kind).itemsize
            column = np.frombuffer(raw, np.uint8, n * size, at).reshape(size, n)
            parts[k].append(np.ascontiguousarray(column.T).view(kind).reshape(n))
            at += n * size
    return {k: np.concatenate(v) for k, v in parts.items()}


def narrowed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as hold them all."""
    most = np.abs(numbers).max(initial=0)
    return numbers.astype(next((kind for kind in (np.int16, np.int32) if most <= np.iinfo(kind).max), np.float64)).tobytes()


def widened(data: bytes, count: int) -> np.ndarray:
    """What `narrowed` packed, so many numbers."""
    return np.frombuffer(data, {2: np.int16, 4: np.int32, 8: np.float64}[len(data) // count]).astype(np.float64)
