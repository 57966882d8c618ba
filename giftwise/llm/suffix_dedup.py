"""Remove byte strings that also start earlier in a corpus, by comparing strings around a sample of positions.

A suffix array of a whole corpus has a row for each byte. Difference-cover construction (Kärkkäinen and Burkhardt, "Fast
lightweight suffix array construction and checking", CPM 2003) keeps the ranks of a sample of suffixes only. The idea of
a sample is used here too, but no suffixes are sorted and there are no ranks, as only equal strings matter:

- The sample is a set of positions of which every string of `width` bytes holds one, the same one wherever the string stands.
  It is chosen by the lowest hash among the string's short substrings.
- Strings meet by what stands around their sampled position, and are equal if a hash of all their bytes is.
- Where a repeated string begins or ends, each string of `width` bytes is compared on its own (see `giftwise.llm.repeats`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from giftwise.llm.repeats import NO_ID, Windows, _lists, covered, keyed, repeated_windows, unpacked, with_repeats, with_short_tags
from giftwise.llm.text import BYTE_NAMES, Names, chunks

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def byte_windows(width: int) -> Windows:
    prefix = max(1, width * 3 // 10)

    def parse(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return BYTE_NAMES[data], offsets

    def anchors(units: np.ndarray, first: np.ndarray) -> np.ndarray:
        begin = np.arange(len(units))
        return (Names(units).of(begin, np.minimum(begin + prefix, len(units))) >> np.uint64(32)).astype(np.uint32)

    return Windows(width, 0, prefix, parse, anchors, earlier=True)


def remove_earlier_strings(documents: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of `width` bytes that also starts earlier: in a smaller id, or sooner in the same text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes) and its SHA-256. The
    first copy stays. Strings are judged on the given texts and never span two. A null text is empty; a null id is
    smaller than all others; texts that share an id are ordered by a hash of the text. A row that repeats another one's id
    and text is the same text and gets the same result; other columns are ignored.
    """
    texts = with_short_tags(keyed(documents, id_column, text_column))
    repeats = repeated_windows(texts, byte_windows(width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, kept, digests = [], [], []
            rows, at, n = _lists(batch)
            for row, data, offsets in chunks(pa.array(unpacked(batch.column("size"), batch.column("packed")), pa.large_binary())):
                own = slice(*np.searchsorted(rows, [row, row + len(offsets) - 1]))
                gone = covered(rows[own] - row, at[own], n[own], width, offsets)
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    off = gone[a:b]
                    rest = data[a:b][~off].tobytes()
                    runs = int(off[:1].sum()) + int((off[1:] & ~off[:-1]).sum())
                    numbers.append((b - a, off.sum(), runs))
                    kept.append(rest)
                    digests.append(hashlib.sha256(rest).hexdigest())
            ids, counts = batch.column("id").to_numpy(), np.array(numbers, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), *map(pa.array, counts.T.copy()), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return with_repeats(texts, repeats).mapInArrow(cut, RESULT)
