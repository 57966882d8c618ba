"""Remove word passages that repeat anywhere in a corpus, found by recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word
equations", JACM 2016) rewrites a text in rounds: a run of one symbol becomes one
symbol, then each pair of a left symbol followed by a right symbol becomes one. Equal
passages get equal symbols except near their ends. Here a symbol's name and its side
are functions of what it stands for, so all tasks name alike with no shared dictionary.
A round merges symbols up to a bounded length, which bounds how far a passage's
surroundings can reach into it; longer windows allow more rounds.

The symbols of the last round are the anchors of `giftwise.llm.repeats`: shared ones
point to long repeats, and the names of the whole windows confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from giftwise.llm.repeats import NO_ID, Windows, _lists, covered, keyed, repeated_windows, unpacked, with_repeats, with_short_tags
from giftwise.llm.text import Words, chunks, mix

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def rounds(width: int) -> tuple[list[int], int, int]:
    """Longest symbol of each round, and how many words around a symbol's start decide on it, before and after."""
    caps, reach, longest = [], 0, 1
    while True:
        cap = 2 * longest
        further = reach + cap + longest + cap
        if 2 * further + cap > width // 2:
            return caps, reach, reach + longest
        caps, reach, longest = [*caps, cap], further, cap


def recompress(names: np.ndarray, first: np.ndarray, caps: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after all rounds: their names and the index of the word they begin with.

    names: of the words of many texts; first: index of each text's first word and one more. No symbol spans two texts.
    """
    at = np.arange(len(names))
    closed = np.zeros(len(names) + 1, bool)
    closed[first] = True
    for k, cap in enumerate(caps):
        if len(at) < 2:
            break
        size = np.diff(np.append(at, len(closed) - 1))
        begin = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | closed[at[1:]]))
        count = np.diff(np.append(begin, len(at)))
        short = (count > 1) & (count * size[begin] <= cap)
        keep = np.ones(len(at), bool)
        keep[1:] = ~((names[1:] == names[:-1]) & ~closed[at[1:]]) | ~np.repeat(short, count)[1:]
        names = names.copy()
        names[begin[short]] = mix(names[begin[short]] ^ mix(count[short].astype(np.uint64) + np.uint64(k << 8)))
        at, names = at[keep], names[keep]
        size = np.diff(np.append(at, len(closed) - 1))
        right = (mix(names + np.uint64(k + 1)) >> np.uint64(63)).astype(bool)
        pair = ~right[:-1] & right[1:] & ~closed[at[1:]] & (size[:-1] + size[1:] <= cap)
        joined = np.flatnonzero(pair)
        merged = mix(names[joined] * np.uint64(3) + mix(names[joined + 1]))
        names[joined] = merged
        keep = np.append(True, ~pair)
        at, names = at[keep], names[keep]
    return names, at


def word_windows(width: int) -> Windows:
    caps, lead, tail = rounds(width)

    def parse(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Words(data, offsets)
        return words.hashes(), words.first

    def anchors(units: np.ndarray, first: np.ndarray) -> np.ndarray:
        names, at = recompress(units, first, caps)
        priority = np.full(len(units), 0xFFFFFFFF, np.uint32)
        priority[at] = (mix(names) >> np.uint64(33)).astype(np.uint32)
        return priority

    return Windows(width, lead, tail, parse, anchors, earlier=False)


def remove_repeated_passages(documents: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word that lies in `width` consecutive words which also start anywhere else in the corpus.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one space) and its SHA-256. Windows are judged on
    the given texts, the same text included; all copies go, the first one too. A null text has no words. A row that
    repeats another one's id and text is the same text and gets the same result; other columns are ignored.
    """
    texts = with_short_tags(keyed(documents, id_column, text_column))
    windows = word_windows(width)
    repeats = repeated_windows(texts, windows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("n_words", "n_removed", "kept_text", "kept_sha256")}
            rows, at, n = _lists(batch)
            for row, data, offsets in chunks(pa.array(unpacked(batch.column("size"), batch.column("packed")), pa.large_binary())):
                words = Words(data, offsets)
                own = slice(*np.searchsorted(rows, [row, row + len(offsets) - 1]))
                gone = covered(rows[own] - row, at[own], n[own], width, words.first)
                kept = np.zeros(len(data) + 1, np.int64)
                np.add.at(kept, words.begin[~gone], 1)
                np.add.at(kept, words.end[~gone], -1)
                inside = np.cumsum(kept[:-1]) > 0
                text = data[inside]
                # A space goes between two kept words of a text.
                length = (words.end - words.begin)[~gone]
                place = np.searchsorted(np.flatnonzero(~gone), words.first)
                ends = np.cumsum(length)
                spaced = np.insert(text, ends, 0x20) if len(ends) else text
                ends = np.append(0, ends + np.arange(1, len(ends) + 1))
                removed = np.append(0, np.cumsum(gone))
                for i in range(len(offsets) - 1):
                    a, b = ends[place[i]], ends[place[i + 1]]
                    kept_text = spaced[a : max(a, b - 1)].tobytes()
                    out["n_words"].append(words.first[i + 1] - words.first[i])
                    out["n_removed"].append(removed[words.first[i + 1]] - removed[words.first[i]])
                    out["kept_text"].append(kept_text)
                    out["kept_sha256"].append(hashlib.sha256(kept_text).hexdigest())
            ids = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.binary()).cast(pa.string()), pa.array(out["kept_sha256"], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    return with_repeats(texts, repeats).mapInArrow(cut, RESULT)
