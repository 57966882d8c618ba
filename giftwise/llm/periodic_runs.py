"""Find stretches of words that repeat with a short period, such as looped lines, by compressing them with a grammar.

Only words whose runs of eight repeat in the same text can lie in such a stretch; these parts are compressed by Re-Pair
(Larsson and Moffat, "Off-line dictionary-based compression", DCC 1999): the pairs of neighbouring symbols that occur most become
new symbols, many at once where they don't overlap, until hardly any pair occurs twice. What is left is paired neighbour by neighbour.

A run lies across the middle of the smallest symbol that holds all of it. So each new symbol is searched once,
for runs across its middle only, and what is found holds wherever the symbol stands. Runs cut off at
the edge of a symbol lie inside one that a larger symbol finds whole, and are dropped.

The parts of many texts are compressed together as numpy arrays; no symbol spans two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftwise.llm.text import Names, Words, chunks, mix

#: A run's least length, in words and in periods. Every run of GRAM words in it then repeats one period away.
LEAST, TIMES, GRAM = 24, 3, 8
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def repeating_parts(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the parts of each text in which every run of GRAM words also stands elsewhere in that text.

    words: hashes of the words of many texts; first: index of each text's first word and one more.
    """
    n = len(words) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    whole = at + GRAM <= first[text + 1]
    grams = np.where(whole, Names(words).of(at, at + GRAM) ^ mix(text.astype(np.uint64)), mix(at.astype(np.uint64) + np.uint64(1 << 40)))
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= whole
    new = np.append(True, (text[1:] != text[:-1]) | ~again[:-1])
    begin = np.flatnonzero(again & new)
    end = np.flatnonzero(again & np.append(new[1:] | ~again[1:], True)) + GRAM
    long = end - begin >= LEAST
    return begin[long], end[long]


class Part:
    """Parts of texts side by side; `edges`: where each begins, and the end of the last."""

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        self.names, self.edges = Names(words), edges
        at = np.arange(len(words) + 1)
        self.grams = self.names.of(at, np.minimum(at + GRAM, len(words)))
        self.found: list[np.ndarray] = []

    def _alike(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """For how many words, `most` at most, the text from b on equals that from a on, or before them if step is -1."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            ends = [(np.minimum(x, x + step * middle), np.maximum(x, x + step * middle)) for x in (a, b)]
            same = self.names.of(*ends[0]) == self.names.of(*ends[1])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def search(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Runs across the middle of each symbol, cut off at its edges: columns symbol, start from its begin, length and period."""
        count = (end - begin) // TIMES
        symbol = np.repeat(np.arange(len(begin)), count)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(count) - count, count) + 1
        runs = []
        # Either a whole period of the run follows the middle, or at least two come before it.
        for back in (0, 1):
            a = middle[symbol] - back * period
            b = a + period
            fits = (b < end[symbol]) & (a > begin[symbol])
            s, p, a, b = symbol[fits], period[fits], a[fits], b[fits]
            after = (b + GRAM <= end[s]) & (self.grams[a] == self.grams[b])
            before = (a - GRAM >= begin[s]) & (self.grams[a - GRAM] == self.grams[b - GRAM])
            s, p, a, b = (x[after | before] for x in (s, p, a, b))
            left = self._alike(a, b, a - begin[s], -1)
            right = self._alike(a, b, end[s] - b, 1)
            length = left + right + p
            runs.append(np.stack([s, a - left - begin[s], length, p])[:, length >= np.maximum(LEAST, TIMES * p)])
        return smallest_periods(np.concatenate(runs, 1))

    def compress(self) -> np.ndarray:
        """All runs: columns part, start, length and period; start counts from the first part's begin."""
        at = np.arange(self.edges[-1])
        owner = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        symbol = np.unique(self.names.of(at, at + 1), return_inverse=True)[1].astype(np.int64)
        repeats = True
        while len(at) > len(self.edges) - 1:
            ends = np.append(at[1:], self.edges[-1])
            inside = owner[1:] == owner[:-1]
            pairs, pair, count = np.unique(np.where(inside, symbol[:-1] << 32 | symbol[1:], -1), return_inverse=True, return_counts=True)
            if repeats:
                # The pair that occurs most among its neighbours is replaced; of a symbol's own repeats, every second pair.
                rank = (count.astype(np.uint64) << np.uint64(32)) | (mix(pairs.view(np.uint64)) >> np.uint64(32))
                rank = np.where(inside & (count[pair] > 1), rank[pair], 0)
                best = (rank > 0) & (rank >= np.append(0, rank[:-1])) & (rank >= np.append(rank[1:], 0))
            else:
                best = inside
            start = np.flatnonzero(best & ~np.append(False, best[:-1]))
            place = np.arange(len(best)) - (start[np.cumsum(best & ~np.append(False, best[:-1])) - 1] if len(start) else 0)
            chosen = np.flatnonzero(best & (place % 2 == 0))
            if repeats and len(chosen) * 50 < len(at):
                repeats = False
                continue
            self._note(pair[chosen], at[chosen], at[chosen + 1], ends[chosen + 1])
            symbol[chosen] = len(self.names.sums) + symbol.max() + 1 + pair[chosen]
            keep = np.ones(len(at), bool)
            keep[chosen + 1] = False
            at, owner = at[keep], owner[keep]
            symbol = np.unique(symbol[keep], return_inverse=True)[1].astype(np.int64)
        runs = np.concatenate([np.zeros((3, 0), np.int64), *self.found], 1)
        part = np.searchsorted(self.edges, runs[0], "right") - 1
        return largest_intervals(np.stack([part, *runs]))

    def _note(self, pair: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        """Search each new symbol where it stands first, and note its runs everywhere."""
        long = end - begin >= LEAST
        pair, begin, middle, end = pair[long], begin[long], middle[long], end[long]
        if not len(pair):
            return
        kinds, once, kind, count = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
        symbol, start, length, period = self.search(begin[once], middle[once], end[once])
        order, first = np.argsort(kind, kind="stable"), np.cumsum(count) - count
        times = count[symbol]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        places = begin[order[np.repeat(first[symbol], times) + nth]]
        self.found.append(np.stack([places + np.repeat(start, times), np.repeat(length, times), np.repeat(period, times)]))


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs with the same owner, start and length, the one with the smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(0))[: runs.shape[1]]]


def largest_intervals(runs: np.ndarray) -> np.ndarray:
    """Runs that lie in no other one of the same owner and period."""
    owner, start, length, period = runs = runs[:, np.lexsort((-runs[2], runs[1], runs[3], runs[0]))]
    if not len(owner):
        return runs
    group = np.cumsum(np.append(True, (owner[1:] != owner[:-1]) | (period[1:] != period[:-1])))
    reach = np.maximum.accumulate((group << 40) + start + length)
    return smallest_periods(runs[:, np.append(True, reach[1:] > reach[:-1])])


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of many texts: columns text, start (word number), length and period, sorted. Arguments as in `repeating_parts`."""
    begin, end = repeating_parts(words, first)
    if not len(begin):
        return np.zeros((4, 0), np.int64)
    edges = np.append(0, np.cumsum(end - begin))
    at = np.arange(edges[-1]) + np.repeat(begin - edges[:-1], end - begin)
    part, start, length, period = Part(words[at], edges).compress()
    start = start - edges[part] + begin[part]
    text = np.searchsorted(first, start, "right") - 1
    runs = np.stack([text, start - first[text], length, period])
    return runs[:, np.lexsort((period, runs[1], text))]


def collapse_periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of words with a short period, and each text with every run cut down to its first period.

    Words are runs of characters other than ASCII white space, numbered from 0. A run is a stretch of consecutive words in which
    those one period apart are equal, at least 24 words and three periods long, that can't be extended; its period is the smallest one.
    Returns doc_id, n_words, runs by start and period, and collapsed_text: the words that stay, joined by one space. A word is dropped
    if it lies behind the first period of any run. A null text has no words. Each row counts for itself; other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                words = Words(data, offsets)
                text, start, length, period = periodic_runs(words.hashes(), words.first)
                change = np.zeros(len(words.begin) + 1, np.int64)
                np.add.at(change, words.first[text] + start + period, 1)
                np.add.at(change, words.first[text] + start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                n, texts = len(offsets) - 1, []
                for i in range(n):
                    own = slice(words.first[i], words.first[i + 1])
                    stay = ~gone[own]
                    raw = data[offsets[i] : offsets[i + 1]].tobytes()
                    begin, end = (x[own][stay] - offsets[i] for x in (words.begin, words.end))
                    texts.append(b" ".join([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                cut = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, n), pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(cut, runs), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed_text"],
                )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(collapse, RESULT)
