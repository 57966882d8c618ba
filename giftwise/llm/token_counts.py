"""Count the tokens of texts, and count again after edits without encoding the whole text.

A text is cut into segments at places where a token must end whatever surrounds them:
between a letter and a space that a letter follows. A binary tree over the segments holds the
tokens of each subtree. An edit touches the segments that it overlaps and the ones beside
them, since it may undo the cuts at its ends; only these are encoded again, and only the sums above them change.

`token_trees` builds a table of trees, a small part of the size of the texts. `edit_trees` applies a table of edits to it and
returns the new trees, which take the next edits. Only the texts that are edited are read and moved then.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from giftwise.llm.text import chunks
from giftwise.session import stored

#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
SEGMENT = 400

Edit = tuple[int, int, str]
EDITS = ArrayType(StructType().add("begin", "integer").add("end", "integer").add("new", "string"))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def segments(text: str) -> list[int]:
    """Where segments of at least SEGMENT characters begin, and the end of the text."""
    cuts = [0]
    while found := CUT.search(text, cuts[-1] + SEGMENT):
        cuts.append(found.start())
    return [*cuts, len(text)]


@dataclass
class TokenTree:
    """cuts: where segments begin, and the text's end; sums: of subtrees, the root at 1 and the leaves at the end.

    Edits can leave segments empty, so cuts may repeat.
    """

    cuts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts = np.array(segments(text), np.int64)
        size = 1 << (len(cuts) - 2).bit_length()
        sums = np.zeros(2 * size, np.int64)
        sums[size : size + len(cuts) - 1] = [count(text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        width = size
        while width > 1:
            sums[width // 2 : width] = sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            width //= 2
        return cls(cuts, sums)

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _touched(self, begin: int, end: int) -> tuple[int, int]:
        """The first and last segment to encode again: those of an edit and the nearest ones with text on both sides."""
        cuts, last = self.cuts, len(self.cuts) - 2
        first = max(0, int(np.searchsorted(cuts, begin, "right")) - 2)
        final = min(last, int(np.searchsorted(cuts, end, "left")))
        while first and cuts[first] == cuts[first + 1]:
            first -= 1
        while final < last and cuts[final] == cuts[final + 1]:
            final += 1
        return first, final

    def edit(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> int:
        """Bring cuts and sums up to date with edits (begin, end, replacement) in order of place that do not overlap.

        Returns how many characters were encoded again.
        """
        size, recoded, moved, regions = len(self.sums) // 2, 0, 0, []
        for begin, end, new in edits:
            first, final = self._touched(begin, end)
            if regions and first <= regions[-1][1]:
                regions[-1][1] = max(final, regions[-1][1])
                regions[-1][2].append((begin, end, new))
            else:
                regions.append([first, final, [(begin, end, new)]])
        old, cuts = self.cuts, self.cuts.copy()
        for first, final, own in regions:
            a, b = int(old[first]), int(old[final + 1])
            region = edited(text[a:b], [(begin - a, end - a, new) for begin, end, new in own])
            recoded += len(region)
            inner = self._spread(segments(region), final + 1 - first)
            for leaf, begin, end in zip(range(first, final + 1), inner[:-1], inner[1:], strict=True):
                self._add(size + leaf, count(region[begin:end]) - int(self.sums[size + leaf]))
            cuts[first : final + 1] = np.array(inner[:-1]) + a + moved
            moved += len(region) - (b - a)
            cuts[final + 1 :] = old[final + 1 :] + moved
        self.cuts = cuts
        return recoded

    @staticmethod
    def _spread(cuts: list[int], leaves: int) -> list[int]:
        """Deal out a region's segments to its leaves: several to each if there are more, none to the last ones if fewer."""
        parts = len(cuts) - 1
        return [cuts[i * parts // leaves if parts > leaves else min(i, parts)] for i in range(leaves + 1)]

    def _add(self, node: int, change: int) -> None:
        while node and change:
            self.sums[node] += change
            node //= 2


def edited(text: str, edits: list[Edit]) -> str:
    out, at = [], 0
    for begin, end, new in edits:
        out += [text[at:begin], new]
        at = end
    return "".join([*out, text[at:]])


def repeated_lines(text: str) -> list[Edit]:
    """Edits that remove each line that already stands higher up in the text, such as page headings; empty lines stay."""
    seen, edits, at = set(), [], 0
    for line in text.splitlines(keepends=True):
        key = line.strip()
        if key and key in seen:
            edits.append((at, at + len(line), ""))
        seen.add(key)
        at += len(line)
    return edits


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text: Column = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    return documents.select(documents[id_column].alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_digest"))


def _counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def token_trees(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The tree of each text, to be written as a table: doc_id, text_digest, cuts, sums. `sums[1]` is its number of tokens.

    ranks: a byte-pair vocabulary, a fixed table. A null text has no tokens. Other columns are ignored.
    """
    texts = _texts(documents, id_column, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                raw = data.tobytes()
                trees = [TokenTree.of(raw[a:b].decode(), count) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                known = [batch.column(name).slice(row, len(trees)) for name in ("doc_id", "text_digest")]
                made = [pa.array([t.cuts for t in trees], pa.list_(pa.int32())), pa.array([t.sums for t in trees], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*known, *made], ["doc_id", "text_digest", "cuts", "sums"])

    schema = texts.select("doc_id", "text_digest").schema.add("cuts", ArrayType(IntegerType())).add("sums", ArrayType(LongType()))
    return texts.mapInArrow(run, schema)


def find_edits(documents: DataFrame, edits: Callable[[str], list[Edit]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The texts that a rule changes, with its edits, as `edit_trees` takes them: doc_id, text_digest, text, edits."""
    texts = _texts(documents, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                raw = data.tobytes()
                found = [edits(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                changed = [i for i, own in enumerate(found) if own]
                rows = batch.slice(row, len(found)).take(pa.array(changed, pa.int64()))
                named = [[{"begin": a, "end": b, "new": new} for a, b, new in found[i]] for i in changed]
                kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in ("doc_id", "text_digest", "text")), pa.array(named, kind)], ["doc_id", "text_digest", "text", "edits"])

    return texts.mapInArrow(run, texts.select("doc_id", "text_digest", "text").schema.add("edits", EDITS))


def edit_trees(trees: DataFrame, changes: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All trees after edits: doc_id, text_digest, cuts, sums, and n_tokens_before, n_chars_before, n_chars_recoded.

    trees: from `token_trees` or an earlier call. changes: doc_id, text_digest, text and edits (begin, end, new; in order of place,
    not overlapping) of the texts to edit, as they were before. A tree only takes edits made to the text that it stands for, told by
    id and digest; others stay as they are. If several rows of `changes` have the same id and digest, one of them counts.
    """
    own = changes.dropDuplicates(["doc_id", "text_digest"]).alias("own")
    same = F.col("tree.doc_id").eqNullSafe(F.col("own.doc_id")) & (F.col("tree.text_digest") == F.col("own.text_digest"))
    joined = trees.alias("tree").join(own, same, "left").select("tree.doc_id", "tree.text_digest", "tree.cuts", "tree.sums", "own.text", "own.edits")
    tokens, chars = F.col("sums")[1].alias("n_tokens_before"), F.element_at("cuts", -1).cast("long").alias("n_chars_before")
    rows = joined.select("doc_id", "text_digest", "cuts", "sums", tokens, chars, F.lit(0).cast("long").alias("n_chars_recoded"), "text", "edits")
    kept = rows.columns[:-2]
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            columns = {name: batch.column(name) for name in kept}
            changed = {name: columns[name].to_pylist() for name in ("text_digest", "cuts", "sums", "n_chars_recoded")}
            for i, edits in enumerate(batch.column("edits")):
                if not edits.is_valid:
                    continue
                text, wanted = batch.column("text")[i].as_py(), [(e["begin"], e["end"], e["new"]) for e in edits.as_py()]
                tree = TokenTree(np.array(changed["cuts"][i], np.int64), np.array(changed["sums"][i], np.int64))
                changed["n_chars_recoded"][i] = tree.edit(text, wanted, count)
                changed["cuts"][i], changed["sums"][i] = tree.cuts, tree.sums
                changed["text_digest"][i] = hashlib.sha256(edited(text, wanted).encode()).hexdigest()
            columns |= {name: pa.array(values, columns[name].type) for name, values in changed.items()}
            yield pa.RecordBatch.from_arrays(list(columns.values()), kept)

    return rows.mapInArrow(run, rows.select(*kept).schema)


def count_tokens(
    documents: DataFrame, ranks: dict[bytes, int], edits: Callable[[str], list[Edit]] = repeated_lines, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The tokens of each text before and after its edits: doc_id, n_tokens, n_tokens_edited, n_chars, n_chars_recoded.

    ranks: a byte-pair vocabulary, a fixed table. edits: from a text to its edits. A null text has no tokens. Other columns
    are ignored. The trees of the unedited texts are written as a table first.
    """
    trees = stored(token_trees(documents, ranks, id_column, text_column), "token-trees")
    after = edit_trees(trees, find_edits(documents, edits, id_column, text_column), ranks)
    return after.select(
        "doc_id", F.col("n_tokens_before").alias("n_tokens"), F.col("sums")[1].alias("n_tokens_edited"), F.col("n_chars_before").alias("n_chars"), "n_chars_recoded"
    )
