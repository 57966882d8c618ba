"""Score whole texts for toxicity with a weighted lexicon.

The lexicon is learned from labelled texts: words, and beginnings of words, that stand in toxic texts
much more often than in others. Texts are folded first, so that look-alike letters and digits
in place of letters do not hide a word, and an Aho-Corasick automaton finds all entries in one
pass. Phrases in which an entry is harmless are exceptions. A text's score follows from its
weight and from its weight for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftwise.llm.text import chunks
from giftwise.session import stored

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухікјѕԁһԛԝвмнтαειοκρτυνχ", "aeopcyxikjsdhqwbmhtaeiokptuvx", strict=True))
#: Digits and signs that stand in for letters.
STAND_INS = dict(zip("01345789@$", "oieastbgas", strict=True))
INVISIBLE = dict.fromkeys("­​‌‍⁠﻿", None)
FOLD = str.maketrans(LOOK_ALIKES | STAND_INS | INVISIBLE)
WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 6)


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """terms: weight of each word; one that ends in * is the beginning of a word. exceptions: word pairs in which a term does not count.

    bias, by_weight, by_density: logistic regression on the logarithms of a text's weight and of its weight for 100 words.
    """

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    bias: float = -4.0
    by_weight: float = 2.0
    by_density: float = 2.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds the letters of terms. A word and a beginning of the same letters stand together, the word first."""
        found, same = ahocorasick.Automaton(), {}
        for term in sorted(self.terms):
            same.setdefault(term.rstrip("*"), []).append((term, not term.endswith("*"), self.terms[term]))
        for letters, terms in same.items():
            found.add_word(letters, (len(letters), terms))
        found.make_automaton()
        return found if self.terms else None

    def hits(self, folded: str, automaton: ahocorasick.Automaton, both: bool = False) -> Iterator[tuple[str, float]]:
        """The terms that stand in a text, with their weights, but for exceptions."""
        return ((term, weight) for term, weight, *pair in self.pairs(folded, automaton, both) if self.exceptions.isdisjoint(pair))

    def pairs(self, folded: str, automaton: ahocorasick.Automaton, both: bool = False) -> Iterator[tuple[str, float, str, str]]:
        """Each term that stands in a text, its weight, and the pairs of its word with the words before and after it.

        both: a word counts for the beginning of the same letters too, not only for itself.
        """
        last, n = -1, len(folded)
        for end, (length, terms) in automaton.iter(folded):
            begin = end - length + 1
            if begin <= last or begin and folded[begin - 1].isalnum():
                continue
            if end + 1 < n and folded[end + 1].isalnum():
                terms = [t for t in terms if not t[1]]
            if not terms:
                continue
            last = end + 1
            while last < n and folded[last].isalnum():
                last += 1
            word = folded[begin:last]
            before, after = WORD.findall(folded[max(0, begin - 40) : begin]), WORD.search(folded, last, last + 40)
            for term, _, weight in terms if both else terms[:1]:
                yield term, weight, f"{before[-1] if before else ''} {word}", f"{word} {after[0] if after else ''}"

    def features(self, text: str, automaton: ahocorasick.Automaton | None) -> tuple[float, float]:
        if automaton is None:
            return 0.0, 0.0
        folded = fold(text)
        total = sum(weight for _, weight in self.hits(folded, automaton))
        return (np.log1p(total), np.log1p(100 * total / (1 + len(text) / 6))) if total else (0.0, 0.0)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ np.array([self.by_weight, self.by_density]), -50, 50)))


def _words_and_beginnings(folded: str) -> set[str]:
    words = set(WORD.findall(folded))
    return words | {f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n}


class Lazy:
    """A lexicon's automaton, built in each task that needs it."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, None

    def get(self) -> ahocorasick.Automaton:
        self.automaton = self.automaton or self.lexicon.automaton()
        return self.automaton


def fit_lexicon(documents: DataFrame, labels: DataFrame, most_texts: int = 20_000, most_terms: int = 5_000) -> Lexicon:
    """Learn from up to `most_texts` labelled texts: those whose ids have the lowest hashes.

    documents: doc_id and text; labels: doc_id and toxic (0 or 1). Near copies of a text count once: of texts with the same
    label and the same lowest hash of three neighbouring words one is used. The driver gets the terms, the features and the
    exceptions of these texts.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    )
    triples = F.expr("array_min(transform(filter(sequence(0, greatest(size(w) - 3, 0)), i -> size(w) > 2), i -> xxhash64(slice(w, i + 1, 3))))")
    known = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    known = known.withColumn("w", F.split("text", r"\s+")).withColumn("near", F.coalesce(triples, F.xxhash64("text"))).drop("w")
    sample = stored(known.dropDuplicates(["near", "toxic"]).select("text", "toxic"), "toxicity")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, bias=-4.0 if not toxic else 4.0)
    # So many toxic texts that chance alone hardly puts any word into them and no others.
    least = max(3, math.ceil(math.log(1e-5) / math.log(toxic / (toxic + clean))))

    def weighed(counts: DataFrame, above: float) -> dict[str, float]:
        weight: Column = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        rows = counts.withColumn("weight", weight).filter((F.col("toxic") >= least) & (F.col("weight") > above))
        return {r.term: float(r.weight) for r in rows.orderBy(F.desc(F.col("weight") * F.log("toxic")), "term").limit(most_terms).collect()}

    def in_texts(find: Callable[[str], set[str]]) -> DataFrame:
        """(term, toxic, clean): the number of texts of each kind in which `find` finds a term."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = (Counter(), Counter())
                for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                    seen[label].update(find(fold(text)))
                terms = list(seen[0] | seen[1])
                columns = [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))]
                yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

        found = sample.mapInArrow(run, "term string, toxic long, clean long")
        return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    # Terms that only an exception keeps out of the lexicon stay until exceptions are known.
    lexicon = Lexicon(weighed(in_texts(_words_and_beginnings), 1.0))
    if not lexicon.terms:
        return Lexicon({})
    automaton = Lazy(lexicon)
    harmless = in_texts(lambda text: {p for _, _, *pair in lexicon.pairs(text, automaton.get()) for p in pair})
    exceptions = harmless.filter("clean >= 3 and toxic = 0").orderBy(F.desc("clean"), "term").limit(most_terms).collect()
    lexicon.exceptions = {r.term for r in exceptions}
    found = weighed(in_texts(lambda text: {t for t, _ in lexicon.hits(text, automaton.get(), both=True)}), 3.5)
    # A word is left out if its beginning is a term too.
    lexicon.terms = {t: w for t, w in found.items() if not any(f"{t[:n]}*" in found and f"{t[:n]}*" != t for n in BEGINNINGS if len(t.rstrip("*")) >= n)}
    scored = _featured(sample, lexicon).drop("text").toArrow()
    x = np.stack([scored["_weight"].to_numpy(), scored["_density"].to_numpy(), np.ones(len(scored))], 1)
    y, b = scored["toxic"].to_numpy().astype(float), np.zeros(3)
    for _ in range(30):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(3), x.T @ (y - p) - 0.01 * b)
    lexicon.by_weight, lexicon.by_density, lexicon.bias = map(float, b)
    return lexicon


def _featured(documents: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """Add the features of each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = np.zeros((batch.num_rows, 2))
            for row, data, offsets in chunks(batch.column(text_column)):
                raw = data.tobytes()
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    x[row + i] = lexicon.features(raw[a:b].decode(), automaton)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, x.T.copy())], [*batch.schema.names, "_weight", "_density"])

    schema = T.StructType([*documents.schema.fields, T.StructField("_weight", T.DoubleType()), T.StructField("_density", T.DoubleType())])
    return documents.mapInArrow(score, schema)


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """Add toxicity, from 0 to 1; a null text scores as an empty one. An earlier column of this name is replaced."""
    linear = lexicon.bias + lexicon.by_weight * F.col("_weight") + lexicon.by_density * F.col("_density")
    scored = _featured(documents.drop("toxicity"), lexicon, text_column)
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-linear))).drop("_weight", "_density")
