"""Tell the language of whole texts by a string kernel.

A text is the set of the byte strings of one to four bytes that occur in it (a blended
spectrum with presence bits; Ionescu, Popescu and Cahill, "String kernels for native language
identification", Computational Linguistics 2016), hashed to a fixed number of bits. The
kernel of two texts is the cosine of their sets. Nyström landmarks turn it into a few features,
on which one ridge regression for each language is solved. Scoring is two matrix products
for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.llm.text import LOWER, chunks

BITS = 14
LONGEST = 4
ROWS = 128
UNKNOWN = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a chunk the strings that occur in it, as a row of length 1."""
    n = len(offsets) - 1
    x = np.zeros((n, 1 << BITS), np.float32)
    row = np.repeat(np.arange(n, dtype=np.int64) << BITS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    low = LOWER[data].astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for k in range(LONGEST):
        if k >= len(data):
            break
        code = (code[: len(data) - k] << np.uint32(8)) | low[k:]
        slot = ((code + np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        x.reshape(-1)[(row[: len(slot)] + slot)[left[: len(slot)] > k]] = 1
    return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """languages; landmarks: one column for each; weights: from kernel values to a score for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x @ self.landmarks, np.ones((len(x), 1), np.float32)]) @ self.weights


def _labelled(texts: DataFrame, key: Column, lang: Column, most: int) -> DataFrame:
    """(lang, text) of up to `most` texts of each language, chosen by a hash of their key."""
    rows = texts.select(key.alias("_key"), lang.alias("_lang")).filter("_key is not null and _lang is not null").distinct()
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_key"), "_key")
    chosen = rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= most).drop("_n")
    # At most `most` rows for each language.
    return texts.join(F.broadcast(chosen), (key == F.col("_key")) & (lang == F.col("_lang"))).select(F.col("_lang").alias("lang"), "text")


def fit_languages(labelled: DataFrame, key: Column, per_language: int = 1000, landmarks: int = 32, ridge: float = 0.1) -> LanguageModel:
    """Learn from `text` and `lang` of up to `per_language` rows of each language; key identifies a row.

    These rows, as kernel values, and `landmarks` whole sets for each language are all that reaches the driver.
    """
    marks, names = [], []
    for r in _labelled(labelled, key, F.col("lang"), landmarks).filter("text is not null").collect():
        data = np.frombuffer(r.text.encode(), np.uint8)
        marks.append(presence(data, np.array([0, len(data)]))[0])
        names.append(r.lang)
    if not marks:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((1, 0), np.float32))
    fixed = np.ascontiguousarray(np.array(marks).T)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text"), ROWS):
                values = presence(data, offsets) @ fixed
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, len(values)), pa.array(values.tolist(), pa.list_(pa.float64()))], ["lang", "k"])

    rows = _labelled(labelled, key, F.col("lang"), per_language).filter("text is not null").mapInArrow(kernel, "lang string, k array<double>").toArrow()
    known = np.array(rows["lang"].to_pylist(), object)
    languages = sorted(set(known))
    k = np.stack(rows["k"].to_numpy()).astype(np.float64)
    # Nyström features: kernel values times the inverse root of the landmarks' own kernel.
    value, vector = np.linalg.eigh((fixed.T @ fixed).astype(np.float64))
    root = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
    features = np.hstack([k @ root, np.ones((len(k), 1))])
    target = np.where(known[:, None] == np.array(languages, object), 1.0, -1.0)
    # Each language weighs the same.
    share = np.array([1 / (known == lang).sum() for lang in languages])[np.searchsorted(languages, known.astype(str))][:, None] * len(known) / len(languages)
    normal = features.T @ (features * share) + ridge * np.diag([*[1.0] * (features.shape[1] - 1), 1e-9])
    solved = np.linalg.solve(normal, features.T @ (target * share))
    return LanguageModel(languages, fixed, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def predict_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add lang_pred, a learned language, and score, from 0 to 1; `und` and 0 if the text is null or has no letters.

    Earlier columns of these names are replaced; the text column is left out of the result.
    """
    kept = [c for c in documents.columns if c not in (text_column, "lang_pred", "score")]
    readable = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    texts = documents.select(*kept, F.when(readable, F.col(text_column)).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in chunks(batch.column("_text"), ROWS):
                if not model.languages:
                    names += [UNKNOWN] * (len(offsets) - 1)
                    scores += [0.0] * (len(offsets) - 1)
                    continue
                raw = model.scores(presence(data, offsets))
                weight = np.exp(4 * (raw - raw.max(1, keepdims=True)))
                names += [model.languages[i] for i in raw.argmax(1)]
                scores += (weight.max(1) / weight.sum(1)).tolist()
            missing = np.asarray(batch.column("_text").is_null())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.where(missing, UNKNOWN, np.array(names, object)), pa.string()), pa.array(np.where(missing, 0.0, scores), pa.float64())],
                [*kept, "lang_pred", "score"],
            )

    schema = texts.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(predict, schema)
