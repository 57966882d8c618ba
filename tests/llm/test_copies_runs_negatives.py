"""Exact copies, hard negatives and periodic runs against plain versions. All texts and vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftwise.llm.exact_dedup import mark_copies
from giftwise.llm.hard_negatives import mine_hard_negatives
from giftwise.llm.periodic_runs import collapse_periodic_runs, periodic_runs
from giftwise.llm.text import mix


def plain_copies(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""]) for i, t in rows), key=str)


@pytest.mark.parametrize("weak", [False, True])
def test_copies(spark, weak):
    """A weak digest gives many different texts the same one: only the texts decide."""
    long = "x" * 700_000
    rows = [(i, "the same text") for i in range(400)] + [(1000, None), (1001, ""), (None, "no id"), (None, "a"), (5000, "a"), (5000, "a")]
    rows += [(2000 + i, f"text {i % 30}") for i in range(90)] + [(3000, long), (3001, long + "y"), (3002, long), (3003, "A"), (3004, "a ")]
    table = spark.createDataFrame([(*r, "x", 1, True, 2) for r in rows], "doc_id long, text string, digest string, salt int, kept boolean, cell int").repartition(5)
    options = {"digest": lambda text: F.substring(F.sha2(text, 256), 1, 1)} if weak else {}
    got = mark_copies(table, **options)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_digest"]
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == plain_copies(rows)
    assert mark_copies(table.limit(0), **options).count() == 0
    folded = mark_copies(table, normalise=lambda text: F.lower(F.trim(text))).filter("doc_id = 3003").first()
    assert (folded.keep_id, folded.group_size) == (5000, 5)


def plain_negatives(rows, scale, positives, negatives):
    rows = [(i, label, np.floor(np.array(v, float) * scale)) for i, label, v in rows]
    found = []
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        scores = sorted((-int(a @ v), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:positives]:
            near = [s for s in scores if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


def test_hard_negatives(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=6)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in np.round(centre + rng.normal(size=6) * 0.4, 1)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(40)]  # ties
    odd = [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None] * 3), (430, 2, [float("nan")] * 6), (440, 2, [float("inf")] * 6), (None, 1, [1.0] * 6), rows[10]]
    table = spark.createDataFrame([(*r, 1, "x", 3.0) for r in rows + odd], "vec_id long, label int, embedding array<double>, id int, mark string, score double").repartition(4)
    expected = plain_negatives(rows, 16, 4, 3)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3, scale=16)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def looped(rng):
    """Words in which loops of many periods follow each other, some inside others."""
    words = []
    for _ in range(rng.randrange(5)):
        part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(1, 30))] * rng.randrange(1, 9)
        words += part[: rng.randrange(len(part)) + 1]
    return words


def test_runs_of_many_texts():
    rng = random.Random(9)
    for _ in range(150):
        texts = [looped(rng) for _ in range(4)]
        names = mix(np.array([ord(w) for t in texts for w in t], np.uint64))
        got = periodic_runs(names, np.cumsum([0, *map(len, texts)]))
        assert [(i, s, q, n) for i, s, n, q in got.T.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "ha " * 500, "é " * 23, "é " * 24, "a  b\tc\n" * 8, " ".join(f"w{i}" for i in range(90_000)), "one two three " * 60_000]
    texts += [" ".join(looped(rng)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, runs int, id string")
    got = {(r.doc_id, r.n_words): r for r in collapse_periodic_runs(table).collect()}
    assert collapse_periodic_runs(table).count() == len(rows) and collapse_periodic_runs(table.limit(0)).count() == 0
    for i, text in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 2000 else [(0, 3, len(words))] if words[0] == "one" else []
        gone = {k for start, q, n in runs for k in range(start + q, start + n)}
        r = got[i, len(words)]
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        assert r.collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
