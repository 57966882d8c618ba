"""Repeated passages compared with a plain search over small texts that the tests build."""

import hashlib
import random
import re

import pytest

from giftwise.llm.substring_dedup import remove_repeated_passages
from giftwise.llm.suffix_dedup import remove_earlier_strings

SCHEMA = "doc_id long, text string, id string, tag int"


def made_up_texts(seed: int) -> list[tuple]:
    """Invented texts with copied passages, long runs of one word, odd white space, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["aé", "b", "ha", "Ha", "the", "ñu", "x" * 30, *map(str, range(60))]
    passage = [rng.choice(words) for _ in range(60)]
    rows = [(900, None), (901, ""), (902, " \t\n "), (903, "ha " * 300), (904, "ha " * 20 + "b " + "ha " * 40), (None, " ".join(passage))]
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.choice([0, 1, 2])):
            a = rng.randrange(40)
            text[len(text) // 2 : len(text) // 2] = passage[a : a + rng.randrange(5, 60)]
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(text)))
    rows += [rows[10], (rows[11][0], rows[12][1]), (70, rows[13][1]), (71, rows[13][1])]
    return [(i, t, "other", 5) for i, t in rows]


def removed_words(rows: set[tuple], width: int) -> dict:
    texts = {(i, t): re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    places: dict[tuple, list] = {}
    for key, words in texts.items():
        for p in range(len(words) - width + 1):
            places.setdefault(tuple(words[p : p + width]), []).append((key, p))
    gone: dict[tuple, set] = {key: set() for key in texts}
    for found in places.values():
        for key, p in found if len(found) > 1 else []:
            gone[key].update(range(p, p + width))
    out = {}
    for key, words in texts.items():
        kept = " ".join(w for p, w in enumerate(words) if p not in gone[key])
        out[key] = (len(words), len(gone[key]), hashlib.sha256(kept.encode()).hexdigest())
    return out


def removed_bytes(rows: set[tuple], width: int) -> dict:
    hashed = {}
    seen: set[bytes] = set()
    order = lambda r: (r[0] is not None, r[0] or 0)
    for i, t in sorted(rows, key=order):
        raw, gone = (t or "").encode(), set()
        for p in range(len(raw) - width + 1):
            if raw[p : p + width] in seen:
                gone.update(range(p, p + width))
            seen.add(raw[p : p + width])
        runs = sum(p - 1 not in gone for p in gone)
        hashed[i, t] = (len(raw), len(gone), runs, hashlib.sha256(bytes(b for p, b in enumerate(raw) if p not in gone)).hexdigest())
    return hashed


@pytest.mark.parametrize("width", [35, 6, 90])
def test_repeated_word_passages(spark, width):
    rows = made_up_texts(width)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), width).collect()
    expected = removed_words({r[:2] for r in rows}, width)
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got))) == sorted(
        str((r[0], *expected[r[:2]])) for r in rows
    )
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


@pytest.mark.parametrize("width", [100, 12])
def test_strings_that_start_earlier(spark, width):
    rows = [r for r in made_up_texts(width) if r[0] != 5]  # the one id that two texts share
    got = remove_earlier_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), width).collect()
    expected = removed_bytes({r[:2] for r in rows}, width)
    assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got))) == sorted(
        str((r[0], *expected[r[:2]])) for r in rows
    )


def test_no_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).collect() == []
    assert remove_earlier_strings(empty).collect() == []
