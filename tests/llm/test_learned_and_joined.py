"""Similarity join, nearest vectors and token counts against plain versions; learned operators on held-out texts. All texts are made up."""

import base64
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from giftwise.llm import token_counts as tc
from giftwise.llm.hard_negatives import mine_hard_negatives
from giftwise.llm.jaccard_join import Region, link_similar_texts, one_of_each_group, region_names
from giftwise.llm.language import fit_languages, predict_language
from giftwise.llm.nearest import nearest_vectors
from giftwise.llm.toxicity import Lexicon, fit_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, tag string, set int, component string"


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [grams(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label, strict=True):
        least[x] = min(least.get(x, 10**9), 10**9 if i is None else i)
    groups = {x if s else row for row, s, x in zip(rows, sets, label, strict=True)}
    return [(i, len(s), None if least[x] == 10**9 else least[x]) for (i, _), s, x in zip(rows, sets, label, strict=True)], len(groups)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_texts(spark, size, percent):
    rng = random.Random(size)
    words = ["Ä", "The", "the", *map(str, range(300))]
    base = [[rng.choice(words) for _ in range(n)] for n in (120, 60, 30, 200)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (None, "lonely text here"), (906, "ha " * 500)]
    for i in range(260):
        text = list(base[i % 4]) if i % 3 else [rng.choice(words) for _ in range(rng.choice([2, 40]))]
        for _ in range(rng.choice([0, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [rows[10], (rows[11][0], rows[12][1]), (500, rows[13][1])]
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(4)
    got = link_similar_texts(table, size, percent).collect()
    expected, groups = plain_groups(rows, size, percent)
    assert sorted(map(str, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(map(str, expected))
    kept = one_of_each_group(table, size, percent)
    assert kept.columns == table.columns and kept.count() == groups
    assert link_similar_texts(table.limit(0)).count() == 0


def test_large_regions_are_divided_by_pivots_and_blocks(spark):
    rng = random.Random(12)
    words, rows = [f"w{i}" for i in range(60)], []
    for i in range(150):  # made-up chains of texts, each one word away from the one before
        if i % 50 == 0:
            text = [rng.choice(words) for _ in range(80)]
        text = [*text]
        text[rng.randrange(80)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(tuple, link_similar_texts(table).collect()))
    for most in (500, 3000):
        assert sorted(map(tuple, link_similar_texts(table, most=most).collect())) == whole
    assert 3 <= len({r[3] for r in whole}) < 75


def test_region_of_many_sets():
    rng = np.random.default_rng(1)
    bases = rng.integers(0, 2**63, (6, 200), dtype=np.uint64)
    sets = []
    for i in range(500):
        s = bases[i % 6].copy()
        s[rng.integers(0, 200, rng.integers(0, 25))] = rng.integers(0, 2**63, dtype=np.uint64)
        sets.append(np.unique(s))
    region = Region(sets, 90)
    region.join(np.arange(len(sets)))
    plain = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(a, sets[j], assume_unique=True))
            if 100 * shared >= 90 * (len(a) + len(sets[j]) - shared):
                plain[plain == plain[i]] = plain[j]
    same = lambda x: {frozenset(np.flatnonzero(x == v)) for v in set(x)}
    assert same(region.label) == same(plain)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_name(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 40), 75, 300, 1500]:
        for _ in range(12):
            base = np.unique(rng.integers(0, 2**64, n + n // 4 + 1, dtype=np.uint64))
            sets = [base[np.sort(rng.permutation(len(base))[: rng.integers(n, len(base) + 1)])] for _ in range(6)]
            edge = np.cumsum([0, *map(len, sets)])
            names = np.concatenate(sets)
            row, found = region_names(names, edge, (names % np.uint64(3)).astype(np.int64) + 1, percent)
            for i, a in enumerate(sets):
                for j, b in enumerate(sets[:i]):
                    shared = len(np.intersect1d(a, b))
                    either = len(a) + len(b) - shared
                    if shared < either and 100 * shared >= percent * either:
                        assert len(np.intersect1d(found[row == i], found[row == j]))


def test_comparisons_grow_with_the_number_of_sets():
    rng = np.random.default_rng(3)
    shared, compared = rng.integers(0, 2**63, 60, dtype=np.uint64), []
    for count in (400, 800):
        region = Region([np.unique(np.append(shared, rng.integers(0, 2**63, 140, dtype=np.uint64))) for _ in range(count)], 90)
        region.join(np.arange(count))
        compared.append(region.compared)
        assert len(set(region.label)) == count
    assert compared[1] < 2.5 * compared[0]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in rng.normal(size=20)], 1) for i in range(700)]
    rows += [(1000 + i, rows[100][1], 1) for i in range(15)]
    rows += [(2000, None, 1), (2100, [1.0, None], 1), (2200, [float("nan")] * 20, 1), (2300, [float("inf")] * 20, 1), (2400, [0.5, 1.0], 1), (None, [1.0], 1), rows[3]]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int").repartition(5), F.col("vec_id") % 100 == 0)
    kept = {i: np.floor(1024 * np.array(v + [0.0] * (20 - len(v)), np.float32).astype(float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    expected = []
    for q in kept:
        if q % 100 == 0:
            best = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:10]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_vectors_are_not_broadcast(spark):
    """Each slot gets a copy of the queries, so together the copies can be larger than all rows."""
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.lit(40000.5)).alias("embedding"), (F.col("id") % 3).alias("label"))
    for found in (nearest_vectors(vectors, F.col("vec_id") % 100 == 0), mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)):
        assert re.search(r"SortMergeJoin \[(slot|place)#", found._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def ranks():
    tokens = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"th", b"the", b" the", b"  ", b"\n\n", b"12"]
    return {t: i for i, t in enumerate(tokens)}


def test_token_counts_after_edits(spark, ranks):
    encoding = tiktoken.Encoding("t", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    count = lambda text: len(encoding.encode_ordinary(text))
    rng = random.Random(6)
    pieces = ["the", " ab", " the", "  ", "\n", "'s", "12", " é", "½", "!", "ا", "\r\n", "a"]
    for n in [0, 1, 30, 3000]:
        for _ in range(12):
            text = "".join(rng.choice(pieces) for _ in range(n))
            tree = tc.TokenTree.of(text, count)
            assert tree.total == count(text)
            places = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(6)))
            edits = [(a, b, rng.choice(["", "the", " ", "'"])) for a, b in zip(places[::2], places[1::2], strict=True)]
            recoded = tree.edit(text, edits, count)
            assert tree.total == count(tc.edited(text, edits)) and recoded <= len(text) + 5 * len(edits)
    rows = [(1, "the the\nab\nthe the\n"), (2, None), (3, ""), (None, "the ab " * 900)]
    got = {r.doc_id: r for r in tc.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), ranks).collect()}
    assert (got[1].n_tokens, got[1].n_tokens_edited) == (count(rows[0][1]), count("the the\nab\n")) and got[2].n_tokens == got[3].n_tokens == 0
    assert got[None].n_tokens == count(rows[3][1])


def test_rank_file(tmp_path, ranks):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ranks.items()))
    assert tc.read_ranks(str(path)) == ranks


def test_language_of_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"xx": ["ka", "lo", "mi", "ru"], "yy": ["sch", "ein", "ung", "ö"], "zz": ["ción", "que", "ñ", "os"]}
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, lang, text(lang, rng.choice([3, 50, 900]))) for i in range(300) for lang in [rng.choice(list(parts))]]
    table = spark.createDataFrame([*rows, (900, None, text("xx", 9)), (None, "xx", None), (901, "xx", None), (902, "yy", ""), (903, "zz", "12 !")], "doc_id long, lang string, text string")
    model = fit_languages(table.filter("doc_id % 3 > 0 or doc_id is null"), table["doc_id"], per_language=60)
    got = predict_language(table, model).collect()
    tested = [r for r in got if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0]
    assert np.mean([r.lang == r.lang_pred for r in tested]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (None, 901, 902, 903)} == {"und"}
    assert predict_language(table, fit_languages(table.limit(0), table["doc_id"])).filter("lang_pred <> 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    bad = ["zorgon", "krulpax", "krulmit", "krulzen"]  # invented insults
    rows, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.choice([20, 200]))]
        toxic = i % 5 == 0
        for _ in range(3 if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice([*bad, "Z0RG0N", "zоrgоn"]))
        if not toxic and i % 7 == 0:
            text[5:5] = ["mount", "zorgon"]
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame([*rows, (2000, None), (2001, ""), (None, "x")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (1, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    lexicon = fit_lexicon(table, known.filter("doc_id % 4 > 0"))
    got = {r.doc_id: r.toxicity for r in score_toxicity(table, lexicon).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, y in labels if i % 4 == 0]) > 0.97
    assert got[2000] == got[2001] < 0.5
    assert score_toxicity(table, fit_lexicon(table, known.limit(0))).filter("toxicity >= 0.5").count() == 0


def test_beginning_of_the_same_letters_as_a_word(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    forms = ["kwab", "kwabje", "kwabbig", "kwaberd"]  # an invented insult
    rows = [(i, " ".join([*rng.choices(words, k=30), forms[i // 5 % 4] if i % 5 == 0 else "en"])) for i in range(400)]
    lexicon = fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    assert "kwab*" in lexicon.terms and "kwab" not in lexicon.terms
    assert [t for t, _ in lexicon.hits("een kwabzak en een kwab", lexicon.automaton())] == ["kwab*", "kwab*"]
    both = Lexicon({"kwab*": 2.0, "kwab": 3.0})
    assert list(both.hits("kwabzak kwab", both.automaton())) == [("kwab*", 2.0), ("kwab", 3.0)]
