"""Token trees that take edit after edit, against encoding each text anew. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from giftwise.llm import token_counts as tc

PIECES = ["the", " ab", " the", "  ", "\n", "'s", "12", " é", "½", "!", "ا", "\r\n", "a", " x²"]


@pytest.fixture(scope="module")
def ranks():
    tokens = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"th", b"the", b" the", b"  ", b"\n\n", b"12"]
    return {t: i for i, t in enumerate(tokens)}


@pytest.fixture(scope="module")
def count(ranks):
    encoding = tiktoken.Encoding("t", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def some_edits(rng, text):
    places = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(5)))
    new = lambda: "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 0, 1, 3, 400])))
    near = lambda a, b: min(b, a + rng.choice([0, 3, 900, 10**6]))
    return [(a, near(a, b), new()) for a, b in zip(places[::2], places[1::2], strict=True)]


def test_a_tree_takes_many_rounds_of_edits(count):
    rng = random.Random(11)
    for n in [0, 1, 40, 900, 4000]:
        for _ in range(8):
            text = "".join(rng.choice(PIECES) for _ in range(n))
            tree = tc.TokenTree.of(text, count)
            for _ in range(12):
                edits = some_edits(rng, text)
                tree.edit(text, edits, count)
                text = tc.edited(text, edits)
                assert tree.total == count(text)
                assert tree.cuts[0] == 0 and tree.cuts[-1] == len(text) and (np.diff(tree.cuts) >= 0).all()
                leaves = tree.sums[len(tree.sums) // 2 :][: len(tree.cuts) - 1]
                assert leaves.tolist() == [count(text[a:b]) for a, b in zip(tree.cuts[:-1], tree.cuts[1:], strict=True)]


def test_a_small_edit_of_a_long_text_encodes_a_small_part(count):
    text = "the ab " * 100_000
    tree = tc.TokenTree.of(text, count)
    for at in (0, 350_000, len(text)):
        assert tree.edit(text, [(at, at, "a")], count) < 4 * tc.SEGMENT
        text = text[:at] + "a" + text[at:]
    assert tree.total == count(text)


def test_stored_trees_take_later_edits(spark, ranks, count):
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    long = "the ab " * 500
    rows = [(1, long, "x"), (1, long, "y"), (2, None, "z"), (None, "ab", "z"), (3, "the\n", "z")]
    trees = tc.token_trees(spark.createDataFrame(rows, "doc_id long, text string, sums string"), ranks)
    changes = lambda rows: spark.createDataFrame([(i, digest(t), t, e) for i, t, e in rows], f"doc_id long, text_digest string, text string, edits {tc.EDITS.simpleString()}")
    once = tc.edit_trees(trees, changes([(1, long, [(3, 7, "!")]), (1, long, [(3, 7, "!")]), (None, "ab", [(0, 0, "the ")]), (3, "other", [(0, 5, "")])]), ranks)
    first = long[:3] + "!" + long[7:]
    told = lambda trees: sorted((r.doc_id or 0, r.text_digest, r.sums[1]) for r in trees.collect())
    expected = lambda *texts: sorted((i, digest(t), count(t)) for i, t in texts)
    assert told(once) == expected((1, first), (1, first), (2, ""), (0, "the ab"), (3, "the\n"))
    twice = tc.edit_trees(once, changes([(1, first, [(0, 3, ""), (2000, 2500, "ab")]), (2, "", [(0, 0, "ab the")])]), ranks)
    second = first[3:2000] + "ab" + first[2500:]
    assert told(twice) == expected((1, second), (1, second), (2, "ab the"), (0, "the ab"), (3, "the\n"))


def test_no_texts_and_clashing_columns(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string, cuts int, edits int, text_digest string")
    assert tc.count_tokens(none, ranks).collect() == []
    one = spark.createDataFrame([(1, "ab\nab\n", 5, 6, "q")], none.schema)
    assert [tuple(r) for r in tc.count_tokens(one, ranks).collect()] == [(1, 4, 2, 6, 3)]
