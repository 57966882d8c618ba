"""Mixing, decontamination and personal data, against plain versions over small rows that the tests build."""

import random
import re

import pytest

from giftwise.llm.decontamination import find_benchmark_passages, without_contaminated
from giftwise.llm.mixture import mix_sources, mixed_documents
from giftwise.llm.personal_data import find_personal_data, mask_personal_data

SCHEMA = "doc_id long, text string, source string, spans int, tag string, id int"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, rest = {}, sum(sizes.values())
    while True:
        left = [s for s in order if s not in target]
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 3 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 9, 40]), rng.choice(["a", "b", "b", "b", "B", None, "é"])) for i in range(900)]
    rows += [(-1, "only " * 30, "tiny"), (-2, None, "none"), (None, "x y", "a"), (5000, "w w", "a"), (5000, "w w", "a")]
    table = documents(spark, rows)
    got = mix_sources(table).collect()
    assert sorted(map(str, ((r.doc_id, r["size"], r.source) for r in got))) == sorted(str((i, len((t or "").split()), s)) for i, t, s in rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    expected = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= 40
    assert sorted(map(str, mix_sources(table.repartition(7)).collect())) == sorted(map(str, got))
    copies = mixed_documents(table)
    assert copies.columns == [*table.columns, "copy"] and copies.count() == sum(r.copies for r in got)
    assert mix_sources(documents(spark, [])).collect() == []


def plain_hits(text, items, width=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        n = min(width, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(words)


def test_benchmark_passages(spark):
    rng = random.Random(4)
    words = ["É", "é", "The", "the", "ha", "x9", *map(str, range(40))]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([13, 14, 40, 60, 5, 12])] + [(10, "ha " * 30), (11, None), (12, " .!"), (13, "zz")]
    rows = [(100, None, "a"), (101, "", "a"), (102, "ha " * 200, "a"), (103, "ha " * 12, "a"), (None, items[2][1].upper(), "a"), (104, "zz", "a")]
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([4, 60, 400]))]
        own = (items[rng.randrange(6)][1]).split()
        a = rng.randrange(len(own))
        text[len(text) // 2 : len(text) // 2] = own[a - min(a, 20) : a + rng.choice([1, 12, 30])]
        rows.append((i, rng.choice([" ", ", "]).join(text), "a"))
    rows += [rows[9], (rows[10][0], rows[11][1], "a")]
    table, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(table, benchmark).collect()
    expected = [(i, *plain_hits(t, items)) for i, t, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got))) == sorted(map(str, expected))
    kept = without_contaminated(table, benchmark)
    assert kept.columns == table.columns and kept.count() == sum(not e[-1] for e in expected)
    assert find_benchmark_passages(table, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert find_benchmark_passages(table.limit(0), benchmark).count() == 0


def plain_luhn(digits):
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and plain_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data(spark):
    # All of these are made up for the test.
    rng = random.Random(5)
    pieces = ["a.b@c.de", "a@b.c_d@e.f", "é😀", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (586) 555-8430", "+12", "+49.30.1234567 ", "x@y", "@", ".", " ", "\n", "_", "7", "00", "-", "99999999999999999999.1.1.1", "٣"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.choice([1, 4, 30]))), "a") for i in range(300)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "4" * 30_000, "a"), (903, "a" * 30_000, "a")]
    got = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        assert [s for s in got[i] if s[0] in ("email", "ip", "card", "phone")] == plain_spans(text), text
    more = [(1, "pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not GB82WEST12345698765431", "a"),
            (2, "phone: 030 1234 5678", "a"), (3, "order no 030 1234 5678", "a"), (4, "write to a.b@c.de or +1 (586) 555-8430 now", "a"), (5, None, "a")]
    found = {r.doc_id: [(s.kind, s.end - s.begin) for s in r.spans] for r in find_personal_data(documents(spark, more)).collect()}
    assert [k for k in found[1] if k[0] == "iban"] == [("iban", 27), ("iban", 22)]
    assert found[2] == [("local_phone", 13)] and found[3] == []
    table = documents(spark, more)
    masked = mask_personal_data(table)
    assert masked.columns == table.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[4] == "write to [email] or [phone] now" and texts[3] == more[2][1] and texts[5] is None


def test_many_addresses_in_one_text(spark):
    """More spans than are placed in one go, in a text with letters of several bytes; the addresses are made up."""
    parts = [f"é a{i}@b.nl" for i in range(700)]
    table = spark.createDataFrame([(1, " ".join(parts), "x")], "doc_id long, text string, spans string")
    spans = find_personal_data(table).first().spans
    text = " ".join(parts)
    assert [text[s.begin : s.end] for s in spans if s.kind == "email"] == [p[2:] for p in parts]
    assert mask_personal_data(table).first().text == " ".join(["é [email]"] * 700)


def test_mixed_documents_keep_columns(spark):
    rows = [(i, "word " * (i % 7), f"s{i % 3}", i, -i) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, size int")
    mixed = mixed_documents(table)
    assert mixed.columns == [*table.columns, "copy"]
    assert all(r.copies == r.doc_id and r["size"] == -r.doc_id for r in mixed.collect())
    assert mixed_documents(table.limit(0)).count() == 0
