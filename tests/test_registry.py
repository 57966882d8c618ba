"""Ids that stay the same from run to run, for made-up keys."""

from giftwise.operators.registry import register
from giftwise.plans.contacts import keep_extra_contact_ids
from giftwise.sources.tables import Tables


def test_ids_stay(spark, scratch):
    def run(number, keys, highest=10):
        table = spark.createDataFrame(keys, "parent bigint, name string").repartition(3)
        rows = register(table, f"{scratch}/ids", number, highest).collect()
        return {(r.parent, r.name): (r.id, r.run, r.active) for r in rows}

    first = run(1, [(2, "b"), (2, "b"), (1, "é"), (1, "z"), (1, None)])
    assert first == {(1, None): (11, 1, True), (1, "z"): (12, 1, True), (1, "é"): (13, 1, True), (2, "b"): (14, 1, True)}
    second = run(2, [(1, None), (0, "new"), (2, "B"), (2, "b")])
    assert second == {
        (1, None): (11, 1, True), (1, "z"): (12, 1, False), (1, "é"): (13, 1, False), (2, "b"): (14, 1, True), (0, "new"): (15, 2, True), (2, "B"): (16, 2, True)
    }
    assert run(2, [(1, None), (0, "new"), (2, "B"), (2, "b")]) == second
    assert run(3, [], highest=40) == {k: (i, r, False) for k, (i, r, _) in second.items()}
    assert run(4, [(9, "x")], highest=40)[9, "x"] == (41, 4, True)


def test_extra_contacts_keep_their_ids(spark, sf, scratch):
    t = Tables(spark, sf)
    run = lambda n, keys: {r.contact_id: r for r in keep_extra_contact_ids(t.relations, keys, t.editors, f"{scratch}/extra", n).collect()}
    before = run(1, t.relation_keys.filter("volgnummer <= 1"))
    after = run(2, t.relation_keys)
    assert len(before) < len(after) and all(after[i][:5] == r[:5] for i, r in before.items())
    assert sorted(after) == list(range(min(after), min(after) + len(after)))
