"""Connected components against a union-find over the same edges."""

from pyspark.sql import functions as F

from giftwise.operators import components as cc
from giftwise.plans import contacts

from .conftest import data_dir


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_long_chain_and_star(spark):
    # A chain 1-2-...-40, a star around 100 and an isolated pair.
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 120)] + [(500, 501)]
    edges = spark.createDataFrame(pairs, "u bigint, v bigint")
    got = {r["node"]: (r["component"], r["size"]) for r in cc.component_sizes(cc.connected_components(edges)).collect()}
    assert got == _union_find(pairs)


def test_shared_keys_match_union_find(spark):
    source = data_dir("sf0.01")
    result = contacts.link_contacts_by_shared_keys(spark, source)
    s = contacts.ContactStages(spark, source)
    nodes = {r[0] for r in s.selected.select("contact_id").distinct().collect()}
    by_key = {}
    for r in s.banks.filter(F.col("iban") != "").collect():
        if r["contact_id"] in nodes:
            by_key.setdefault(("iban", r["iban"]), set()).add(r["contact_id"])
    for r in s.channels.filter(F.col("key_type") == "EA").collect():
        key = r["email"].strip(" ").lower()
        if key and r["contact_id"] in nodes:
            by_key.setdefault(("email", key), set()).add(r["contact_id"])
    pairs = []
    for members in by_key.values():
        m = sorted(members)
        pairs += [(m[0], x) for x in m[1:]]
    pairs += [(r["contact_id"], r["address_owner"]) for r in s.households.collect() if r["address_owner"] is not None]
    expected = {k: v for k, v in _union_find(pairs).items() if v[1] >= 2}
    got = {r["contact_id"]: (r["component_id"], r["size"]) for r in result.collect()}
    assert got == expected
