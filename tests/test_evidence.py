"""Weights learned for payer evidence, and results that the next system finds. Names, accounts and payments are made up."""

import random

from pyspark.sql import functions as F
from giftwise.plans import banking, contacts, mandates, migration
from giftwise.session import publish, published

FIRST = ["Jan", "Anna", "Piet", "Eva", "Joris", "Maria", "Kees", "Lotte"]
LAST = ["Jansen", "de Vries", "Bakker", "Vermeulen", "Smit", "Krookamp", "Hoogland", "van den Berg", "Zwart", "Okkerse"]


def test_results_are_found_and_replaced(spark, sf):
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        publish(spark.createDataFrame(rows, "id bigint, name string"), "test_result")
    assert [tuple(r) for r in published(spark, "test_result").collect()] == [(3, "c")]
    lines = banking.reconcile_first_imports(spark, sf)
    for route, name in (("create", "contributions"), ("review", "review_queue")):
        assert published(spark, name).count() == lines.filter(F.col("route") == route).count() > 0
    problems = mandates.validate_mandates(spark, sf)
    assert published(spark, "rejected_mandates").select(F.explode("problems")).count() == problems.count() > 0
    assert published(spark, "mandates").count() + published(spark, "rejected_mandates").count() == mandates.build_mandates(spark, sf).count()


def test_extra_contacts_are_cleansed_alike(spark, sf):
    names = ["contact_id", "title", "initials", "first_name", "prefix", "surname", "address_line", "postcode", "city", "country"]
    built = contacts.build_extra_contacts(spark, sf)
    prepared = migration.prepare_contacts(spark, sf).join(built.select("contact_id"), "contact_id", "left_semi")
    assert {r[0] for r in prepared.select("contact_type").distinct().collect()} == {"Individual"}
    assert prepared.filter("flags like '%TGN%'").count() > 0
    assert sorted(map(str, prepared.select(names).collect())) == sorted(map(str, built.select(names).collect()))
