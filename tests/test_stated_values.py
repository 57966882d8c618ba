"""Rules on a few rows each, with the values they must give. All names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from giftwise.operators import channels, contacts, history, households
from giftwise.plans import history as history_jobs
from giftwise.sources import export

from .conftest import data_dir

DAY, LATER, UNKNOWN = dt.date(2001, 2, 3), dt.date(2004, 5, 6), dt.date(1970, 1, 1)


def test_addresses(spark):
    rows = [("Dorp", "12/-b", "x"), ("Dorp", "12", None), (None, "5", ""), ("Dorp", None, "abcopaxyz")]
    df = spark.createDataFrame(rows, "ad1 string, huisnr string, cod string").withColumns(
        {"contact_id": F.lit(1), "pos": F.lit("1234 AB"), "pla": F.lit("Stad"), "lan": F.lit("NL")}
    )
    assert [r[0] for r in df.select(contacts.address_line()).collect()] == ["Dorp 12 b", "Dorp 12", "5", "Dorp"]
    got = [(r.address_line, r.postcode, r.country) for r in contacts.suppress_addresses(df).collect()]
    assert got == [("Dorp 12 b", "1234 AB", "NL"), ("Dorp 12", "1234 AB", "NL"), ("5", "1234 AB", "NL"), ("", "", "NL")]


def test_names(spark):
    rows = [
        ("STG.", "Jan", None, "KDI", "Jan", "J.", "Stichting", " (diaconie)"),
        ("Diaconie", "J.P.", "", "KOR", "", "J.P.", "", " (scriba)"),
        ("Mw.", "---", None, "KORK05", None, "---", "Mw.", " (secretariaat)"),
        (None, "Piet", "Jan", "WAKORD", "Jan", "Piet", None, None),
    ]
    df = spark.createDataFrame(rows, "tit string, na2 string, voornaam string, cod string, a string, b string, c string, d string")
    got = contacts.repair_initials(df).select("voornaam", "na2", contacts.normalized_title(), contacts.role_suffix()).collect()
    assert [tuple(r) for r in got] == [r[4:] for r in rows]


def test_bank_slots_keep_their_gaps(spark):
    banks = spark.createDataFrame(
        [(7, 1, "NL01", "", "A", "B"), (7, 3, "NL03", "BIC3", "A", "B")], "contact_id bigint, slot int, iban string, bic string, holder string, city string"
    )
    dates = spark.createDataFrame([(7, DAY, LATER), (8, DAY, DAY)], "contact_id bigint, created date, modified date")
    slots = channels.attach_bank_slots(dates, banks)
    assert {r.contact_id: (r.iban_1, r.iban_2, r.iban_3) for r in slots.collect()} == {7: ("NL01", None, "NL03"), 8: (None, None, None)}
    accounts = history.build_bank_accounts(slots, dates).collect()
    assert {(r.id, r.data_parsed, r.created_date) for r in accounts} == {(71, "{}", DAY), (73, '{"BIC":"BIC3"}', DAY)}


def test_household_member_points_to_lowest_head(spark):
    rows = [(1, "SYM", "An"), (2, "SYM", "Bo"), (3, "SYH", "Cas"), (4, "", "Di")]
    df = spark.createDataFrame(rows, "contact_id bigint, cod string, voornaam string").withColumns(
        {"pos": F.lit("1234 AB"), "ad1": F.lit("Dorp"), "huisnr": F.lit("1")}
    )
    got = households.link_households(df, carry=["cod"]).collect()
    assert {r.contact_id: (r.address_owner, r.head_count, r.cod) for r in got} == {
        1: (None, 0, "SYM"), 2: (None, 0, "SYM"), 3: (1, 2, "SYH"), 4: (None, 0, ""),
    }


def test_note_ids_and_dates(spark):
    numbers = spark.createDataFrame([(42,), (12345,)], "n bigint")
    assert [r[0] for r in numbers.select(history.note_id(F.col("n"))).collect()] == [20042, 212345]
    crm = spark.createDataFrame([(1, "Individual", None, None), (3, "Individual", DAY, DAY)], "id bigint, contact_type string, created_date date, modified_date date")
    known = spark.createDataFrame([(1, DAY, LATER), (2, DAY, DAY), (3, DAY, UNKNOWN)], "id bigint, created date, modified date")
    got = {tuple(r) for r in history.upsert_contact_dates(crm, known).collect()}
    assert got == {(1, "Individual", DAY, LATER), (2, None, DAY, DAY), (3, "Individual", DAY, DAY)}


def test_batches_are_full_but_the_last(spark):
    chunked = export.assign_chunks(spark.range(0, 25, 1, 4), rows=10)
    assert {tuple(r) for r in export.chunk_sizes(chunked).collect()} == {(0, 10), (1, 10), (2, 5)}
    assert sorted(r.id for r in chunked.collect()) == list(range(25))
    assert export.assign_chunks(spark.range(0)).count() == 0


def test_one_feed_is_written_alone(spark, tmp_path):
    source = data_dir("sf0.001")
    path = history_jobs.write_contact_feed(spark, source, "flags", str(tmp_path), "flags-1")
    staged = history_jobs.stage_contact_feeds(spark, source).filter("feed = 'flags'").select("contact_id", "value")
    assert sorted(map(repr, spark.read.parquet(path).collect())) == sorted(map(repr, staged.collect())) != []
