"""Donor reports, mandate checks and merge proposals on a few rows, with the values they must give. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from giftwise.operators import contacts, giving, history, mandates
from giftwise.plans import contacts as contact_jobs
from giftwise.plans import history as history_jobs
from giftwise.plans import mandates as mandate_jobs

from .conftest import data_dir

GIFT = "financial_type string, contribution_contact_id bigint, total_amount decimal(18,2), receive_date date, banknummer string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def gifts(spark, *rows):
    return spark.createDataFrame([(fund, who, Decimal(amount), day(on), account) for fund, who, amount, on, account in rows], GIFT)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_gift_frequency(spark):
    df = gifts(
        spark, *[("A", 50, "5", "2015-01-01", "")] * 5, *[("A", 51, "5", "2015-01-01", "")] * 4, ("A", 52, "1", "2015-01-01", ""), ("B", 50, "1", "2015-01-01", ""),
        ("A", 1, "9", "2015-01-01", ""), ("A", 2, "9", "2015-01-01", ""), ("A", 53, "-9", "2015-01-01", ""),
    )
    assert rows(giving.gift_frequency(df)) == {("A", "regular", 1, 5), ("A", "occasional", 1, 4), ("A", "one-off", 1, 1), ("B", "one-off", 1, 1)}


def test_lapsed_donors(spark):
    df = gifts(
        spark, ("A", 50, "5", "2012-02-01", ""), ("A", 50, "5", "2012-03-01", ""), ("A", 50, "1", "2014-01-01", ""), ("A", 50, "1", "2015-01-01", ""),
        ("A", 51, "2", "2016-01-01", ""), ("A", 52, "3", "2015-05-05", ""), ("A", 52, "3", "2016-05-05", ""), ("A", 1, "3", "2017-05-05", ""),
    )
    assert rows(giving.lapsed_donors(df)) == {(2012, 50, day("2012-03-01"), Decimal("10.00")), (2015, 50, day("2015-01-01"), Decimal("1.00"))}


def test_double_booked_gifts(spark):
    df = gifts(
        spark, ("A", 50, "5", "2015-01-01", "NL1"), ("A", 50, "5", "2015-01-01", "NL1"), ("A", 51, "5", "2015-01-04", "NL1"), ("A", 50, "5", "2015-01-07", ""),
        ("A", 50, "5", "2015-01-08", ""), ("A", 50, "6", "2015-01-04", "NL1"), ("A", 1, "7", "2015-01-04", ""), (None, None, "7", "2015-01-04", None),
    )
    payments = spark.createDataFrame(
        [(1, Decimal(5), dt.datetime(2015, 1, 4, 23, 59), 50, "NL1"), (2, Decimal(7), dt.datetime(2015, 1, 4), 1, ""), (3, Decimal(7), None, None, None), (4, Decimal(5), dt.datetime(2015, 1, 5), 50, "")],
        "id int, amount decimal(18,2), booking_date timestamp_ntz, contact_id bigint, party_iban string",
    )
    assert {r.id: r.n_lines for r in giving.double_booked(payments, df).collect()} == {1: 4, 4: 2}


def pledges(spark, *found):
    names = "relatienr string, p01n int, p04 date, p07 int, p08 decimal(18,2), tekendatum date, vervalper string, banknummer string, omschrijv string, verwijderd int"
    return spark.createDataFrame([(who, fund, day("2015-01-01"), every, Decimal(amount), None, period, "", "", 0) for who, fund, every, amount, period in found], names)


def test_collection_forecast(spark):
    df = pledges(spark, ("50", 8100, 3, "10", "1611"), ("50", 8100, 3, "10", "1611"), ("51", 8100, 0, "1", "1705"), ("52", 8100, 1, "2", "1711"), ("53", 8100, 1, "4", "1713"), ("54", 8100, 0, "4", "1612"))
    got = {r.month.month: (r.n_collections, str(r.expected_amount)) for r in mandates.collection_forecast(df).collect()}
    paid = {2: (2, "20.00"), 5: (3, "21.00"), 8: (2, "20.00"), 11: (3, "22.00"), 12: (1, "2.00")}
    assert got == {m: paid.get(m, (0, "0.00")) for m in range(1, 13)}


def test_pledge_fulfilment(spark):
    labels = spark.createDataFrame([("fund", "8100", "Gifts, general")], "map_name string, old string, new string")
    df = pledges(spark, ("50", 8100, 1, "10", "1611"), ("50", 8100, 7, "10", "1611"), ("51", 8100, 12, "10", "1611"), ("1", 8100, 12, "10", "1611"), ("52", 8100, 0, "10", "1611"))
    received = gifts(spark, ("Gifts; general", 50, "100", "2016-02-01", ""), ("Gifts; general", 50, "30", "2016-02-01", ""), ("Gifts; general", 50, "9", "2017-02-01", ""), ("Other", 51, "9", "2016-02-01", ""))
    got = {(r[0], r[1], *map(str, r[2:])) for r in mandates.pledge_fulfilment(df, received, labels).collect()}
    assert got == {(50, "Gifts; general", "137.14", "130.00", "7.14"), (51, "Gifts; general", "10.00", "0.00", "10.00")}


def test_mandate_problems(spark):
    good = ("NL91ABNA0417164300", "REF", "A. Bos", Decimal(1), 1, day("2017-01-26"))
    changes = [{}, {0: "NL92ABNA0417164300"}, {0: "nl91ABNA0417164300"}, {0: "GB82WEST12345698765432"}, {0: None, 1: "", 2: "  ", 3: Decimal(0), 4: 0, 5: None}, {2: None, 3: None, 4: None}]
    df = spark.createDataFrame(
        [tuple(change.get(i, v) for i, v in enumerate(good)) + (n,) for n, change in enumerate(changes)],
        "iban string, MndtId string, account_holder string, amount decimal(18,2), frequency_interval int, next_sched_contribution_date date, n int",
    )
    got = {r.n: r.problems for r in mandates.with_problems(df).collect()}
    assert got == {0: [], 1: ["iban"], 2: ["iban"], 3: [], 4: ["iban", "reference", "holder", "amount", "interval", "date"], 5: ["holder", "amount", "interval"]}


def test_merge_proposals(spark):
    found = [
        (1, 1, day("2001-01-01")), (1, 2, day("2002-01-01")), (3, 3, day("2001-01-01")), (3, 5, day("2002-01-01")), (3, 4, day("2002-01-01")),
        (6, 6, None), (6, 7, day("1970-01-01")), (8, 8, None), (8, 9, day("1950-01-01")),
    ]
    df = spark.createDataFrame(found, "component_id bigint, contact_id bigint, changed date")
    assert rows(contacts.merge_proposals(df)) == {(1, 2, "latest_change", 2), (3, 4, "lowest_id", 3), (6, 6, "lowest_id", 2), (8, 9, "latest_change", 2)}


def test_contact_changes(spark):
    schema = "id bigint, contact_type string, created_date date, modified_date date"
    d = day("2001-01-01")
    old = spark.createDataFrame([(1, "Individual", d, None), (2, "Individual", d, d), (3, None, None, None)], schema)
    new = spark.createDataFrame([(1, "Individual", d, None), (2, "Individual", None, d), (4, "Organization", d, d)], schema)
    assert rows(history.contact_changes(old, new)) == {
        (2, "changed", "Individual", "Individual", d, None, d, d), (3, "removed", None, None, None, None, None, None), (4, "added", None, "Organization", None, d, None, d),
    }
    assert history.contact_changes(new, new).count() == 0


def test_jobs_agree_with_the_jobs_they_build_on(spark):
    source = data_dir("odd")
    log = history_jobs.rebuild_crm_log(spark, source)
    parts = (history_jobs.purge_log_range, history_jobs.build_contact_log, history_jobs.build_note_log)
    assert log.count() == sum(job(spark, source).count() for job in parts)
    extra = contact_jobs.build_extra_contacts(spark, source)
    key = ["contact_id", "parent_id"]
    assert sorted(extra.select(*key).collect()) == sorted(contact_jobs.assign_surrogate_ids(spark, source).select(*key).collect())
    linked = contact_jobs.link_contacts_by_shared_keys(spark, source)
    proposals = contact_jobs.contact_merge_proposals(spark, source)
    assert proposals.count() == linked.select("component_id").distinct().count()
    kept = proposals.select("component_id", F.col("survivor_id").alias("contact_id"), "size")
    assert kept.join(linked, ["component_id", "contact_id", "size"]).count() == kept.count()
    problems = mandate_jobs.validate_mandates(spark, source)
    assert problems.count() >= mandate_jobs.build_mandates(spark, source).filter("MndtId = ''").count()
