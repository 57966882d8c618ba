"""Every journal line has one outcome; the lines below are made up."""

from decimal import Decimal

from pyspark.sql import functions as F

from giftwise.operators.ledger import income_outcomes
from giftwise.plans import history, ledger
from giftwise.session import published
from giftwise.sources.tables import Tables


def test_outcomes(spark):
    lines = [
        # journal, account, side, contact, amount, outcome
        ("ABN-AM", "8010", "C", "0000077", "10.00", "credited"), ("ABN-AM", "8010", "C", "0000077", "10.00", "credited"), ("ABN-AM", "8010", "D", "0000077", "4.50", "credited"),
        ("ABN-AM", "8010", "C", "0000099", "7.00", "no_contact"), ("ABN-AM", "8010", "C", "00a99", "1.00", "no_contact"), ("ABN-AM", "8010", "C", "", "2.00", "credited"),
        ("MEMO", "8010", "C", "0000077", "3.00", "left_out"), (None, "8010", "C", "0000077", "5.00", "left_out"), ("ABN-AM", "1300", "C", "0000099", "6.00", "not_income"),
    ]
    journal = spark.createDataFrame([(*x[:4], Decimal(x[4])) for x in lines], "dagboek string, rekening string, deb_cred string, relatienr string, bedrag decimal(18,2)")
    journal = journal.select("*", F.lit("EUR").alias("currency"), F.lit("gift").alias("omschrijv"), F.to_date(F.lit("2015-03-01")).alias("boekdatum"))
    totals, missing = income_outcomes(journal, spark.createDataFrame([(77,), (1,)], "id bigint"))
    assert {(r.year, r.rekening, r.outcome): (r.n_lines, r.amount) for r in totals.collect()} == {
        (2015, "8010", "credited"): (4, Decimal("17.50")), (2015, "8010", "no_contact"): (2, Decimal("8.00")),
        (2015, "8010", "left_out"): (2, Decimal("8.00")), (2015, "1300", "not_income"): (1, Decimal("6.00")),
    }
    assert sorted(r.relatienr for r in missing.collect()) == ["0000099", "00a99"]


def test_books_and_export_agree(spark, sf):
    n = {r.outcome: r.n for r in history.account_for_income(spark, sf).groupBy("outcome").agg(F.sum("n_lines").alias("n")).collect()}
    assert sum(n.values()) == Tables(spark, sf).journal_lines.count()
    assert n["credited"] + n["no_contact"] == ledger.export_contributions(spark, sf).count()
    assert published(spark, "income_without_contact").count() == n["no_contact"]
