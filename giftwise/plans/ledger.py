"""Contribution jobs over the bookkeeping journal.

Each function takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import giving, ledger
from giftwise.sources import export
from giftwise.sources.tables import Tables


def export_contributions(spark: SparkSession, source: str) -> DataFrame:
    """The 34-column contribution export: one row per income journal line."""
    t = Tables(spark, source)
    return ledger.build_contributions(t.journal_lines, t.value_maps)


def filter_income_lines(spark: SparkSession, source: str) -> DataFrame:
    """Income journal lines with the columns the export derives from."""
    t = Tables(spark, source)
    return ledger.filter_income_lines(t.journal_lines).select(
        "dagboek", "boekdatum", "rekening", "deb_cred", "currency", "bedrag", "omschrijv",
        "relatienr", "bankinfo", "betaalwyze", "bankcode", "boekstuk",
    )


def classify_payment_instrument(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return t.journal_lines.select("boekstuk", "dagboek", ledger.payment_instrument().alias("payment_instrument"))


def sign_amounts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return t.journal_lines.select(
        "boekstuk", "deb_cred", "currency", "bedrag", ledger.signed_amount().alias("total_amount")
    )


def default_contact_ids(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return t.journal_lines.select("relatienr", ledger.contribution_contact_id().alias("contribution_contact_id"))


def consolidate_accounts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return t.journal_lines.select("rekening", ledger.consolidated_account().alias("account"))


def label_accounts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    lines = t.journal_lines.select("rekening", ledger.consolidated_account().alias("account"))
    return ledger.label_accounts(lines, t.value_maps).select("rekening", "financial_type")


def net_contributions_by_type_instrument(spark: SparkSession, source: str) -> DataFrame:
    """Headline figure of the export: net amount and line count per fund and instrument."""
    return giving.net_by_type_instrument(export_contributions(spark, source))


def contributions_per_contact_year(spark: SparkSession, source: str) -> DataFrame:
    return giving.per_contact_year(export_contributions(spark, source))


def top_donors(spark: SparkSession, source: str) -> DataFrame:
    return giving.top_donors(export_contributions(spark, source))


def donor_retention_by_first_year(spark: SparkSession, source: str) -> DataFrame:
    return giving.donor_retention(export_contributions(spark, source))


def gift_frequency_by_fund(spark: SparkSession, source: str) -> DataFrame:
    """Donors of each fund by how often they gave to it, for campaign planning."""
    return giving.gift_frequency(export_contributions(spark, source))


def lapsed_donors(spark: SparkSession, source: str) -> DataFrame:
    """Contacts who gave in one year and not in the next, for re-engagement mailings."""
    return giving.lapsed_donors(export_contributions(spark, source))


def approx_distinct_donors_by_fund_year(spark: SparkSession, source: str) -> DataFrame:
    return giving.approx_distinct_donors(export_contributions(spark, source))


def approx_gift_quantiles_by_fund(spark: SparkSession, source: str) -> DataFrame:
    return giving.approx_gift_quantiles(export_contributions(spark, source))


def assign_export_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Batch sizes of the export: consecutive batches of 20,000 rows, the last one partial."""
    chunked = export.assign_chunks(export_contributions(spark, source))
    return export.chunk_sizes(chunked)


def export_manifest(spark: SparkSession, source: str) -> DataFrame:
    return export.manifest(export_contributions(spark, source))


def quarantine_journal_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return ledger.quarantine_journal_lines(t.journal_lines).select(
        "boekstuk", "boekdatum", "relatienr", "reason", "value"
    )


def repeated_journal_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return ledger.repeated_journal_lines(t.journal_lines)


def fund_month_totals(spark: SparkSession, source: str) -> DataFrame:
    return giving.fund_month_totals(export_contributions(spark, source))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F", "Tables", "annotations")]
