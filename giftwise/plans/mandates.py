"""Direct-debit mandate jobs over pledges, the journal and the stored key values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import ledger
from giftwise.operators import mandates as md
from giftwise.session import publish, stored
from giftwise.sources.tables import Tables


def _active(spark: SparkSession, source: str) -> DataFrame:
    return md.select_active_pledges(Tables(spark, source).policies)


def select_active_pledges(spark: SparkSession, source: str) -> DataFrame:
    return _active(spark, source).drop("relatienr")


def derive_mandate_dates(spark: SparkSession, source: str) -> DataFrame:
    return md.derive_mandate_dates(_active(spark, source)).select(
        "contact_id", "period", "DtOfSgntr", "next_sched_contribution_date"
    )


def resolve_financial_type(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return md.resolve_financial_type(md.select_active_pledges(t.policies), t.value_maps).select(
        "contact_id", "account", "financial_type_id"
    )


def find_mandate_reference(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return md.find_mandate_reference(md.select_active_pledges(t.policies), t.journal_lines).select(
        "contact_id", "account", "MndtId"
    )


def attach_account_holder(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return md.attach_account_holder(md.select_active_pledges(t.policies), t.relation_keys).select(
        "contact_id", "iban", "account_holder"
    )


def build_mandates(spark: SparkSession, source: str) -> DataFrame:
    """The staged mandate table: one row per active pledge."""
    t = Tables(spark, source)
    return md.build_mandates(t.policies, t.journal_lines, t.relation_keys, t.value_maps)


def pledges_without_reference(spark: SparkSession, source: str) -> DataFrame:
    """Active pledges whose mandate reference must be completed by hand."""
    t = Tables(spark, source)
    found = md.find_mandate_reference(md.select_active_pledges(t.policies), t.journal_lines)
    return found.filter(F.col("MndtId") == "").select("contact_id", "account", "amount", "iban")


def pledge_income_by_fund(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return md.pledge_income_by_fund(t.policies, t.value_maps)


def mandate_collection_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Expected direct debits of each month of a year, for cash planning."""
    return md.collection_forecast(Tables(spark, source).policies)


def pledge_fulfilment(spark: SparkSession, source: str) -> DataFrame:
    """Pledged and received amounts of a year for each contact and fund, to find collections that fail."""
    t = Tables(spark, source)
    return md.pledge_fulfilment(t.policies, ledger.build_contributions(t.journal_lines, t.value_maps), t.value_maps)


def validate_mandates(spark: SparkSession, source: str) -> DataFrame:
    """One row for each problem for which a bank would reject a mandate.

    Publishes two tables: `mandates`, those without problems, for the importer, and `rejected_mandates` with their problems.
    """
    checked = stored(md.with_problems(build_mandates(spark, source)), "checked-mandates")
    publish(checked.filter(F.size("problems") == 0).drop("problems"), "mandates")
    rejected = publish(checked.filter(F.size("problems") > 0), "rejected_mandates")
    return rejected.select("contact_id", "iban", "MndtId", "amount", F.explode("problems").alias("reason"))
