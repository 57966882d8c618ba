"""Recurring direct-debit pledges to CRM mandates.

A mandate needs the pledge's fund label, its signing and next collection
dates, the bank's mandate reference (found in a journal line of the same
contact) and the account holder's name (found among the stored bank key
values). The journal and key tables are large, so both lookups are first
aggregated to one row per lookup key, with partial aggregation before the
shuffle; each pledge then joins one row per lookup and is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.text import UNKNOWN_DATE, ci, comma_free, digits_value
from giftwise.operators import ledger

# Signing date assumed for mandates whose signing date is unknown.
DEFAULT_SIGNING_DATE = "2009-11-01"
# Day of the month on which direct debits are collected.
COLLECTION_DAY = 26
# The fund label used when a pledge account has none of its own.
GENERAL_FUND_ACCOUNT = "8100"
# Reference layout inside the bank text: the account sits 15 characters from the end,
# the reference is the last 16 characters.
ACCOUNT_FROM_END = 15
REFERENCE_LENGTH = 16
# Characters of a stored key value compared with the pledge IBAN.
IBAN_KEY_LENGTH = 18

MANDATE_COLUMNS = [
    "financial_type_id", "contact_id", "frequency_interval", "amount", "start_date", "DtOfSgntr",
    "MndtId", "next_sched_contribution_date", "iban", "account_holder", "note",
]


def select_active_pledges(pledges: DataFrame) -> DataFrame:
    """Undeleted pledges with a next collection period; keeps the raw contact number."""
    period = F.col("vervalper")
    return pledges.filter((F.col("verwijderd") == 0) & period.isNotNull() & (period != "")).select(
        digits_value("relatienr").alias("contact_id"),
        F.col("p07").alias("frequency_interval"),
        F.col("p08").alias("amount"),
        F.col("p04").alias("start_date"),
        F.col("banknummer").alias("iban"),
        F.col("omschrijv").alias("note"),
        F.col("p01n").alias("account"),
        F.col("tekendatum").alias("signed"),
        F.col("vervalper").alias("period"),
        "relatienr",
    )


def signing_date() -> Column:
    signed = F.col("signed")
    return F.when(signed == F.lit(UNKNOWN_DATE).cast("date"), F.lit(DEFAULT_SIGNING_DATE).cast("date")).otherwise(signed)


def next_collection_date() -> Column:
    """Period YYMM to the date 20YY-MM-26; NULL when that is no valid date."""
    p = F.col("period")
    head = F.substring(p, 1, 4)
    text = F.concat(F.lit("20"), F.substring(p, 1, 2), F.lit("-"), F.substring(p, 3, 2), F.lit(f"-{COLLECTION_DAY:02d}"))
    return F.when(head.rlike(r"\A[0-9]{4}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def derive_mandate_dates(pledges: DataFrame) -> DataFrame:
    return pledges.withColumns(
        {"DtOfSgntr": signing_date(), "next_sched_contribution_date": next_collection_date()}
    )


def _fund_labels(value_maps: DataFrame) -> DataFrame:
    return (
        value_maps.filter(F.col("map_name") == "fund")
        .groupBy(F.col("old").alias("_fund_code"))
        .agg(F.min("new").alias("_fund_label"))
    )


def resolve_financial_type(pledges: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Fund label of the pledge account; unknown accounts get the general-gifts label.

    Accounts are not consolidated first.
    """
    labels = _fund_labels(value_maps)
    fallback = labels.filter(F.col("_fund_code") == GENERAL_FUND_ACCOUNT).select(F.col("_fund_label").alias("_fallback"))
    with_label = pledges.join(labels, F.col("account").cast("string") == labels["_fund_code"], "left")
    return with_label.withColumn(
        "financial_type_id", F.coalesce(F.col("_fund_label"), fallback.scalar())
    ).drop("_fund_code", "_fund_label")


def mandate_references(journal: DataFrame) -> DataFrame:
    """Per (contact number, account text): the reference of the earliest journal line.

    Lines qualify when their bank text has at least 15 characters; the
    account is the 4 characters starting 15th from the end, the reference
    the last 16 characters ('' when shorter). Ties on the booking date go to
    the smallest reference.
    """
    info = F.col("bankinfo")
    n = F.length(info)
    lines = journal.filter(n >= ACCOUNT_FROM_END).select(
        ci("relatienr").alias("_ref_contact"),
        F.substring(info, -ACCOUNT_FROM_END, 4).alias("_ref_account"),
        F.struct(
            F.col("boekdatum").alias("d"),
            F.when(n >= REFERENCE_LENGTH, F.substring(info, -REFERENCE_LENGTH, REFERENCE_LENGTH)).otherwise(F.lit("")).alias("r"),
        ).alias("_c"),
    )
    return lines.groupBy("_ref_contact", "_ref_account").agg(F.min("_c").alias("_best")).select(
        "_ref_contact", "_ref_account", F.col("_best.r").alias("_reference")
    )


def find_mandate_reference(pledges: DataFrame, journal: DataFrame) -> DataFrame:
    refs = mandate_references(journal)
    keyed = pledges.withColumns({"_ref_contact": ci("relatienr"), "_ref_account": F.col("account").cast("string")})
    joined = keyed.join(refs, ["_ref_contact", "_ref_account"], "left")
    return joined.withColumn("MndtId", F.coalesce(F.col("_reference"), F.lit(""))).drop(
        "_ref_contact", "_ref_account", "_reference"
    )


def _holder(info: Column) -> Column:
    return F.rtrim(F.split_part(info, F.lit(";"), F.lit(1)))


def attach_account_holder(pledges: DataFrame, keys: DataFrame) -> DataFrame:
    """Holder name of the pledge IBAN among all stored key values.

    A key value matches when its first 18 characters equal the IBAN (case
    and trailing spaces ignored). The pledge's own contact wins, then the
    lowest contact number, slot and owner text. Two aggregated lookups give
    this: one per (IBAN key, contact) and one per IBAN key.
    """
    k = keys.select(
        ci(F.substring("sleutelwrd", 1, IBAN_KEY_LENGTH)).alias("_iban_key"),
        ci("relatienr").alias("_holder_contact"),
        "relatienr", "volgnummer", "informatie",
    )
    own = k.groupBy("_iban_key", "_holder_contact").agg(
        F.min(F.struct("relatienr", "volgnummer", "informatie")).alias("_own")
    )
    anyone = k.groupBy("_iban_key").agg(F.min(F.struct("relatienr", "volgnummer", "informatie")).alias("_any"))
    keyed = pledges.withColumns({"_iban_key": ci("iban"), "_holder_contact": ci("relatienr")})
    joined = keyed.join(own, ["_iban_key", "_holder_contact"], "left").join(anyone, "_iban_key", "left")
    info = F.when(F.col("_own").isNotNull(), F.col("_own.informatie")).otherwise(F.col("_any.informatie"))
    return joined.withColumn("account_holder", _holder(info)).drop("_iban_key", "_holder_contact", "_own", "_any")


def build_mandates(pledges: DataFrame, journal: DataFrame, keys: DataFrame, value_maps: DataFrame) -> DataFrame:
    """One mandate row per active pledge (repeats stay); the lookups never multiply rows."""
    active = select_active_pledges(pledges)
    typed = resolve_financial_type(active, value_maps)
    dated = derive_mandate_dates(typed)
    referenced = find_mandate_reference(dated, journal)
    held = attach_account_holder(referenced, keys)
    return held.select(*MANDATE_COLUMNS)


def pledge_income_by_fund(pledges: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Expected yearly income per fund label: amount * 12 / interval, rounded half up per pledge."""
    active = resolve_financial_type(select_active_pledges(pledges), value_maps)
    yearly = F.round(F.col("amount") * 12 / F.col("frequency_interval"), 2)
    return (
        active.filter(F.col("frequency_interval") > 0)
        .groupBy("financial_type_id")
        .agg(F.count(F.lit(1)).alias("n_pledges"), F.sum(yearly).cast("decimal(28,2)").alias("yearly_amount"))
    )


def collection_forecast(pledges: DataFrame, first_month: str = "2017-01", months: int = 12) -> DataFrame:
    """Number and amount of the collections that active pledges give in each of so many months.

    A pledge is collected on its next date and then every interval; without an interval on that date alone. Pledges are first
    added up by next date and interval, so only these sums are repeated for each month.
    """
    start = F.lit(f"{first_month}-01").cast("date")
    period = F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month"))
    interval = F.coalesce("frequency_interval", F.lit(0))
    due = (
        derive_mandate_dates(select_active_pledges(pledges)).filter(F.col("next_sched_contribution_date").isNotNull())
        .groupBy(F.trunc("next_sched_contribution_date", "month").alias("first"), interval.alias("every"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum"))
        .withColumn("month", F.explode(period))
    )
    ahead = F.months_between("month", "first").cast("int")
    again = (ahead > 0) & (F.col("every") >= 1) & (ahead % F.greatest("every", F.lit(1)) == 0)
    collected = due.filter((ahead == 0) | again).groupBy("month").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    calendar = pledges.sparkSession.range(1).select(F.explode(period).alias("month"))
    return calendar.join(collected, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_collections"), F.coalesce("sum", F.lit(0)).cast("decimal(28,2)").alias("expected_amount")
    )


def pledge_fulfilment(pledges: DataFrame, contributions: DataFrame, value_maps: DataFrame, year: int = 2016) -> DataFrame:
    """What each contact pledged to a fund for a year, what was received, and the difference."""
    money = "decimal(28,2)"
    running = select_active_pledges(pledges).filter(
        ~F.col("contact_id").isin(ledger.DEFAULT_CONTACT, ledger.ANONYMOUS_CONTACT)
        & (F.col("frequency_interval") > 0) & (F.col("start_date") < F.lit(f"{year}-01-01").cast("date"))
    )
    accounts = running.withColumn("account", ledger.consolidated_account(F.col("account").cast("string")))
    yearly = F.round(F.col("amount") * 12 / F.col("frequency_interval"), 2)
    pledged = (
        ledger.label_accounts(accounts, value_maps).groupBy("contact_id", comma_free("financial_type").alias("financial_type"))
        .agg(F.coalesce(F.sum(yearly), F.lit(0)).cast(money).alias("pledged_amount"))
    )
    received = (
        contributions.filter(F.year("receive_date") == year).groupBy(F.col("contribution_contact_id").alias("contact_id"), "financial_type")
        .agg(F.sum("total_amount").alias("received"))
    )
    both = pledged.join(received, ["contact_id", "financial_type"], "left").withColumn("received_amount", F.coalesce("received", F.lit(0)).cast(money))
    return both.select(
        "contact_id", "financial_type", "pledged_amount", "received_amount", (F.col("pledged_amount") - F.col("received_amount")).cast(money).alias("shortfall")
    )


def is_valid_iban(iban: str) -> Column:
    """Whether a text is an IBAN, without spaces, with the right check digits (ISO 13616); false for NULL."""
    c = F.col(iban)
    moved = F.concat(F.substring(c, 5, 30), F.substring(c, 1, 4))
    values = F.transform(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), lambda x: F.conv(x, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.coalesce(F.when(c.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\z"), rest == 1), F.lit(False))


def with_problems(mandates: DataFrame) -> DataFrame:
    """Add `problems`: the names of the checks that a bank makes and the mandate fails."""
    passed = {
        "iban": is_valid_iban("iban"),
        "reference": F.col("MndtId") != "",
        "holder": F.trim("account_holder") != "",
        "amount": F.col("amount") > 0,
        "interval": F.col("frequency_interval") >= 1,
        "date": F.col("next_sched_contribution_date").isNotNull(),
    }
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in passed.items()]
    return mandates.withColumn("problems", F.array_compact(F.array(*failed)))
