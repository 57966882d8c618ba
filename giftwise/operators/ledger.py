"""Journal lines to contributions.

The bookkeeping journal holds every booking; the contribution export keeps
the income lines, derives the payment instrument, signs debit amounts, sends
anonymous gifts to the default contacts and replaces ledger accounts by fund
labels. All of it is row-local, so the export is one narrow stage from the
Parquet scan to the writer: no shuffle at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.text import all_digits, ci, comma_free, digits_value, is_true

JOURNAL_COLUMNS = [
    "dagboek", "boekdatum", "boekstuk", "rekening", "kostenpl", "deb_cred", "currency",
    "bedrag", "bedragvv", "omschrijv", "document", "doc_regel", "periode", "subadmin",
    "verwerkt", "autoboek", "doc_totaal", "tot_deb", "tot_cre", "opc", "bdat", "mutd",
    "tijd", "relatienr", "project", "aant_dr", "fondsboek", "banknummer", "bankinfo",
    "factuurgrp", "bewerking", "betaalwyze", "bankcode", "storno",
]

# Description keywords that make a purchase-journal line a refund or correction
# (kept as income), and keywords that rule it out again.
PURCHASE_INCLUDE_KEYWORDS = [
    "Teveel", "Corr.", "Coll.", "corri", "Ontv.", "ontv.", "erug", "voetjes", "Gift Bri",
    "Overgem.", "Onvoldoende", "Acceptgiro", "Dubbele", "machtiging", "Groep 2x",
]
PURCHASE_EXCLUDE_KEYWORDS = ["tbv", "t.b.v.", "Saldo ontv. giften", "L voor E"]

# Old ledger accounts merged into the accounts still used for contributions.
ACCOUNT_MERGES: dict[str, list[str]] = {
    "8100": [str(a) for a in range(8010, 8080)] + ["8116", "8117", "8120", "8420", "8440", "8540", "8590", "8700"],
    "8080": ["8081"],
    "8090": ["8092"] + [str(a) for a in range(8111, 8116)],
}

# Payment instrument names used by the CRM.
SEPA_ONE_OFF = "SEPA DD One-off Transaction"
BANK_JOURNALS = ["POSTBK", "ABN-AM", "INKOOP"]

# Contact numbers of the two default contacts.
ANONYMOUS_LEGACY_NUMBER = "0000001"
DEFAULT_CONTACT = 1
ANONYMOUS_CONTACT = 2


def _contains_any(text: Column, words: list[str]) -> Column:
    lowered = F.lower(text)
    out = None
    for w in words:
        term = lowered.contains(w.lower())
        out = term if out is None else (out | term)
    return out


def income_line_predicate() -> Column:
    """True for income lines. NULL in a tested column makes its test fail (SQL logic)."""
    journal = ci("dagboek")
    purchase_ok = _contains_any(F.col("omschrijv"), PURCHASE_INCLUDE_KEYWORDS) & ~_contains_any(
        F.col("omschrijv"), PURCHASE_EXCLUDE_KEYWORDS
    )
    return (
        F.col("rekening").startswith("8")
        & (journal != "memo")
        & ~((journal == "kas") & (ci("deb_cred") == "d"))
        & ((journal != "inkoop") | purchase_ok)
    )


def filter_income_lines(journal: DataFrame) -> DataFrame:
    """Keep the journal lines that are income; repeated lines stay repeated."""
    # filter() keeps only rows where the predicate is TRUE, so NULL drops the line.
    return journal.filter(income_line_predicate())


def payment_instrument() -> Column:
    """Payment instrument from the journal and payment fields; case-sensitive, first match wins."""
    d = F.col("dagboek")
    return (
        F.when((d == "POSTBK") & (F.col("betaalwyze") == "P") & F.col("bankcode").startswith("G01010"), SEPA_ONE_OFF)
        .when(d.isin(*BANK_JOURNALS), "Bank")
        .when(d == "KAS", "Kas")
        .otherwise(d)
    )


def classify_payment_instrument(journal: DataFrame) -> DataFrame:
    return journal.withColumn("payment_instrument", payment_instrument())


def signed_amount() -> Column:
    """Debit lines in a named currency count negative; negation is arithmetic."""
    named_currency = F.col("currency").rlike(r"\A[A-Z]{3}\z")
    return F.when((F.col("deb_cred") == "D") & named_currency, -F.col("bedrag")).otherwise(F.col("bedrag"))


def sign_amounts(journal: DataFrame) -> DataFrame:
    return journal.withColumn("total_amount", signed_amount())


def contribution_contact_id() -> Column:
    """Anonymous gifts go to contact 2, lines without a contact to contact 1."""
    r = F.col("relatienr")
    return (
        F.when(r == ANONYMOUS_LEGACY_NUMBER, F.lit(ANONYMOUS_CONTACT).cast("bigint"))
        .when(r.isNull() | (r == ""), F.lit(DEFAULT_CONTACT).cast("bigint"))
        .otherwise(digits_value(r))
    )


def default_contact_ids(journal: DataFrame) -> DataFrame:
    return journal.withColumn("contribution_contact_id", contribution_contact_id())


def consolidated_account(c: str | Column = "rekening") -> Column:
    """Old accounts mapped to their successor by exact text, applied once."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for target, sources in ACCOUNT_MERGES.items():
        out = (F.when(c.isin(*sources), F.lit(target)) if out is None else out.when(c.isin(*sources), F.lit(target)))
    return out.otherwise(c)


def consolidate_accounts(journal: DataFrame) -> DataFrame:
    return journal.withColumn("account", consolidated_account())


def fund_labels(value_maps: DataFrame) -> DataFrame:
    """Fund label per account code, one row per code."""
    return (
        value_maps.filter(F.col("map_name") == "fund")
        .groupBy(F.col("old").alias("_fund_code"))
        .agg(F.min("new").alias("_fund_label"))
    )


def label_accounts(df: DataFrame, value_maps: DataFrame, account: str = "account", out: str = "financial_type") -> DataFrame:
    """Replace account codes by their fund labels; unknown codes pass through, NULL stays NULL."""
    labels = fund_labels(value_maps)
    joined = df.join(labels, df[account] == labels["_fund_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_fund_label"), F.col(account))).drop("_fund_code", "_fund_label")


EXPORT_COLUMNS = [
    "payment_instrument", "receive_date", "boekstuk", "financial_type", "kostenpl", "deb_cred",
    "currency", "total_amount", "bedragvv", "note", "document", "doc_regel", "periode", "subadmin",
    "verwerkt", "autoboek", "doc_totaal", "tot_deb", "tot_cre", "opc", "bdat", "mutd", "tijd",
    "contribution_contact_id", "project", "aant_dr", "fondsboek", "banknummer", "bankinfo",
    "factuurgrp", "bewerking", "betaalwyze", "bankcode", "storno",
]


def build_contributions(journal: DataFrame, value_maps: DataFrame) -> DataFrame:
    """The 34-column contribution export, one row per income line.

    Every text column has its commas replaced by semicolons, so the rows can be
    written as comma-separated files without quoting surprises downstream.
    """
    income = filter_income_lines(journal)
    derived = income.select(
        payment_instrument().alias("payment_instrument"),
        F.col("boekdatum").alias("receive_date"),
        consolidated_account().alias("account"),
        signed_amount().alias("total_amount"),
        F.col("omschrijv").alias("note"),
        contribution_contact_id().alias("contribution_contact_id"),
        *[c for c in JOURNAL_COLUMNS if c not in ("dagboek", "boekdatum", "rekening", "bedrag", "omschrijv", "relatienr")],
    )
    labelled = label_accounts(derived, value_maps)
    types = dict(labelled.dtypes)
    return labelled.select(
        *[(comma_free(c) if types[c] == "string" else F.col(c)).alias(c) for c in EXPORT_COLUMNS]
    )


def income_outcomes(journal: DataFrame, crm_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines and amount for each (year, account, outcome), and the income lines whose contact the CRM does not have.

    Outcomes: `not_income` for other accounts, `left_out` for lines that the income filter drops, `no_contact`, else `credited`. Lines of one
    contact are added up before they meet the CRM's ids, so the anonymous giver is one row for each account and year.
    """
    income = is_true(F.col("rekening").startswith("8"))
    lines = journal.select(
        "*", F.when(~income, "not_income").when(~is_true(income_line_predicate()), "left_out").alias("dropped"),
        contribution_contact_id().alias("contribution_contact_id"), signed_amount().alias("total_amount"),
    )
    contact = F.when(F.col("dropped").isNull(), F.col("contribution_contact_id")).alias("contact_id")
    summed = lines.groupBy(F.year("boekdatum").alias("year"), "rekening", "dropped", contact).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("decimal(28,2)")).cast("decimal(28,2)").alias("sum")
    )
    known = crm_ids.select(F.col("id").alias("contact_id"), F.lit(True).alias("known"))
    outcome = F.coalesce("dropped", F.when(F.col("known"), "credited"), F.lit("no_contact")).alias("outcome")
    totals = summed.join(known, "contact_id", "left").groupBy("year", "rekening", outcome).agg(
        F.sum("n").alias("n_lines"), F.sum("sum").cast("decimal(28,2)").alias("amount")
    )
    missing = lines.filter("dropped is null").join(known.withColumnRenamed("contact_id", "contribution_contact_id"), "contribution_contact_id", "left_anti")
    return totals, missing.drop("dropped")


def quarantine_checks() -> Column:
    """Array of (reason, value) for every format check the line fails."""
    checks = [
        ("account", "rekening", ~F.col("rekening").rlike(r"\A[0-9]{4}\z")),
        ("side", "deb_cred", ~F.coalesce(F.col("deb_cred").isin("D", "C"), F.lit(False))),
        ("currency", "currency", F.col("currency").isNotNull() & (F.col("currency") != "") & ~F.col("currency").rlike(r"\A[A-Z]{3}\z")),
        ("time", "tijd", F.col("tijd").isNotNull() & (F.col("tijd") != "") & ~F.col("tijd").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")),
        ("contact", "relatienr", F.col("relatienr").isNotNull() & (F.col("relatienr") != "") & ~all_digits("relatienr")),
    ]
    items = [
        F.when(F.coalesce(failed, F.lit(True)), F.struct(F.lit(reason).alias("reason"), F.col(column).cast("string").alias("value")))
        for reason, column, failed in checks
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def quarantine_journal_lines(journal: DataFrame) -> DataFrame:
    """One row per journal line and failed format check, with all journal columns."""
    return (
        journal.select(*JOURNAL_COLUMNS, F.explode(quarantine_checks()).alias("_q"))
        .select(*JOURNAL_COLUMNS, F.col("_q.reason").alias("reason"), F.col("_q.value").alias("value"))
    )


def repeated_journal_lines(journal: DataFrame) -> DataFrame:
    """Lines occurring more than once with identical content (NULL equals NULL).

    A digest stands for the columns that aren't returned: most lines are unique, so whole lines would fill the memory of the grouping.
    """
    shown = ["boekstuk", "boekdatum", "rekening", "relatienr", "bedrag"]
    content = F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in JOURNAL_COLUMNS if c not in shown)))
    return (
        journal.select(*shown, F.unhex(F.sha2(content, 256)).alias("rest"))
        .groupBy(*shown, "rest")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select(*shown, "n_copies")
    )
