"""Bank transaction jobs: import, normalise, analyse, match and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import banking as bk
from giftwise.operators import channels as ch
from giftwise.operators import contacts as co
from giftwise.operators import giving, ledger
from giftwise.operators.evidence import match_by_evidence
from giftwise.session import publish, stored
from giftwise.sources.tables import Tables

KEY = bk.TX_KEY


def _normalized(spark: SparkSession, source: str) -> DataFrame:
    return bk.normalize_transactions(bk.flatten_mutations(Tables(spark, source).bank_mutations))


def analyse_records(records: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Statement records to normalised transactions with party, reference, flags and fund."""
    tx = bk.analyse_transactions(bk.normalize_transactions(bk.flatten_mutations(records)))
    return bk.analyse_purpose(tx, value_maps)


def _analysed(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return analyse_records(t.bank_mutations, t.value_maps)


def matching_contacts(relations: DataFrame) -> DataFrame:
    """Migrated legacy contacts with cleansed first names, one row per contact id."""
    latest = co.latest_rows(co.select_contacts(relations))
    return co.repair_initials(latest).select("contact_id", "voornaam", "na2", "na1")


def _match_contacts_input(spark: SparkSession, source: str) -> DataFrame:
    return matching_contacts(Tables(spark, source).relations)


def flatten_mutations(spark: SparkSession, source: str) -> DataFrame:
    return bk.flatten_mutations(Tables(spark, source).bank_mutations)


def normalize_transactions(spark: SparkSession, source: str) -> DataFrame:
    return _normalized(spark, source).drop("payment_instrument_id")


def extract_party_account(spark: SparkSession, source: str) -> DataFrame:
    return _normalized(spark, source).select(*KEY, bk.party_iban().alias("party_iban"), bk.party_bic().alias("party_bic"))


def extract_contact_reference(spark: SparkSession, source: str) -> DataFrame:
    return _normalized(spark, source).select(*KEY, bk.reference_contact().alias("contact_id"))


def extract_party_name(spark: SparkSession, source: str) -> DataFrame:
    return _normalized(spark, source).select(*KEY, bk.party_name().alias("party_name"))


def flag_ignored(spark: SparkSession, source: str) -> DataFrame:
    reason = bk.ignore_reason()
    return _normalized(spark, source).select(*KEY, reason.isNotNull().alias("ignored"), reason.alias("reason"))


def analyse_purpose(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return bk.analyse_purpose(_normalized(spark, source), t.value_maps).select(*KEY, "purpose_label", "financial_type_id")


def dedupe_statement_imports(spark: SparkSession, source: str) -> DataFrame:
    return bk.dedupe_statement_imports(Tables(spark, source).bank_mutations)


def unknown_contact_references(spark: SparkSession, source: str) -> DataFrame:
    """Transactions whose payment reference names a contact that is not migrated."""
    t = Tables(spark, source)
    refs = _normalized(spark, source).select(*KEY, bk.reference_contact().alias("contact_id"), "description")
    known = co.select_contacts(t.relations).select("contact_id")
    return refs.filter(F.col("contact_id").isNotNull()).join(known, "contact_id", "left_anti").select(
        *KEY, "contact_id", "description"
    )


def analysed_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Transactions ready for matching: normalised, analysed and with their fund."""
    return _analysed(spark, source).select(
        *KEY, "amount", "booking_date", "description", "party_iban", "party_bic", "contact_id", "party_name",
        "ignored", "reason", "purpose_label", "financial_type_id",
    )


def match_contacts(spark: SparkSession, source: str) -> DataFrame:
    return bk.match_contacts(_analysed(spark, source), _match_contacts_input(spark, source))


def route_transactions(spark: SparkSession, source: str) -> DataFrame:
    return bk.route_transactions(_analysed(spark, source), _match_contacts_input(spark, source))


def bank_references(relations: DataFrame, relation_keys: DataFrame) -> DataFrame:
    """IBAN reference of every migrated bank account with its composed account id."""
    latest = co.latest_rows(co.select_contacts(relations))
    slots = ch.attach_bank_slots(latest, ch.parse_bank_details(relation_keys))
    rows = ch.bank_slot_rows(slots)
    return rows.select(F.col("iban").alias("reference"), (F.col("contact_id") * 10 + F.col("slot")).alias("ba_id"))


def _bank_references(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return bank_references(t.relations, t.relation_keys)


def create_contributions(spark: SparkSession, source: str) -> DataFrame:
    return bk.create_contributions(route_transactions(spark, source), _bank_references(spark, source))


def reconcile_bank_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Every transaction with its analysis, route and, when created, its contribution link."""
    t = Tables(spark, source)
    return reconcile_records(t.bank_mutations, t.relations, t.relation_keys, t.value_maps)


def reconcile_records(records: DataFrame, relations: DataFrame, relation_keys: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Reconcile the given statement records against the migrated contacts and their bank accounts."""
    tx = analyse_records(records, value_maps)
    out = bk.reconcile(tx, matching_contacts(relations), bank_references(relations, relation_keys))
    return out.select(
        *KEY, "description", "party_bic", "party_name", F.col("contact_id").alias("reference_contact_id"), "purpose_label",
        *bk.ROUTE_COLUMNS, *bk.ROUTED_TX_COLUMNS, "bank_account_id", "name_id",
    )


def _first_deliveries(t: Tables) -> DataFrame:
    """The analysed transactions of every statement's first import, with the delivery that brought it."""
    deliveries = {1: t.bank_mutations, 2: t.next_mutations}
    records = [df.select(F.lit(n).alias("delivery"), *df.columns) for n, df in deliveries.items()]
    first = records[0].unionByName(records[1]).groupBy(*bk.STATEMENT_FIELDS).agg(F.min(F.struct("delivery", "mutation_id")).alias("first"))
    kept = first.select("first.*")
    parts = []
    for n, df in deliveries.items():
        own = df.join(kept.filter(F.col("delivery") == n), "mutation_id", "left_semi")
        parts.append(analyse_records(own, t.value_maps).withColumn("delivery", F.lit(n)))
    return parts[0].unionByName(parts[1])


def _reconciled(t: Tables) -> DataFrame:
    contacts = matching_contacts(t.relations)
    routed = bk.reconciled_by(_first_deliveries(t), contacts)
    return routed.withColumn("route", F.when(F.col("route") == "manual", "review").otherwise(F.col("route")))


def reconcile_first_imports(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each bank statement once, however often two deliveries brought it.

    A line is ignored, credited to the contact that its payment reference names, or decided by the payer's name. Contributions
    and the queue for manual review are published as `contributions` and `review_queue`; a line for review carries the suggested contact.
    """
    lines = stored(
        _reconciled(Tables(spark, source)).select(
            "delivery", *KEY, "amount", "booking_date", "financial_type_id", "basis", "route",
            F.coalesce("matched_contact_id", "suggested_contact_id").alias("contact_id"),
        ),
        "reconciled-lines",
    )
    publish(lines.filter("route = 'create'").drop("basis", "route"), "contributions")
    publish(lines.filter("route = 'review'").drop("basis", "route"), "review_queue")
    return lines


def bank_match_quality(spark: SparkSession, source: str) -> DataFrame:
    """Share of bank lines ignored, credited and left for review, per month and fund, to tune the matching thresholds."""
    share = lambda route: F.avg((F.col("route") == route).cast("double"))
    return _reconciled(Tables(spark, source)).groupBy(
        F.trunc("booking_date", "month").alias("month"), "purpose_label"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"), share("ignore").alias("ignored_share"), share("create").alias("created_share"), share("review").alias("review_share")
    )


def match_payers_by_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Who most likely paid each statement line, judged by name, first name and account, with the probability.

    The payment reference takes no part; it stands beside the result to check it. The learned weights are published as
    `payer_match_weights`.
    """
    t = Tables(spark, source)
    contacts = matching_contacts(t.relations)
    known = contacts.select(F.col("contact_id").alias("reference_id"))
    lines = _first_deliveries(t).filter(~F.col("ignored")).select("delivery", *KEY, F.col("contact_id").alias("reference_id"), "party_name", "party_iban")
    lines = stored(lines, "payments")
    accounts = ch.parse_bank_details(t.relation_keys).select("contact_id", "iban").join(contacts.select("contact_id"), "contact_id", "left_semi").distinct()
    found, weights = match_by_evidence(lines, contacts, accounts)
    publish(weights, "payer_match_weights")
    payer = lines["party_name"].eqNullSafe(found["party_name"]) & lines["party_iban"].eqNullSafe(found["party_iban"])
    checked = lines.join(found, payer, "left").select("delivery", *KEY, "reference_id", found["contact_id"], "probability")
    referred = checked.join(known.withColumn("known", F.lit(True)), "reference_id", "left")
    return referred.select("delivery", *KEY, F.when(F.col("known"), F.col("reference_id")).alias("reference_id"), "contact_id", "probability")


def double_booked_gifts(spark: SparkSession, source: str) -> DataFrame:
    """Bank payments that the contribution export holds too, so that no gift is credited twice when both are loaded."""
    t = Tables(spark, source)
    payments = _first_deliveries(t).filter(~F.col("ignored")).select("delivery", *KEY, "amount", "booking_date", "contact_id", "party_iban")
    return giving.double_booked(payments, ledger.build_contributions(t.journal_lines, t.value_maps))
