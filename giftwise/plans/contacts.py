"""Contact jobs: selection, cleansing, channels, households and extra contacts.

`ContactStages` builds the shared intermediate DataFrames once per job (all
lazy); each job function picks the columns it returns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import channels as ch
from giftwise.operators import components as cc
from giftwise.operators import contacts as co
from giftwise.operators import households as hh
from giftwise.operators.registry import register
from giftwise.operators.selections import flag_bitmaps, flag_pairs
from giftwise.sources.tables import Tables


class ContactStages:
    """Intermediate results of contact preparation over one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.tables = Tables(spark, source)

    @cached_property
    def selected(self) -> DataFrame:
        return co.select_contacts(self.tables.relations)

    @cached_property
    def latest(self) -> DataFrame:
        return co.latest_rows(self.selected)

    @cached_property
    def channels(self) -> DataFrame:
        return ch.parse_channels(self.tables.relation_keys)

    @cached_property
    def banks(self) -> DataFrame:
        return ch.parse_bank_details(self.tables.relation_keys)

    @cached_property
    def editors(self) -> DataFrame:
        return self.tables.editors

    @cached_property
    def households(self) -> DataFrame:
        return hh.link_households(self.latest)

    @cached_property
    def extras(self) -> DataFrame:
        return hh.derive_extra_contacts(self.latest, self.channels)

    @cached_property
    def highest_id(self) -> Column:
        """Greatest id in use among legacy contacts and editors, as a scalar subquery."""
        ids = self.selected.select("contact_id").unionByName(self.editors.select("contact_id"))
        return ids.agg(F.max("contact_id")).scalar()

    @cached_property
    def surrogates(self) -> DataFrame:
        return hh.assign_surrogate_ids(self.extras, self.highest_id)

    @cached_property
    def named_extras(self) -> DataFrame:
        """Extra contacts with their ids, their names cleansed like those of legacy contacts."""
        return co.cleanse_names(self.surrogates.select(
            "contact_id", "parent_id", "key_type", "value", "cod", "modified_date", F.lit(None).cast("string").alias("voornaam"),
            F.col("title").alias("tit"), F.col("initials").alias("na2"), F.col("prefix").alias("hisn"), F.col("surname").alias("na1"),
        ))

    @cached_property
    def bank_slots(self) -> DataFrame:
        return ch.attach_bank_slots(self.latest, self.banks)

    @cached_property
    def phones(self) -> DataFrame:
        return ch.attach_phones(self.latest, self.channels)

    @cached_property
    def emails(self) -> DataFrame:
        return ch.attach_emails(self.latest, self.channels)

    @cached_property
    def latest_dates(self) -> DataFrame:
        """Per contact id: created, resolved modified and raw modified date, and the editor."""
        dated = self.latest.select(
            "contact_id", "opc", F.col("bdat").alias("created"), co.resolved_modified_date().alias("modified"),
            F.col("mutd").alias("raw_modified"),
        )
        return co.resolve_editor(dated, self.editors)

    @cached_property
    def organisation_ids(self) -> DataFrame:
        """Per legacy id: whether any of its rows carries the organisation flag."""
        return self.selected.groupBy("contact_id").agg(F.max(co.is_organisation()).alias("is_org"))


def select_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Legacy contacts with a numeric contact number in the migration range."""
    return ContactStages(spark, source).selected


def quarantine_relations(spark: SparkSession, source: str) -> DataFrame:
    """Legacy contact rows that cannot be migrated, with the reason."""
    t = Tables(spark, source)
    return co.quarantine_contacts(t.relations).select("relatienr", "reason", "na1", "bdat")


def project_contacts(spark: SparkSession, source: str) -> DataFrame:
    return co.project_contacts(ContactStages(spark, source).selected)


def parse_channels(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).channels.drop("informatie")


def parse_bank_details(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).banks


def normalize_address(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).selected.select("contact_id", co.address_line().alias("address_line"))


def resolve_modified_date(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).selected.select(
        "contact_id", F.col("bdat").alias("created_date"), co.resolved_modified_date().alias("modified_date")
    )


def repair_initials(spark: SparkSession, source: str) -> DataFrame:
    return co.repair_initials(ContactStages(spark, source).selected).select("contact_id", "voornaam", "na2")


def normalize_titles(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).selected.select("contact_id", co.normalized_title().alias("title"))


def classify_contacts(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).selected.select("contact_id", co.contact_type().alias("contact_type"))


def compose_org_names(spark: SparkSession, source: str) -> DataFrame:
    cleansed = co.cleanse_names(ContactStages(spark, source).selected)
    return cleansed.filter(co.is_organisation()).select("contact_id", "org_name")


def add_role_suffix(spark: SparkSession, source: str) -> DataFrame:
    return co.cleanse_names(ContactStages(spark, source).selected).select("contact_id", "surname")


def suppress_addresses(spark: SparkSession, source: str) -> DataFrame:
    return co.suppress_addresses(ContactStages(spark, source).selected)


def decode_country(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    return co.decode_country(s.selected, s.tables.code_rows).select("contact_id", "country_name")


def standardize_country(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    named = co.decode_country(s.selected, s.tables.code_rows)
    return co.standardize_country(named, s.tables.value_maps).select("contact_id", "country")


def resolve_editor(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    return co.resolve_editor(s.selected, s.editors).select("contact_id", "editor_id")


def attach_phones(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).phones


def attach_emails(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).emails


def attach_bank_slots(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).bank_slots


def link_households(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).households


def households(spark: SparkSession, source: str) -> DataFrame:
    return hh.households(ContactStages(spark, source).households)


def derive_extra_contacts(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).extras


def assign_surrogate_ids(spark: SparkSession, source: str) -> DataFrame:
    return ContactStages(spark, source).surrogates.select("contact_id", "parent_id", "key_type", "slot", "value")


def keep_extra_contact_ids(relations: DataFrame, relation_keys: DataFrame, editors: DataFrame, registry: str, run: int) -> DataFrame:
    """Give the extra contacts of a run ids that later runs keep, and list all ids given so far.

    An extra contact is recognised by its parent, channel and initials. `registry` is the folder in which the runs store their ids.
    """
    selected = co.select_contacts(relations)
    extras = hh.derive_extra_contacts(co.latest_rows(selected), ch.parse_channels(relation_keys))
    in_use = selected.select("contact_id").unionByName(editors.select("contact_id")).agg(F.max("contact_id")).first()[0]
    given = register(extras.select("parent_id", "key_type", "value", "initials"), registry, run, in_use or 0)
    return given.select(F.col("id").alias("contact_id"), "parent_id", "key_type", "value", "initials", F.col("run").alias("first_run"), "active")


def append_seed_contacts(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    return co.append_seed_contacts(s.selected, s.editors)


def check_unique_key(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    return co.check_unique_key(s.selected, s.editors)


def mark_primary_phones(spark: SparkSession, source: str) -> DataFrame:
    return ch.mark_primary_phones(ch.phone_table(ContactStages(spark, source).channels))


def contact_channel_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per contact type: contacts with an own phone, an own e-mail address and a bank account."""
    s = ContactStages(spark, source)
    typed = s.latest.select("contact_id", co.contact_type().alias("contact_type"))
    has_bank = None
    for k in range(1, ch.BANK_SLOTS + 1):
        term = F.coalesce(F.col(f"iban_{k}") != "", F.lit(False))
        has_bank = term if has_bank is None else (has_bank | term)
    joined = (
        typed.join(s.phones.select("contact_id", "phones"), "contact_id", "left")
        .join(s.emails.select("contact_id", "emails"), "contact_id", "left")
        .join(s.bank_slots.select("contact_id", has_bank.alias("_bank")), "contact_id", "left")
    )
    return joined.groupBy("contact_type").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count(F.when(F.col("phones") != ",", 1)).alias("with_phone"),
        F.count(F.when(F.col("emails") != ",", 1)).alias("with_email"),
        F.count(F.when(F.col("_bank"), 1)).alias("with_bank"),
    )


def contacts_by_country(spark: SparkSession, source: str) -> DataFrame:
    s = ContactStages(spark, source)
    named = co.decode_country(s.latest, s.tables.code_rows)
    countries = co.standardize_country(named, s.tables.value_maps)
    return countries.groupBy("country").agg(F.count(F.lit(1)).alias("n_contacts"))


def shared_iban_report(spark: SparkSession, source: str) -> DataFrame:
    """Bank accounts registered for two or more contacts."""
    banks = ContactStages(spark, source).banks.filter(F.col("iban").isNotNull() & (F.col("iban") != ""))
    pairs = banks.select("iban", "contact_id").distinct()
    return (
        pairs.groupBy("iban")
        .agg(F.count(F.lit(1)).alias("n_contacts"), F.sort_array(F.collect_list("contact_id")).alias("contact_ids"))
        .filter(F.col("n_contacts") >= 2)
    )


def link_contacts_by_shared_keys(spark: SparkSession, source: str) -> DataFrame:
    """Contacts grouped transitively by shared bank account, shared e-mail address or household link."""
    s = ContactStages(spark, source)
    nodes = s.selected.select("contact_id").distinct()
    banks = s.banks.filter(F.col("iban").isNotNull() & (F.col("iban") != "")).join(nodes, "contact_id", "left_semi")
    emails = (
        s.channels.filter(F.col("key_type") == ch.EMAIL)
        .select("contact_id", F.lower(F.trim("email")).alias("email_key"))
        .filter(F.col("email_key") != "")
        .join(nodes, "contact_id", "left_semi")
    )
    households = s.households.filter(F.col("address_owner").isNotNull()).select(
        F.col("contact_id").alias("u"), F.col("address_owner").alias("v")
    )
    edges = cc.star_edges(banks, "iban").unionByName(cc.star_edges(emails, "email_key")).unionByName(households)
    labelled = cc.component_sizes(cc.connected_components(edges))
    return labelled.filter(F.col("size") >= 2).select(
        F.col("node").alias("contact_id"), F.col("component").alias("component_id"), "size"
    )


def contact_merge_proposals(spark: SparkSession, source: str) -> DataFrame:
    """One surviving contact for each group of linked contacts, for the manual deduplication screen."""
    changed = ContactStages(spark, source).latest.select("contact_id", co.resolved_modified_date().alias("changed"))
    return co.merge_proposals(link_contacts_by_shared_keys(spark, source).join(changed, "contact_id"))


def contact_flag_pairs(spark: SparkSession, source: str) -> DataFrame:
    """How many contacts hold both of two flags, for every pair, to see how selections overlap."""
    return flag_pairs(flag_bitmaps(ContactStages(spark, source).latest))


def build_extra_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Contacts derived from other people's e-mail addresses and mobile numbers, cleansed, with address and channel.

    Names are cleansed like those of legacy contacts. Address and country are the parent's; the extra contact's own flags decide
    whether mail may be sent there.
    """
    s = ContactStages(spark, source)
    parents = s.latest.select(F.col("contact_id").alias("parent_id"), "ad1", "huisnr", "pos", "pla", "lan")
    placed = co.decode_country(s.named_extras.join(parents, "parent_id"), s.tables.code_rows)
    address = co.mail_address()
    channel = lambda kind: F.when(F.col("key_type") == kind, F.col("value")).otherwise(F.lit(""))
    return co.standardize_country(placed, s.tables.value_maps).select(
        "contact_id", "parent_id", "title", F.col("na2").alias("initials"), F.col("voornaam").alias("first_name"), F.col("hisn").alias("prefix"), "surname",
        *[address[c].alias(c) for c in ("address_line", "postcode", "city")], "country", channel(ch.EMAIL).alias("email"), channel(ch.PHONE).alias("phone"),
    )
