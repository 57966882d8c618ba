"""End-to-end jobs: the prepared contact table, the CRM history snapshots and the full run.

`run_migration` writes every output in dependency order: the side tables of
legacy contacts and journal lines that cannot be migrated (whole rows with
their reason), note bodies,
prepared contacts, the CRM contact reload, the importer feeds, mandates, the
bank statements (each statement once, however often it was imported) and their
reconciled transactions, the history snapshots and the contribution export. The shared intermediate
stages are written once to the run folder and read back, which cuts their
lineage: later steps (and retried tasks after a lost executor) read the
written tables instead of recomputing the whole chain.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import banking as bk
from giftwise.operators import channels as ch
from giftwise.operators import contacts as co
from giftwise.operators import history as hi
from giftwise.operators import households as hh
from giftwise.operators import ledger, mandates
from giftwise.plans import banking as banking_jobs
from giftwise.plans import history as history_jobs
from giftwise.plans.history import HistoryStages
from giftwise.session import state_root
from giftwise.sources import export
from giftwise.sources.tables import write_snapshot, write_table

ORGANIZATION = hi.ORGANIZATION
INDIVIDUAL = hi.INDIVIDUAL

PREPARED_COLUMNS = [
    "contact_id", "external_id", "origin", "is_seed", "contact_type", "title", "first_name", "initials",
    "prefix", "surname", "org_name", "address_line", "street", "house_number", "postcode", "city", "country",
    "flags", "editor_id", "created_date", "modified_date", "address_owner", "head_count", "phones",
    *[f"phone_{i}" for i in range(1, 7)], "emails", *[f"email_{i}" for i in range(1, 7)],
    *[f"{f}_{k}" for k in range(1, 6) for f in ch.BANK_FIELDS],
]


def _typed(schema_source: DataFrame, df: DataFrame) -> DataFrame:
    """Select PREPARED_COLUMNS from df, adding missing ones as typed NULLs."""
    types = dict(schema_source.dtypes)
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in PREPARED_COLUMNS]
    )


def prepare_contacts_from(s: HistoryStages) -> DataFrame:
    """The clean CRM-ready contact table: legacy contacts, extra contacts and seed editors.

    Order of the cleansing rules: households are linked on the raw rows; the
    not-a-head marker is then cleared; extra contacts are derived from the
    uncleansed parents, cleansed by the same rules and stay individuals; initials are repaired before titles, types,
    organisation names and role suffixes; seeds are added last and not
    cleansed.
    """
    t = s.tables
    linked = hh.link_households(s.latest, carry=[c for c in co.RELATION_COLUMNS if c != "voornaam"])
    cleansed = co.cleanse_names(linked.withColumnRenamed("first_name", "voornaam"))
    located = co.standardize_country(co.decode_country(cleansed, t.code_rows), t.value_maps)
    complete = co.resolve_editor(located, s.editors).withColumns(
        co.mail_address() | {"created_date": F.col("bdat"), "modified_date": co.resolved_modified_date()}
    )
    legacy = (
        complete.join(s.phones, "contact_id", "left")
        .join(s.emails, "contact_id", "left")
        .join(s.bank_slots, "contact_id", "left")
        .select(
            "*",
            F.col("contact_id").alias("external_id"),
            F.lit(False).alias("is_seed"),
            F.when(F.col("contact_type") == "org", F.lit(ORGANIZATION)).otherwise(F.lit(INDIVIDUAL)).alias("_type"),
            F.col("voornaam").alias("_first"),
            F.col("na2").alias("initials"),
            F.col("hisn").alias("prefix"),
            F.col("cod").alias("flags"),
        )
        .drop("contact_type")
        .withColumnsRenamed({"_type": "contact_type", "_first": "first_name"})
    )
    # Extra contacts inherit the parent's address, country, editor and dates (raw modified date).
    parents = complete.select(
        F.col("contact_id").alias("parent_id"), "address_line", "street", "house_number", "postcode", "city",
        "country", "editor_id", "created_date",
    )
    extras = (
        s.named_extras.join(parents, "parent_id", "inner")
        .select(
            "contact_id", F.col("contact_id").alias("external_id"), F.lit(co.ORIGIN_EXTRA).alias("origin"),
            F.lit(False).alias("is_seed"), F.lit(INDIVIDUAL).alias("contact_type"), "title",
            F.col("voornaam").alias("first_name"), F.col("na2").alias("initials"), F.col("hisn").alias("prefix"), "surname",
            "address_line", "street", "house_number", "postcode", "city", "country", F.col("cod").alias("flags"),
            "editor_id", "created_date", "modified_date", F.col("parent_id").alias("address_owner"),
            F.lit(0).alias("head_count"),
            F.when(F.col("key_type") == ch.PHONE, F.concat(F.col("value"), F.lit(",,"))).otherwise(F.lit(",")).alias("phones"),
            F.when(F.col("key_type") == ch.PHONE, F.col("value")).otherwise(F.lit("")).alias("phone_1"),
            F.when(F.col("key_type") == ch.EMAIL, F.concat(F.col("value"), F.lit(",,"))).otherwise(F.lit(",")).alias("emails"),
            F.when(F.col("key_type") == ch.EMAIL, F.col("value")).otherwise(F.lit("")).alias("email_1"),
        )
    )
    seeds = co.seed_contacts(s.editors).select(
        "contact_id", F.col("contact_id").alias("external_id"), F.lit(co.ORIGIN).alias("origin"), F.lit(True).alias("is_seed"),
        F.lit(INDIVIDUAL).alias("contact_type"), F.col("voornaam").alias("first_name"), F.col("hisn").alias("prefix"),
        F.col("na1").alias("surname"),
    )
    return _typed(legacy, legacy).unionByName(_typed(legacy, extras)).unionByName(_typed(legacy, seeds))


def prepare_contacts(spark: SparkSession, source: str) -> DataFrame:
    """One clean CRM-ready contact table with phones, e-mails, bank slots, households, extras and seeds."""
    return prepare_contacts_from(HistoryStages(spark, source))


def history_snapshots(s: HistoryStages) -> dict[str, DataFrame]:
    """The next snapshot of every CRM history table, in the order they are loaded."""
    return {
        "crm_contacts": s.crm_dated,
        "crm_log": s.crm_log,
        "crm_notes": s.notes.select(*hi.NOTE_COLUMNS),
        "bank_accounts": s.bank_accounts.drop("_iban"),
        "bank_references": hi.build_bank_references(s.bank_accounts),
        "crm_phones": ch.mark_primary_phones(ch.phone_table(s.channels)),
    }


def load_contact_history(spark: SparkSession, source: str) -> DataFrame:
    """Write the next CRM snapshots (contacts, log, notes, bank accounts, references, phones): table, path and rows of each."""
    folder = os.path.join(state_root(spark), f"history-{uuid.uuid4().hex}")
    rows = []
    for name, df in history_snapshots(HistoryStages(spark, source)).items():
        path = write_snapshot(df, folder, name)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, n_rows bigint")


SHARED_STAGES = ["selected", "latest", "channels", "banks", "households", "surrogates", "note_bodies"]


def _materialize(spark: SparkSession, stages: HistoryStages, folder: str) -> None:
    """Write the shared stages once and let later steps read the written tables."""
    for name in SHARED_STAGES:
        path = os.path.join(folder, "stages", name)
        write_table(getattr(stages, name), path)
        stages.__dict__[name] = spark.read.parquet(path)
    # Stages derived from the materialized ones are rebuilt on top of them.
    for derived in ("extras", "bank_slots", "phones", "emails", "latest_dates", "organisation_ids", "prepared_ids", "crm_reloaded", "notes", "log_sources", "bank_accounts", "crm_dated", "crm_log"):
        stages.__dict__.pop(derived, None)


def run_migration_to(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run the whole migration into the new folder `target` and return (table, path, rows)."""
    stages = HistoryStages(spark, source)
    t = stages.tables
    _materialize(spark, stages, target)
    outputs: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        path = os.path.join(target, name)
        write_table(df, path, partition_by=partition_by)
        outputs.append((name, path))

    save("quarantined_relations", co.quarantine_contacts(t.relations))
    save("quarantined_journal_lines", ledger.quarantine_journal_lines(t.journal_lines))
    save("note_bodies", stages.note_bodies)
    save("prepared_contacts", prepare_contacts_from(stages))
    save("crm_contacts_reloaded", stages.crm_reloaded)
    save("contact_feeds", history_jobs.stage_contact_feeds_from(stages), partition_by=["feed"])
    save("mandates", mandates.build_mandates(t.policies, t.journal_lines, t.relation_keys, t.value_maps))
    save("bank_statements", bk.first_imports(t.bank_mutations))
    statements = spark.read.parquet(os.path.join(target, "bank_statements"))
    save("bank_transactions", banking_jobs.reconcile_records(statements, t.relations, t.relation_keys, t.value_maps))
    for name, df in history_snapshots(stages).items():
        save(name, df)
    contributions = ledger.build_contributions(t.journal_lines, t.value_maps)
    run = export.export_run(contributions, os.path.join(target, "contributions"))
    outputs.append(("contributions", run))
    rows = []
    for name, path in outputs:
        if name == "contributions":
            n = spark.read.json(os.path.join(path, "manifest")).first()["row_count"]
        else:
            n = spark.read.parquet(path).count()
        rows.append((name, path, int(n)))
    return spark.createDataFrame(rows, "table string, path string, n_rows bigint")


def run_migration(spark: SparkSession, source: str) -> DataFrame:
    """Run the whole migration into a new folder under the session's checkpoint folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    return run_migration_to(spark, source, os.path.join(state_root(spark), "migration", stamp))
