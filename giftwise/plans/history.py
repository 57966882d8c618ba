"""Note and CRM history jobs: note bodies, notes, change logs, bank accounts, snapshots."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.operators import history as hi
from giftwise.operators import ledger
from giftwise.operators.channels import EMAIL
from giftwise.plans.contacts import ContactStages
from giftwise.session import publish, stored
from giftwise.sources import notes as nt
from giftwise.sources.tables import write_snapshot

#: The importer's feeds and the column that holds the value of each.
FEEDS = {"address_owner": "owner", "emails": "emails", "flags": "flags"}

# DuckDB statements of the three note jobs. Besides the input tables they read two
# views: `note_bodies` (id, notitie), the result of ingest_notes, and
# `crm_contact_ids` (id), the ids of the reloaded CRM contact table; zip archives
# and the reload have their own checks, so these state only the note rules.
_OWNED_NOTES_SQL = """
WITH h AS (SELECT DISTINCT * FROM note_headers),
owned AS (
    SELECT h.*, TRY_CAST(substr(sleutel, 4) AS BIGINT) AS entity_id, TRY_CAST(bestnummer AS BIGINT) AS n
    FROM h
    WHERE starts_with(lower(sleutel), 'ass') AND regexp_full_match(substr(sleutel, 4), '[0-9]+')
      AND TRY_CAST(substr(sleutel, 4) AS BIGINT) IN (SELECT id FROM crm_contact_ids)
),
numbered AS (
    SELECT TRY_CAST('2' || CASE WHEN length(CAST(n AS VARCHAR)) >= 4 THEN CAST(n AS VARCHAR)
                               ELSE lpad(CAST(n AS VARCHAR), 4, '0') END AS BIGINT) AS id,
           'contact' AS entity_table, entity_id,
           (SELECT min(b.notitie) FROM note_bodies b WHERE b.id = owned.n) AS note,
           coalesce((SELECT min(e.contact_id) FROM editors e
                     WHERE lower(rtrim(e.opc)) = lower(rtrim(owned.opc)) AND owned.opc <> ''), 1) AS contact_id,
           CASE WHEN mutd = DATE '1970-01-01' THEN bdat ELSE mutd END AS modified_date,
           CAST(NULL AS VARCHAR) AS subject, 0 AS privacy, n, bdat, mutd, bestnummer
    FROM owned
),
notes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY bestnummer) AS rn FROM numbered
    ) WHERE rn = 1
)
"""

BUILD_NOTES_SQL = _OWNED_NOTES_SQL + """
SELECT id, entity_table, entity_id, note, contact_id, modified_date, subject, privacy FROM notes
"""

BUILD_NOTE_LOG_SQL = _OWNED_NOTES_SQL + """
SELECT 'contact' AS entity_table, entity_id, 'note,' || CAST(n AS VARCHAR) AS data, contact_id AS modified_id,
       bdat AS modified_date
FROM notes
UNION ALL
SELECT 'contact', entity_id, 'note,' || CAST(n AS VARCHAR), contact_id, mutd
FROM notes
WHERE mutd IS NOT NULL AND mutd <> DATE '1970-01-01'
"""

ORPHAN_NOTES_SQL = """
SELECT bestnummer, sleutel, reason FROM (
    SELECT bestnummer, sleutel,
           CASE WHEN sleutel IS NULL OR NOT starts_with(lower(sleutel), 'ass') THEN 'not_contact'
                WHEN NOT regexp_full_match(substr(sleutel, 4), '[0-9]+')
                     OR TRY_CAST(substr(sleutel, 4) AS BIGINT) NOT IN (SELECT id FROM crm_contact_ids)
                     THEN 'unknown_contact'
                WHEN NOT EXISTS (SELECT 1 FROM note_bodies b
                                 WHERE b.id = TRY_CAST(bestnummer AS BIGINT) AND b.notitie <> '') THEN 'no_body'
           END AS reason
    FROM (SELECT DISTINCT bestnummer, sleutel FROM note_headers)
) WHERE reason IS NOT NULL
"""


class HistoryStages(ContactStages):
    """Contact stages plus the CRM-side results that depend on them."""

    @cached_property
    def note_bodies(self) -> DataFrame:
        return nt.ingest_notes(self.tables.note_files)

    @cached_property
    def prepared_ids(self) -> DataFrame:
        """Every id the migration prepares, with the organisation flag of legacy ids."""
        legacy = self.organisation_ids.select(F.col("contact_id").alias("id"), "is_org")
        extra = self.surrogates.select(F.col("contact_id").alias("id"), F.lit(False).alias("is_org"))
        seeds = self.editors.select(F.col("contact_id").alias("id"), F.lit(False).alias("is_org"))
        return legacy.unionByName(extra).unionByName(seeds).groupBy("id").agg(F.max("is_org").alias("is_org"))

    @cached_property
    def crm_reloaded(self) -> DataFrame:
        return hi.reload_contact_range(self.tables.crm_contacts, self.prepared_ids)

    @cached_property
    def notes(self) -> DataFrame:
        return hi.build_notes(self.tables.note_headers, self.note_bodies, self.crm_reloaded, self.editors)

    @cached_property
    def log_sources(self) -> DataFrame:
        return hi.contact_log_sources(self.latest_dates, self.surrogates)

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return hi.build_bank_accounts(self.bank_slots, self.latest_dates)

    @cached_property
    def crm_dated(self) -> DataFrame:
        """The next contact snapshot: the reloaded contacts with their dates."""
        return hi.upsert_contact_dates(self.crm_reloaded, self.log_sources)

    @cached_property
    def crm_log(self) -> DataFrame:
        """The next change log: the current one without the legacy range, then the changes of contacts and notes."""
        log = hi.purge_log_range(self.tables.crm_log)
        for part in (hi.log_rows(self.log_sources), hi.build_note_log(self.notes)):
            log = log.unionByName(part.withColumn("modified_date", F.col("modified_date").cast("timestamp_ntz")))
        return log


def ingest_notes(spark: SparkSession, source: str) -> DataFrame:
    """One decoded note body per note number, zip archives included."""
    return HistoryStages(spark, source).note_bodies


def build_notes(spark: SparkSession, source: str) -> DataFrame:
    return HistoryStages(spark, source).notes.select(*hi.NOTE_COLUMNS)


def build_note_log(spark: SparkSession, source: str) -> DataFrame:
    return hi.build_note_log(HistoryStages(spark, source).notes)


def orphan_notes_report(spark: SparkSession, source: str) -> DataFrame:
    s = HistoryStages(spark, source)
    return hi.orphan_notes(s.tables.note_headers, nt.notes_with_text(s.tables.note_files), s.crm_reloaded)


def build_contact_log(spark: SparkSession, source: str) -> DataFrame:
    return hi.log_rows(HistoryStages(spark, source).log_sources)


def build_bank_accounts(spark: SparkSession, source: str) -> DataFrame:
    return HistoryStages(spark, source).bank_accounts.drop("_iban")


def build_bank_references(spark: SparkSession, source: str) -> DataFrame:
    return hi.build_bank_references(HistoryStages(spark, source).bank_accounts)


def insert_missing_contacts(spark: SparkSession, source: str) -> DataFrame:
    s = HistoryStages(spark, source)
    rows = hi.crm_contact_rows(s.organisation_ids.select(F.col("contact_id").alias("id"), "is_org"))
    return hi.insert_missing(s.tables.crm_contacts, rows, ["id"])


def reload_crm_contacts(spark: SparkSession, source: str) -> DataFrame:
    return HistoryStages(spark, source).crm_reloaded


def account_for_income(spark: SparkSession, source: str) -> DataFrame:
    """Account for every journal line: credited to a CRM contact, without one, or left out, by year and account.

    The lines whose contact the CRM would refuse are published as `income_without_contact` for repair.
    """
    s = HistoryStages(spark, source)
    totals, missing = ledger.income_outcomes(s.tables.journal_lines, stored(s.crm_reloaded.select("id").distinct(), "crm-ids"))
    publish(missing, "income_without_contact")
    return totals


def purge_log_range(spark: SparkSession, source: str) -> DataFrame:
    return hi.purge_log_range(HistoryStages(spark, source).tables.crm_log)


def upsert_contact_dates(spark: SparkSession, source: str) -> DataFrame:
    s = HistoryStages(spark, source)
    return hi.upsert_contact_dates(s.tables.crm_contacts, s.log_sources)


def preview_crm_reload(spark: SparkSession, source: str) -> DataFrame:
    """Every CRM contact that a reload with its date update would add, change or remove."""
    s = HistoryStages(spark, source)
    return hi.contact_changes(s.tables.crm_contacts, s.crm_dated)


def rebuild_crm_log(spark: SparkSession, source: str) -> DataFrame:
    """Write the next CRM change log as a new snapshot in the shared folder, and return it."""
    return stored(HistoryStages(spark, source).crm_log, "crm-log")


def stage_contact_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Address owner, packed e-mail list and flag set per contact, as (contact_id, feed, value)."""
    return stage_contact_feeds_from(HistoryStages(spark, source))


def stage_contact_feeds_from(s: ContactStages) -> DataFrame:
    feeds = F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(value).alias("value")) for feed, value in FEEDS.items()])
    return _feed_values(s).select("contact_id", F.inline(feeds))


def write_contact_feed(spark: SparkSession, source: str, feed: str, snapshots: str, version: str) -> str:
    """Write the next snapshot of one feed alone, as (contact_id, value), and return its path; the importer reads the latest."""
    values = _feed_values(HistoryStages(spark, source))
    return write_snapshot(values.select("contact_id", F.col(FEEDS[feed]).alias("value")), snapshots, version)


def _feed_values(s: ContactStages) -> DataFrame:
    """One row per contact with the value of every feed."""
    legacy = (
        s.latest.select("contact_id", "cod")
        .join(s.households.select("contact_id", "address_owner"), "contact_id", "left")
        .join(s.emails.select("contact_id", "emails"), "contact_id", "left")
        .select("contact_id", F.col("address_owner").cast("string").alias("owner"), "emails", F.col("cod").alias("flags"))
    )
    extras = s.surrogates.select(
        "contact_id",
        F.col("parent_id").cast("string").alias("owner"),
        F.when(F.col("key_type") == EMAIL, F.concat(F.col("value"), F.lit(",,"))).otherwise(F.lit(",")).alias("emails"),
        F.col("cod").alias("flags"),
    )
    seeds = (
        s.editors.select("contact_id").distinct()
        .join(s.selected.select("contact_id"), "contact_id", "left_anti")
        .select("contact_id", F.lit(None).cast("string").alias("owner"), F.lit(",").alias("emails"), F.lit(None).cast("string").alias("flags"))
    )
    return legacy.unionByName(extras).unionByName(seeds)
