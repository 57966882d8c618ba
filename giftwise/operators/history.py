"""CRM snapshots: contact rows, dates, change log, notes, bank accounts.

Each function takes the current target table and/or prepared contact data
and returns the next snapshot of a CRM table. Snapshots are written to a new
location by the caller (see `giftwise.sources.tables.write_snapshot`), never
over the table being read, so every step can be rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.text import CONTACT_ID_HIGH, CONTACT_ID_LOW, UNKNOWN_DATE, all_digits, is_known_date, nonempty
from giftwise.operators.channels import bank_slot_rows
from giftwise.operators.contacts import resolve_editor

CONTACT_TABLE = "contact"
NOTE_TABLE = "note"
IBAN_REFERENCE_TYPE = 872
NOTE_OWNER_PREFIX = "ass"
NOTE_ID_PREFIX = "2"
NOTE_NUMBER_DIGITS = 4
INDIVIDUAL = "Individual"
ORGANIZATION = "Organization"


def _outside(c: Column, lo: int, hi: int) -> Column:
    return c.isNull() | ~c.between(lo, hi)


def log_rows(sources: DataFrame, table: str = CONTACT_TABLE) -> DataFrame:
    """Change-log rows from (id, created, modified, editor): one per known date."""
    events = F.array(F.col("created"), F.col("modified"))
    return (
        sources.select("id", "editor", F.explode(events).alias("modified_date"))
        .filter(is_known_date("modified_date"))
        .select(
            F.lit(table).alias("entity_table"),
            F.col("id").alias("entity_id"),
            F.concat(F.lit(f"{table},"), F.col("id").cast("string")).alias("data"),
            F.col("editor").alias("modified_id"),
            "modified_date",
        )
    )


def contact_log_sources(latest_dates: DataFrame, surrogates: DataFrame) -> DataFrame:
    """(id, created, modified, editor) for legacy contacts and extra contacts.

    Extra contacts take their parent's created date, raw modified date and editor.
    """
    legacy = latest_dates.select(
        F.col("contact_id").alias("id"), "created", "modified", F.col("editor_id").alias("editor")
    )
    parents = latest_dates.select(
        F.col("contact_id").alias("parent_id"), F.col("created").alias("_pc"), F.col("raw_modified").alias("_pm"),
        F.col("editor_id").alias("_pe"),
    )
    extra = surrogates.select(F.col("contact_id").alias("id"), "parent_id").join(parents, "parent_id", "inner").select(
        "id", F.col("_pc").alias("created"), F.col("_pm").alias("modified"), F.col("_pe").alias("editor")
    )
    return legacy.unionByName(extra)


def build_bank_accounts(bank_slots: DataFrame, latest_dates: DataFrame) -> DataFrame:
    """One CRM bank account per filled IBAN slot; id = contact id * 10 + slot."""
    rows = bank_slot_rows(bank_slots)
    dated = rows.join(latest_dates.select("contact_id", "created", "modified"), "contact_id", "left")
    parsed = F.when(nonempty("bic"), F.to_json(F.struct(F.col("bic").alias("BIC")))).otherwise(F.lit("{}"))
    return dated.select(
        (F.col("contact_id") * 10 + F.col("slot")).cast("bigint").alias("id"),
        F.col("created").alias("created_date"),
        F.col("modified").alias("modified_date"),
        F.lit("{}").alias("data_raw"),
        parsed.alias("data_parsed"),
        "contact_id",
        F.col("iban").alias("_iban"),
    )


def build_bank_references(accounts: DataFrame) -> DataFrame:
    """The IBAN of every bank account as an account reference of type IBAN."""
    return accounts.select(
        F.col("_iban").alias("reference"),
        F.lit(IBAN_REFERENCE_TYPE).alias("reference_type_id"),
        F.col("id").alias("ba_id"),
    )


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key the target does not hold yet, appended to the target. Idempotent."""
    missing = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(missing.select(*target.columns))


def crm_contact_rows(ids: DataFrame) -> DataFrame:
    """CRM contact rows (no dates) from (id, is_org)."""
    return ids.select(
        F.col("id"),
        F.when(F.coalesce(F.col("is_org"), F.lit(False)), F.lit(ORGANIZATION)).otherwise(F.lit(INDIVIDUAL)).alias("contact_type"),
        F.lit(None).cast("date").alias("created_date"),
        F.lit(None).cast("date").alias("modified_date"),
    )


def reload_contact_range(target: DataFrame, prepared: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """Rows outside lo..hi stay; the range is replaced by the prepared (id, is_org) rows in it."""
    kept = target.filter(_outside(F.col("id"), lo, hi))
    fresh = crm_contact_rows(prepared.filter(F.col("id").between(lo, hi)))
    return kept.unionByName(fresh)


def purge_log_range(log: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """Log rows whose entity id is NULL or outside lo..hi, whatever their entity table."""
    return log.filter(_outside(F.col("entity_id"), lo, hi))


def upsert_contact_dates(target: DataFrame, sources: DataFrame) -> DataFrame:
    """Known (created, modified) pairs update existing ids and insert missing ones."""
    counting = sources.filter(is_known_date("created") & is_known_date("modified")).select(
        F.col("id").alias("_sid"), F.col("created").alias("_sc"), F.col("modified").alias("_sm")
    )
    merged = target.join(counting, target["id"] == counting["_sid"], "full_outer")
    matched = F.col("_sid").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), F.col("_sid")).alias("id"),
        "contact_type",
        F.when(matched, F.col("_sc")).otherwise(F.col("created_date")).alias("created_date"),
        F.when(matched, F.col("_sm")).otherwise(F.col("modified_date")).alias("modified_date"),
    )


def contact_changes(current: DataFrame, following: DataFrame) -> DataFrame:
    """Every id that the following contact snapshot adds, changes or removes, with its old and new values."""
    values = {"type": "contact_type", "created_date": "created_date", "modified_date": "modified_date"}
    side = lambda df, name: df.select(F.col("id").alias(f"{name}_id"), *[F.col(c).alias(f"{name}_{v}") for v, c in values.items()])
    both = side(current, "old").join(side(following, "new"), F.col("old_id") == F.col("new_id"), "full_outer")
    same = F.lit(True)
    for v in values:
        same &= F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    change = F.when(F.col("new_id").isNull(), "removed").when(F.col("old_id").isNull(), "added").when(~same, "changed")
    return both.select(
        F.coalesce("old_id", "new_id").alias("id"), change.alias("change"), *[f"{name}_{v}" for v in values for name in ("old", "new")]
    ).filter(F.col("change").isNotNull())


# ---------------------------------------------------------------- notes


def note_owner(sleutel: Column) -> Column:
    """Contact id of an owner key `ass<digits>`, case of the prefix ignored; else NULL."""
    rest = F.substring(sleutel, len(NOTE_OWNER_PREFIX) + 1, 1 << 30)
    return F.when(
        F.lower(sleutel).startswith(NOTE_OWNER_PREFIX) & all_digits(rest), rest.try_cast("bigint")
    )


def note_id(n: Column) -> Column:
    """'2' followed by the note number padded with zeros to at least four digits."""
    text = n.cast("string")
    padded = F.when(F.length(text) >= NOTE_NUMBER_DIGITS, text).otherwise(F.lpad(text, NOTE_NUMBER_DIGITS, "0"))
    return F.concat(F.lit(NOTE_ID_PREFIX), padded).try_cast("bigint")


def build_notes(headers: DataFrame, bodies: DataFrame, crm_ids: DataFrame, editors: DataFrame) -> DataFrame:
    """CRM notes for headers owned by existing contacts; one row per note id.

    Keeps the header's number and dates (`_n`, `_bdat`, `_mutd`) for the note log.
    One header is chosen per id before the bodies, which are long, are joined.
    """
    owned = (
        headers.dropDuplicates()
        .select("*", note_owner(F.col("sleutel")).alias("entity_id"), F.col("bestnummer").try_cast("bigint").alias("_n"))
        .join(crm_ids.select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
    )
    edited = resolve_editor(owned, editors, opc="opc", out="contact_id")
    modified = F.when(F.col("mutd") == F.lit(UNKNOWN_DATE).cast("date"), F.col("bdat")).otherwise(F.col("mutd"))
    header = F.struct(
        "bestnummer", "entity_id", "contact_id", modified.alias("modified_date"), "_n",
        F.col("bdat").alias("_bdat"), F.col("mutd").alias("_mutd"),
    )
    chosen = edited.groupBy(note_id(F.col("_n")).alias("id")).agg(F.min(header).alias("_h")).select("id", "_h.*")
    texts = bodies.select(F.col("id").alias("_n"), F.col("notitie").alias("note"))
    return chosen.join(texts, "_n", "left").select(
        "id", F.lit(CONTACT_TABLE).alias("entity_table"), "entity_id", "note", "contact_id", "modified_date",
        F.lit(None).cast("string").alias("subject"), F.lit(0).alias("privacy"), "_n", "_bdat", "_mutd",
    )


NOTE_COLUMNS = ["id", "entity_table", "entity_id", "note", "contact_id", "modified_date", "subject", "privacy"]


def build_note_log(notes: DataFrame) -> DataFrame:
    """Per note: a 'created' row always (even for unknown dates) and a 'modified' row when known."""
    events = F.array(
        F.struct(F.col("_bdat").alias("d"), F.lit(True).alias("keep")),
        F.struct(F.col("_mutd").alias("d"), is_known_date("_mutd").alias("keep")),
    )
    return (
        notes.select("entity_id", "_n", "contact_id", F.explode(events).alias("_e"))
        .filter(F.col("_e.keep"))
        .select(
            F.lit(CONTACT_TABLE).alias("entity_table"),
            "entity_id",
            F.concat(F.lit(f"{NOTE_TABLE},"), F.col("_n").cast("string")).alias("data"),
            F.col("contact_id").alias("modified_id"),
            F.col("_e.d").alias("modified_date"),
        )
    )


def orphan_notes(headers: DataFrame, with_text: DataFrame, crm_ids: DataFrame) -> DataFrame:
    """Note headers that are not migrated, or migrated without a body, with the reason.

    with_text: (id, has_text) of each note body.
    """
    h = headers.dropDuplicates(["bestnummer"]).select(
        "bestnummer", "sleutel", note_owner(F.col("sleutel")).alias("_owner"),
        F.col("bestnummer").try_cast("bigint").alias("_n"),
    )
    known = crm_ids.select(F.col("id").alias("_owner"), F.lit(True).alias("_known"))
    with_owner = h.join(known, "_owner", "left")
    with_body = with_owner.join(with_text.select(F.col("id").alias("_n"), "has_text"), "_n", "left")
    is_assoc = F.coalesce(F.lower(F.col("sleutel")).startswith(NOTE_OWNER_PREFIX), F.lit(False))
    reason = (
        F.when(~is_assoc, F.lit("not_contact"))
        .when(F.col("_known").isNull(), F.lit("unknown_contact"))
        .when(~F.coalesce(F.col("has_text"), F.lit(False)), F.lit("no_body"))
    )
    return with_body.select("bestnummer", "sleutel", reason.alias("reason")).filter(F.col("reason").isNotNull())
