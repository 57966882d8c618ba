"""Phones, e-mail addresses and bank accounts stored as contact key values.

The legacy system keeps every phone, e-mail address and bank account as a
(contact, key type, slot) row with a packed value. These operators parse the
rows, decide which belong to the contact itself, and attach them per slot.

The legacy scripts joined the key table once per slot. Here each attachment
is one aggregation per (contact, slot), one per contact, and one left join
back to the contacts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.text import CONTACT_ID_HIGH, CONTACT_ID_LOW, ci, contact_number, field, is_true, nonempty
from giftwise.operators.contacts import full_identity_key, identity_key

PHONE = "TN"
EMAIL = "EA"
BANK = "IB"
PHONE_DELIMITER = " " * 9  # search digits, nine spaces, the phone as typed
OWNER_DELIMITER = "/"  # title/first name/prefix/surname
PHONE_SLOTS = 6
EMAIL_SLOTS = 6
BANK_SLOTS = 5


def _keys_in_range(keys: DataFrame, kinds: list[str], lo: int, hi: int) -> DataFrame:
    kind = ci("sleutelcd")
    return keys.withColumn("contact_id", contact_number("relatienr")).filter(
        kind.isin(*[k.lower() for k in kinds]) & (F.col("generiek") == 0) & F.col("contact_id").between(lo, hi)
    )


def parse_channels(keys: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """Non-generic phone and e-mail rows of in-range contacts, parsed; repeats stay.

    Keeps `informatie` for the ownership tests of the attach operators.
    """
    rows = _keys_in_range(keys, [PHONE, EMAIL], lo, hi)
    is_phone = ci("sleutelcd") == PHONE.lower()
    return rows.select(
        "contact_id",
        F.when(is_phone, F.lit(PHONE)).otherwise(F.lit(EMAIL)).alias("key_type"),
        F.col("volgnummer").alias("slot"),
        "codebalk",
        field("informatie", OWNER_DELIMITER, 1).alias("owner_title"),
        field("informatie", OWNER_DELIMITER, 2).alias("owner_first"),
        field("informatie", OWNER_DELIMITER, 3).alias("owner_prefix"),
        field("informatie", OWNER_DELIMITER, 4).alias("owner_surname"),
        F.when(is_phone, F.ltrim(field("sleutelwrd", PHONE_DELIMITER, 2))).otherwise(F.lit("")).alias("phone"),
        F.when(is_phone, F.lit("")).otherwise(F.col("sleutelwrd")).alias("email"),
        "informatie",
    )


def parse_bank_details(keys: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """Non-generic bank rows: IBAN = field 1, BIC = field 18 on single spaces; holder;city."""
    rows = _keys_in_range(keys, [BANK], lo, hi)
    return rows.select(
        "contact_id",
        F.col("volgnummer").alias("slot"),
        field("sleutelwrd", " ", 1).alias("iban"),
        field("sleutelwrd", " ", 18).alias("bic"),
        F.rtrim(field("informatie", ";", 1)).alias("holder"),
        field("informatie", ";", 2).alias("city"),
    )


def _pack(values: Column) -> Column:
    """'a,b,,' for values a and b, ',' for none."""
    return F.when(F.size(values) == 0, F.lit(",")).otherwise(F.concat(F.array_join(values, ","), F.lit(",,")))


def _attach_own(
    contacts: DataFrame,
    candidates: DataFrame,
    own: Column,
    value: str,
    slots: int,
    packed: str,
    prefix: str,
) -> DataFrame:
    """Pack each contact's own values of slots 1..n in slot order, gaps closed.

    `contacts` has one row per contact id with the name fields the ownership
    test reads. Candidates are first reduced to one row per distinct
    ownership input, so repeated key rows are combined before the shuffle.
    """
    reduced = candidates.groupBy(
        "contact_id", "slot", "_info", "_first", "_is_tel"
    ).agg(F.min(value).alias("_value"))
    named = contacts.select(
        "contact_id",
        ci(full_identity_key()).alias("_full_key"),
        ci(identity_key()).alias("_key"),
        ci("voornaam").alias("_voornaam"),
    )
    owned = reduced.join(named, "contact_id", "inner").filter(is_true(own))
    per_slot = owned.groupBy("contact_id", "slot").agg(F.min("_value").alias("_value"))
    packed_rows = per_slot.groupBy("contact_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "_value"))).alias("_slots")
    ).select("contact_id", F.transform("_slots", lambda s: s["_value"]).alias("_values"))
    attached = contacts.select("contact_id").join(packed_rows, "contact_id", "left")
    values = F.coalesce(F.col("_values"), F.array().cast("array<string>"))
    return attached.select(
        "contact_id",
        _pack(values).alias(packed),
        *[F.coalesce(F.try_element_at(values, F.lit(i)), F.lit("")).alias(f"{prefix}_{i}") for i in range(1, slots + 1)],
    )


def _candidate_columns(channels: DataFrame) -> DataFrame:
    return channels.withColumns(
        {
            "_info": ci("informatie"),
            "_first": ci("owner_first"),
            "_is_tel": ci("codebalk") == "tel",
        }
    )


def attach_phones(latest: DataFrame, channels: DataFrame, slots: int = PHONE_SLOTS) -> DataFrame:
    """Own phones: not a fax, and a plain phone, no named owner, the contact's full name or first name."""
    candidates = _candidate_columns(
        channels.filter(
            (F.col("key_type") == PHONE)
            & F.col("slot").between(1, slots)
            & F.col("codebalk").isNotNull()
            & (ci("codebalk") != "fax")
        )
    )
    own = (
        F.col("_is_tel")
        | F.col("_info").isin("", "///")
        | (F.col("_info") == F.col("_full_key"))
        | (F.col("_first") == F.col("_voornaam"))
    )
    return _attach_own(latest, candidates, own, "phone", slots, "phones", "phone")


def attach_emails(latest: DataFrame, channels: DataFrame, slots: int = EMAIL_SLOTS) -> DataFrame:
    """Own e-mail addresses: no named owner, the contact's identity key or first name."""
    candidates = _candidate_columns(
        channels.filter((F.col("key_type") == EMAIL) & F.col("slot").between(1, slots))
    )
    own = (
        F.col("_info").isin("", "///")
        | (F.col("_info") == F.col("_key"))
        | (F.col("_first") == F.col("_voornaam"))
    )
    return _attach_own(latest, candidates, own, "email", slots, "emails", "email")


BANK_FIELDS = ["iban", "bic", "holder", "city"]


def attach_bank_slots(contact_ids: DataFrame, banks: DataFrame, slots: int = BANK_SLOTS) -> DataFrame:
    """Bank accounts per slot 1..n, each in its own slot position; gaps stay NULL."""
    per_slot = (
        banks.filter(F.col("slot").between(1, slots))
        .groupBy("contact_id", "slot")
        .agg(F.min(F.struct(*BANK_FIELDS)).alias("_a"))
    )
    wide = per_slot.groupBy("contact_id").agg(
        *[F.max(F.when(F.col("slot") == k, F.col("_a"))).alias(f"_s{k}") for k in range(1, slots + 1)]
    )
    attached = contact_ids.select("contact_id").join(wide, "contact_id", "left")
    return attached.select(
        "contact_id",
        *[F.col(f"_s{k}.{f}").alias(f"{f}_{k}") for k in range(1, slots + 1) for f in BANK_FIELDS],
    )


def bank_slot_rows(slots_wide: DataFrame, slots: int = BANK_SLOTS) -> DataFrame:
    """Unpivot the filled IBAN slots: one row per (contact, slot) with a non-empty IBAN."""
    items = F.array(
        *[
            F.struct(F.lit(k).alias("slot"), F.col(f"iban_{k}").alias("iban"), F.col(f"bic_{k}").alias("bic"))
            for k in range(1, slots + 1)
        ]
    )
    return (
        slots_wide.select("contact_id", F.inline(items))
        .filter(nonempty("iban"))
    )


PLAIN_PHONE_TYPE = 1
MOBILE_PHONE_TYPE = 2


def phone_table(channels: DataFrame) -> DataFrame:
    """One CRM phone row per phone key row (repeats stay): mobile or plain type."""
    return channels.filter(F.col("key_type") == PHONE).select(
        "contact_id",
        "slot",
        "phone",
        F.when(ci("codebalk") == "mob", F.lit(MOBILE_PHONE_TYPE)).otherwise(F.lit(PLAIN_PHONE_TYPE)).alias("phone_type_id"),
    )


def mark_primary_phones(phones: DataFrame, type_id: int = PLAIN_PHONE_TYPE) -> DataFrame:
    """Every phone of the given type becomes primary, however many a contact has."""
    return phones.withColumn("is_primary", F.when(F.col("phone_type_id") == type_id, 1).otherwise(0))
