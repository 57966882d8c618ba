"""Households and extra contacts.

A household member points to the head living at the same postcode and
address. Phones and e-mail addresses that belong to someone else (a partner,
a child) become new contacts with dense ids after the highest id in use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.ids import dense_numbering
from giftwise.functions.text import ci, is_true
from giftwise.operators.channels import EMAIL, PHONE
from giftwise.operators.contacts import ORIGIN, ORIGIN_EXTRA, address_line, identity_key

MEMBER_FLAG = "SYH"
HEAD_FLAGS = ["SYM", "SY1", "SSE", "SYE"]
SUPPRESS_ADDRESS_FLAG = "OPA"
# First name the legacy system uses to mark a contact that must not become a household head.
NOT_A_HEAD_MARKER = "geenSYHhoofdadres"
EXTRA_FLAG = "AGP"  # added to the flag set of every derived extra contact


def _has(flag: str) -> Column:
    return is_true(F.lower(F.col("cod")).contains(flag.lower()))


def is_member() -> Column:
    return _has(MEMBER_FLAG) & ~_has(SUPPRESS_ADDRESS_FLAG)


def is_head() -> Column:
    any_head = None
    for f in HEAD_FLAGS:
        any_head = _has(f) if any_head is None else (any_head | _has(f))
    first = F.col("voornaam")
    return any_head & ~_has(MEMBER_FLAG) & first.isNotNull() & (first != NOT_A_HEAD_MARKER)


def link_households(latest: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """address_owner = lowest head at the member's postcode and address line; head_count = heads there.

    `carry` names columns of the contacts to keep beside these.

    Heads are aggregated per address before the join, so the joined side has
    one row per address. Only members with a non-blank address take part in
    the join; everyone else skips it, so missing keys never pile up in one
    partition.
    """
    with_keys = latest.withColumns(
        {
            "_pos": ci("pos"),
            "_addr": ci(address_line()),
            "_member": is_member(),
        }
    )
    linkable = (F.col("_pos") != "") & (F.col("_addr") != "")
    heads = (
        with_keys.filter(is_head() & linkable)
        .groupBy("_pos", "_addr")
        .agg(F.min("contact_id").alias("address_owner"), F.count(F.lit(1)).cast("int").alias("head_count"))
    )
    members = with_keys.filter(F.col("_member") & is_true(linkable))
    others = with_keys.filter(~(F.col("_member") & is_true(linkable)))
    linked = members.join(heads, ["_pos", "_addr"], "left").withColumn(
        "head_count", F.coalesce(F.col("head_count"), F.lit(0))
    )
    unlinked = others.withColumns(
        {"address_owner": F.lit(None).cast("bigint"), "head_count": F.lit(0)}
    )
    out = linked.unionByName(unlinked.select(*linked.columns))
    return out.select(
        "contact_id",
        "address_owner",
        "head_count",
        F.when(F.col("_member"), F.lit(ORIGIN_EXTRA)).otherwise(F.lit(ORIGIN)).alias("origin"),
        F.when(F.col("voornaam") == NOT_A_HEAD_MARKER, F.lit("")).otherwise(F.col("voornaam")).alias("first_name"),
        *carry,
    )


def households(links: DataFrame) -> DataFrame:
    """One row per head: members pointing to it and how many of them see two or more heads."""
    return (
        links.filter(F.col("address_owner").isNotNull())
        .groupBy(F.col("address_owner").alias("head_id"))
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count(F.when(F.col("head_count") > 1, 1)).alias("shared_heads"),
        )
    )


def derive_extra_contacts(latest: DataFrame, channels: DataFrame) -> DataFrame:
    """A new person per e-mail or mobile number of a contact that names another owner.

    The channel's owner must not be blank, '///' or the parent's identity key,
    and its first name must differ from the parent's (NULL never differs).
    Name parts come from the channel; a missing surname is taken from the
    parent: whole for title 'Mw.', else the part before the first '-'.
    """
    kinds = (F.col("key_type") == EMAIL) | ((F.col("key_type") == PHONE) & (ci("codebalk") == "mob"))
    cand = channels.filter(kinds & F.col("informatie").isNotNull() & ~ci("informatie").isin("", "///"))
    parents = latest.select(
        F.col("contact_id").alias("parent_id"),
        ci(identity_key()).alias("_parent_key"),
        F.col("voornaam").alias("_parent_first"),
        F.col("hisn").alias("_parent_prefix"),
        F.col("na1").alias("_parent_surname"),
        F.col("cod").alias("_parent_cod"),
        F.col("mutd").alias("_parent_mutd"),
    )
    joined = cand.join(parents, cand["contact_id"] == parents["parent_id"], "inner").filter(
        (ci("informatie") != F.col("_parent_key")) & (ci("owner_first") != ci("_parent_first"))
    )
    own_surname = F.col("owner_surname") != ""
    return joined.select(
        "parent_id",
        "key_type",
        "slot",
        F.when(F.col("key_type") == EMAIL, F.col("email")).otherwise(F.col("phone")).alias("value"),
        F.col("owner_title").alias("title"),
        F.col("owner_first").alias("initials"),
        F.when(own_surname, F.col("owner_prefix")).otherwise(F.col("_parent_prefix")).alias("prefix"),
        F.when(own_surname, F.col("owner_surname"))
        .when(ci("owner_title") == "mw.", F.col("_parent_surname"))
        .otherwise(F.substring_index("_parent_surname", "-", 1))
        .alias("surname"),
        F.concat(F.col("_parent_cod"), F.lit(EXTRA_FLAG)).alias("cod"),
        F.col("_parent_mutd").alias("modified_date"),
    )


EXTRA_ORDER = ["parent_id", "key_type", "slot", "value", "title", "initials", "prefix", "surname"]


def assign_surrogate_ids(extras: DataFrame, highest_id: int | Column) -> DataFrame:
    """Dense contact ids highest_id + 1, + 2, ... in the order of EXTRA_ORDER (NULL first)."""
    return dense_numbering(extras, [F.col(c).asc_nulls_first() for c in EXTRA_ORDER], name="contact_id", start=highest_id)
