"""Legacy contacts: selection, projection and cleansing.

Every function maps a contacts DataFrame to a DataFrame. Rules that came from
SQL compare text case-insensitively and ignore trailing spaces (`ci`); flag
sets are searched by substring, case ignored, because the legacy system
joined three-letter codes without a separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.text import (
    CONTACT_ID_HIGH,
    CONTACT_ID_LOW,
    UNKNOWN_DATE,
    all_digits,
    ci,
    ci_contains,
    contact_number,
    is_known_date,
    is_true,
)

RELATION_COLUMNS = [
    "relatienr", "tit", "na2", "hisn", "na1", "voornaam", "tav", "inforegel", "ad1", "huisnr",
    "pos", "pla", "lan", "cod", "bdat", "mutd", "opc",
]

# Legacy titles rewritten to their standard form, keyed case-insensitively.
TITLE_REWRITES = {
    "stg.": "Stichting",
    "red.": "Redactie",
    "ver.": "Vereniging",
    "diaconie": "",
    "diakonie": "",
    "dhr./mw.": "Dhr./Mw.",
    "dhr./mw": "Dhr./Mw.",
}

# Flag codes.
ORGANISATION_FLAG = "TGN"
SUPPRESS_ADDRESS_FLAG = "OPA"
DEACONRY_FLAG = "KDI"
CHURCH_COUNCIL_FLAG = "KOR"
CHURCH_COUNCIL_EXCLUDED = "WAKORD"
SECRETARIAT_FLAGS = ["K05", "K08", "K09", "K12", "K13", "K14", "K15", "K22"]
DEACONRY_SUFFIX = " (diaconie)"
SECRETARIAT_SUFFIX = " (secretariaat)"
SCRIBE_SUFFIX = " (scriba)"

ORIGIN = "legacy"
ORIGIN_EXTRA = "legacy extra"


def select_contacts(raw: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """Rows whose contact number is all digits (spaces around ignored) and in lo..hi.

    Adds `contact_id`; repeated rows and repeated keys stay.
    """
    return raw.select(contact_number("relatienr").alias("contact_id"), *raw.columns).filter(
        F.col("contact_id").between(lo, hi)
    )


def quarantine_reason(lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> Column:
    key = F.trim(F.col("relatienr"))
    value = contact_number("relatienr")
    return (
        F.when(key.isNull() | (key == ""), "blank")
        .when(~all_digits(key), "not_numeric")
        .when(value.isNull() | ~value.between(lo, hi), "out_of_range")
    )


def quarantine_contacts(raw: DataFrame, lo: int = CONTACT_ID_LOW, hi: int = CONTACT_ID_HIGH) -> DataFrame:
    """The rows select_contacts drops, with all their columns and the reason."""
    return raw.withColumn("reason", quarantine_reason(lo, hi)).filter(F.col("reason").isNotNull())


def latest_rows(selected: DataFrame) -> DataFrame:
    """One row per contact id: greatest modified date (NULL lowest), then smallest in column order.

    Computed as a min over a struct, so Spark aggregates partially before the
    shuffle and a contact with very many rows never reaches one task whole.
    """
    order = F.struct(
        F.col("mutd").isNull().alias("_no_date"),
        (-F.unix_date("mutd")).alias("_newest"),
        *[F.col(c) for c in RELATION_COLUMNS],
    )
    return selected.groupBy("contact_id").agg(F.min(order).alias("_r")).select(
        "contact_id", *[F.col(f"_r.{c}").alias(c) for c in RELATION_COLUMNS]
    )


def identity_key() -> Column:
    """title/initials/prefix/surname; a NULL part is skipped with its separator."""
    return F.concat_ws("/", "tit", "na2", "hisn", "na1")


def full_identity_key() -> Column:
    """title/initials/prefix/surname; NULL if any part is NULL."""
    return F.concat(F.col("tit"), F.lit("/"), F.col("na2"), F.lit("/"), F.col("hisn"), F.lit("/"), F.col("na1"))


def project_contacts(selected: DataFrame, origin: str = ORIGIN) -> DataFrame:
    return selected.select(
        "contact_id",
        F.lit(origin).alias("origin"),
        F.lit("person").alias("contact_type"),
        F.lit(None).cast("bigint").alias("address_owner"),
        identity_key().alias("identity_key"),
    )


def address_line(street: str | Column = "ad1", number: str | Column = "huisnr") -> Column:
    """Street and house number as one line.

    An all-digit or empty number follows the street after a space. Otherwise
    the leading digits and the rest are separated by a space, and the rest
    loses '/' and then '-' from both ends. A NULL street is left out with its
    space; a NULL number gives the street alone.
    """
    s = F.col(street) if isinstance(street, str) else street
    n = F.col(number) if isinstance(number, str) else number
    digits = F.regexp_extract(n, r"\A([0-9]*)", 1)
    rest = F.regexp_extract(n, r"(?s)\A[0-9]*(.*)\z", 1)
    cleaned = F.btrim(F.btrim(rest, F.lit("/")), F.lit("-"))
    return (
        F.when(n.isNull(), s)
        .when(n.rlike(r"\A[0-9]*\z"), F.concat_ws(" ", s, n))
        .otherwise(F.concat_ws(" ", s, digits, cleaned))
    )


def resolved_modified_date() -> Column:
    """The modified date, with the unknown-date sentinel replaced by the created date."""
    return F.when(F.col("mutd") == F.lit(UNKNOWN_DATE).cast("date"), F.col("bdat")).otherwise(F.col("mutd"))


def repair_initials(df: DataFrame) -> DataFrame:
    """A first name typed into the initials moves to the first name; its first letter stays as initial.

    Both new values are computed from the old initials in one projection.
    """
    na2 = F.col("na2")
    first = F.col("voornaam")
    cond = (first.isNull() | (first == "")) & na2.isNotNull() & (na2 != "") & (na2 != "---") & ~na2.contains(".")
    return df.withColumns(
        {
            "voornaam": F.when(cond, na2).otherwise(first),
            "na2": F.when(cond, F.concat(F.substring(na2, 1, 1), F.lit("."))).otherwise(na2),
        }
    )


def normalized_title(title: str | Column = "tit") -> Column:
    t = F.col(title) if isinstance(title, str) else title
    rewrites = F.create_map(*[F.lit(x) for kv in TITLE_REWRITES.items() for x in kv])
    return F.coalesce(F.try_element_at(rewrites, ci(t)), t)


def is_organisation() -> Column:
    return is_true(ci_contains("cod", ORGANISATION_FLAG))


def contact_type() -> Column:
    return F.when(is_organisation(), "org").otherwise("person")


def org_name() -> Column:
    """Non-empty title, initials, prefix and surname joined by single spaces."""
    parts = [normalized_title("tit"), F.col("na2"), F.col("hisn"), F.col("na1")]
    return F.concat_ws(" ", *[F.when(p != "", p) for p in parts])


def role_suffix() -> Column:
    cod = F.lower(F.col("cod"))
    council = cod.contains(CHURCH_COUNCIL_FLAG.lower()) & ~cod.contains(CHURCH_COUNCIL_EXCLUDED.lower())
    secretariat = None
    for flag in SECRETARIAT_FLAGS:
        term = cod.contains(flag.lower())
        secretariat = term if secretariat is None else (secretariat | term)
    return (
        F.when(cod.contains(DEACONRY_FLAG.lower()), F.lit(DEACONRY_SUFFIX))
        .when(council, F.when(secretariat, F.lit(SECRETARIAT_SUFFIX)).otherwise(F.lit(SCRIBE_SUFFIX)))
    )


def with_role(surname: Column) -> Column:
    """The surname with the role that the flags in `cod` give the contact."""
    suffix = role_suffix()
    return F.when(suffix.isNull(), surname).otherwise(F.concat(surname, suffix))


def cleanse_names(selected: DataFrame) -> DataFrame:
    """Initials repair, title rewrite, type, organisation name and role suffix, in that order.

    Adds `title`, `contact_type`, `org_name` (organisations only) and `surname`.
    """
    repaired = repair_initials(selected)
    org = is_organisation()
    base = F.when(org, org_name()).otherwise(F.col("na1"))
    return repaired.withColumns(
        {
            "title": normalized_title("tit"),
            "contact_type": contact_type(),
            "org_name": F.when(org, org_name()),
            "surname": with_role(base),
        }
    )


def mail_address() -> dict[str, Column]:
    """The parts of the address, blank for contacts flagged not to receive mail there."""
    suppress = is_true(ci_contains("cod", SUPPRESS_ADDRESS_FLAG))
    parts = {
        "address_line": address_line(),
        "street": F.col("ad1"),
        "house_number": F.col("huisnr"),
        "postcode": F.col("pos"),
        "city": F.col("pla"),
    }
    return {name: F.when(suppress, F.lit("")).otherwise(part) for name, part in parts.items()}


def suppress_addresses(df: DataFrame) -> DataFrame:
    """Blank the address of contacts flagged not to receive mail there; the country stays."""
    return df.select("contact_id", *[part.alias(name) for name, part in mail_address().items()], F.col("lan").alias("country"))


# ---------------------------------------------------------------- lookups


def country_names(code_rows: DataFrame, table: str = "002") -> DataFrame:
    """Country name per code of the legacy code table: description up to its first double space."""
    return (
        code_rows.filter(ci("tabelnr") == table)
        .groupBy(ci("waarde").alias("_country_code"))
        .agg(F.min(F.substring_index("omschrijv", "  ", 1)).alias("_country_name"))
    )


def decode_country(df: DataFrame, code_rows: DataFrame, out: str = "country_name") -> DataFrame:
    names = country_names(code_rows)
    key = F.when(F.col("lan") != "", ci("lan"))
    joined = df.join(names, key == names["_country_code"], "left")
    return joined.withColumn(out, F.col("_country_name")).drop("_country_code", "_country_name")


def country_renames(value_maps: DataFrame) -> DataFrame:
    return (
        value_maps.filter(F.col("map_name") == "country")
        .groupBy(ci("old").alias("_country_old"))
        .agg(F.min("new").alias("_country_new"))
    )


def standardize_country(df: DataFrame, value_maps: DataFrame, name: str = "country_name", out: str = "country") -> DataFrame:
    """One lookup in the country map: a renamed name is not renamed again."""
    renames = country_renames(value_maps)
    joined = df.join(renames, ci(name) == renames["_country_old"], "left")
    return joined.withColumn(
        out, F.when(F.col("_country_old").isNotNull(), F.col("_country_new")).otherwise(F.col(name))
    ).drop("_country_old", "_country_new")


DEFAULT_EDITOR = 1


def editor_ids(editors: DataFrame) -> DataFrame:
    return editors.groupBy(ci("opc").alias("_editor_code")).agg(F.min("contact_id").alias("_editor_id"))


def resolve_editor(df: DataFrame, editors: DataFrame, opc: str = "opc", out: str = "editor_id") -> DataFrame:
    """CRM contact id of the legacy editor code; contact 1 when unknown or missing."""
    ids = editor_ids(editors)
    key = F.when(F.col(opc) != "", ci(opc))
    joined = df.join(ids, key == ids["_editor_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_editor_id"), F.lit(DEFAULT_EDITOR).cast("bigint"))).drop(
        "_editor_code", "_editor_id"
    )


def seed_contacts(editors: DataFrame) -> DataFrame:
    """One contact per distinct editor id, named from the editor row with the smallest code."""
    first = F.min(F.struct("opc", "voornaam", "hisn", "na1")).alias("_e")
    return editors.groupBy("contact_id").agg(first).select(
        "contact_id", F.col("_e.voornaam").alias("voornaam"), F.col("_e.hisn").alias("hisn"), F.col("_e.na1").alias("na1")
    )


def append_seed_contacts(selected: DataFrame, editors: DataFrame) -> DataFrame:
    """Legacy contacts plus the editor contacts, which are added after cleansing."""
    legacy = selected.select("contact_id", "voornaam", "hisn", "na1", F.lit(False).alias("is_seed"))
    seeds = seed_contacts(editors).withColumn("is_seed", F.lit(True))
    return legacy.unionByName(seeds)


def check_unique_key(selected: DataFrame, editors: DataFrame) -> DataFrame:
    """Contact ids carried by two or more rows of the legacy contacts plus seeds."""
    legacy = selected.select("contact_id", F.struct(*RELATION_COLUMNS, F.lit(False).alias("_seed")).alias("_row"))
    seed_row = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in selected.select(*RELATION_COLUMNS).dtypes], F.lit(True).alias("_seed"))
    seeds = seed_contacts(editors).select("contact_id", seed_row.alias("_row"))
    both = legacy.unionByName(seeds)
    return (
        both.groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_row").alias("n_distinct"))
        .filter(F.col("n_rows") >= 2)
    )


def merge_proposals(linked: DataFrame) -> DataFrame:
    """The contact of each group that a merge should keep, and why.

    linked: component_id, contact_id, changed. The contact with the latest known change date stays; if several share it, or none
    is known, the lowest id among them does.
    """
    known = F.when(is_known_date("changed"), F.col("changed")).alias("known")
    by_date = linked.groupBy("component_id", known).agg(F.count(F.lit(1)).alias("n"), F.min("contact_id").alias("lowest"))
    latest = by_date.groupBy("component_id").agg(F.max(F.struct("known", "n", "lowest")).alias("last"), F.sum("n").alias("size"))
    alone = F.col("last.known").isNotNull() & (F.col("last.n") == 1)
    return latest.select(
        "component_id", F.col("last.lowest").alias("survivor_id"), F.when(alone, "latest_change").otherwise("lowest_id").alias("rule"), "size"
    )
