"""Find and mask personal data, with DataFrame functions only.

A pattern for each kind proposes spans. A validator confirms them: the parts of an address,
the number of digits, Luhn's check digit for cards, the remainder by 97 for bank accounts.
Telephone numbers without a country code look like many other numbers, so words just before
them raise or lower their score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALLS = r"(?i)\b(?:tel|phone|telephone|mobile|call|fax|mob|gsm|telefon|teléfono|téléphone)\b[^\r\n0-9]{0,12}$"
NUMBERS = r"(?i)\b(?:order|invoice|isbn|issn|no|nr|id|ref)\b[^\r\n0-9]{0,12}$"
LEAST_SCORE = 0.5
BEFORE = 40
#: Matches that are placed in one go; more are placed block by block, so that time grows with their number.
BLOCK = 128
BASE_KINDS = ("email", "ip", "card", "phone")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _blocks(values: Column, each: Callable[[Column, Column], Column]) -> Column:
    """each(block, its number) for all blocks of a long array."""
    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    numbers = F.when(F.size(values) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda b: each(F.slice(values, b * BLOCK + 1, F.lit(BLOCK)), b))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers, what `add` makes of 0 and all those before it."""

    def before(part: Column, start: Column) -> Column:
        none = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(part, none, lambda s, x: F.struct(add(s["at"], x).alias("at"), F.array_append(s["out"], s["at"]).alias("out")))["out"]

    def placed(v: Column) -> Column:
        totals = _blocks(v, lambda part, _: F.aggregate(part, F.lit(0), add))
        return _with(before(totals, F.lit(0)), lambda starts: F.flatten(_blocks(v, lambda part, b: before(part, F.get(starts, b)))))

    return _with(values, placed)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _n_digits(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice; the digits of all these add up to a multiple of 10."""

    def add(total: Column, i: Column) -> Column:
        twice = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(1) + (i + 1) % 2)
        return total + F.floor(twice / 10).cast("int") + twice % 10

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """With its first four characters moved to the end and letters read as 10 to 35, the number leaves 1 by 97."""

    def add(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(c == "", rest).when(value < 58, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)

    turned = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _ip(found: Column, before: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255)).cast("double")


def _card(found: Column, before: Column) -> Column:
    return F.when(_n_digits(found, 13, 19), luhn(_digits(found)).cast("double"))


def _phone(found: Column, before: Column) -> Column:
    return _n_digits(found, 9, 15).cast("double")


def _iban(found: Column, before: Column) -> Column:
    account = F.replace(found, F.lit(" "), F.lit(""))
    return F.when(F.length(account).between(15, 34), mod_97(account).cast("double"))


def _local_phone(found: Column, before: Column) -> Column:
    context = F.when(before.rlike(CALLS), 0.5).when(before.rlike(NUMBERS), -0.3).otherwise(0.0)
    return F.when(_n_digits(found, 9, 11), context + 0.4)


@dataclass(frozen=True)
class Kind:
    """score: from the matched text and the text just before it; a span counts from LEAST_SCORE on, null is no span.

    Patterns begin where a run of their characters begins or the last match ended, and are possessive, so that they take
    linear time in long texts.
    """

    name: str
    pattern: str
    score: Callable[[Column, Column], Column]


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found, before: F.lit(1.0)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", _iban),
    Kind("local_phone", r"(?<![A-Za-z0-9+.(-])\(?[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9-])", _local_phone),
)


def _spans(kind: Kind, text: Column, found: Column) -> Column:
    """The confirmed spans of one kind. Splitting by the pattern gives the text between matches; lengths of both add up to places."""

    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(found))
    sized = F.transform(F.arrays_zip(found.alias("found"), gaps.alias("gap")), lambda m: F.struct(
        m["found"].alias("found"), F.right(m["gap"], F.lit(BEFORE)).alias("before"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"),
    ))
    placed = _with(sized, lambda all_: F.zip_with(all_, running(F.transform(all_, lambda m: m["gap"] + m["length"]), lambda a, b: a + b), lambda m, at: F.struct(
        m["found"].alias("found"), m["before"].alias("before"), (at + m["gap"]).alias("begin"),
    )))
    scored = F.transform(placed, lambda m: F.struct(
        F.lit(kind.name).alias("kind"), m["begin"].alias("begin"), (m["begin"] + F.length(m["found"])).alias("end"),
        kind.score(m["found"], m["before"]).alias("score"),
    ))
    return F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `spans`, an array of (kind, begin, end, score) by kind and then place; places count code points, the end is excluded.

    Spans of different kinds may overlap. A null text has none. An earlier column called spans is replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = {f"_found_{k.name}": F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in KINDS}
    none = F.array().cast("array<struct<kind:string,begin:int,end:int,score:double>>")
    spans = [F.when(F.size(c) > 0, _spans(k, text, F.col(c))).otherwise(none) for k, c in zip(KINDS, found, strict=True)]
    return documents.withColumns(found).withColumn("spans", F.concat(*spans)).drop(*found)


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets, such as [email]; of overlapping spans the first counts, the longer one first.

    All other columns stay as they are.
    """

    text = F.col(text_column).cast("string")

    def masked(spans: Column) -> Column:
        ends = _with(F.transform(spans, lambda s: s["end"]), lambda e: running(e, lambda a, b: F.greatest(a, b)))
        after = F.zip_with(spans, ends, lambda s, at: F.struct(at.alias("at"), s["begin"].alias("begin"), s["kind"].alias("kind")))
        pieces = _with(F.filter(after, lambda s: s["begin"] >= s["at"]), lambda kept: F.array_join(_blocks(kept, lambda part, _: piece(part)), ""))
        return F.concat(pieces, F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text)))

    def piece(part: Column) -> Column:
        """The text up to the last span of a block, cut out once, with each span's kind in its place."""
        begin, end = F.get(part, F.lit(0))["at"], F.element_at(part, -1)["begin"]
        own = F.struct(F.substring(text, begin + 1, end - begin).alias("text"), begin.alias("begin"), part.alias("part"))
        return _with(own, lambda o: F.array_join(F.transform(o["part"], lambda s: F.concat(
            F.substring(o["text"], s["at"] - o["begin"] + 1, s["begin"] - s["at"]), F.lit("["), s["kind"], F.lit("]"),
        )), ""))

    ordered = F.transform(
        F.sort_array(F.transform("_spans", lambda s: F.struct(s["begin"], (-s["end"]).alias("last"), s["kind"]))),
        lambda s: F.struct(s["begin"].alias("begin"), (-s["last"]).alias("end"), s["kind"].alias("kind")),
    )
    found = find_personal_data(documents.select(F.struct("*").alias("_row"), F.col(text_column)), text_column)
    return (
        found.select("_row.*", F.col("spans").alias("_spans"))
        .withColumn(text_column, F.when(F.size("_spans") > 0, _with(ordered, masked)).otherwise(F.col(text_column)))
        .drop("_spans")
    )
