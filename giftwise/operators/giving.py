"""Reports over the contribution export: totals, donor statements, retention.

All of them are grouped aggregates that Spark computes with a partial
(map-side) aggregation before the shuffle, so the default contacts, which
hold a large share of all lines, never reach one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.operators.ledger import ANONYMOUS_CONTACT, DEFAULT_CONTACT

NET = "decimal(28,2)"


def _named_donors(contributions: DataFrame) -> DataFrame:
    """Rows of identified donors: the default contacts and missing contacts are left out."""
    c = F.col("contribution_contact_id")
    return contributions.filter(c.isNotNull() & ~c.isin(DEFAULT_CONTACT, ANONYMOUS_CONTACT))


def _gifts(contributions: DataFrame) -> DataFrame:
    """Positive amounts of identified donors."""
    return _named_donors(contributions).filter(F.col("total_amount") > 0)


def net_by_type_instrument(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("financial_type", "payment_instrument").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_amount").cast(NET).alias("net_amount"),
    )


def per_contact_year(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(
        "contribution_contact_id", F.year("receive_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_amount").cast(NET).alias("net_amount"),
        F.min("receive_date").alias("first_date"),
        F.max("receive_date").alias("last_date"),
    )


def top_donors(contributions: DataFrame, n: int = 100) -> DataFrame:
    """The n identified donors with the largest net contributions.

    The per-contact totals are aggregated first; the top n is then taken with
    a per-partition top-k and one merge of at most n rows per partition.
    """
    totals = _named_donors(contributions).groupBy("contribution_contact_id").agg(
        F.sum("total_amount").cast(NET).alias("net_amount"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    order = [F.col("net_amount").desc(), F.col("contribution_contact_id").asc()]
    top = totals.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "contribution_contact_id", "net_amount", "n_lines",
    )


def donor_retention(contributions: DataFrame) -> DataFrame:
    """Per first gift year: new donors and how many of them gave in a later year."""
    per_donor = _gifts(contributions).groupBy("contribution_contact_id").agg(
        F.year(F.min("receive_date")).alias("first_year"),
        F.year(F.max("receive_date")).alias("last_year"),
    )
    return per_donor.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("new_donors"),
        F.count(F.when(F.col("last_year") > F.col("first_year"), 1)).alias("returned"),
    )


def approx_distinct_donors(contributions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct donors per fund and year (mergeable sketches)."""
    return _named_donors(contributions).groupBy(
        "financial_type", F.year("receive_date").alias("year")
    ).agg(F.approx_count_distinct("contribution_contact_id", rsd).cast("double").alias("n_donors"))


def approx_gift_quantiles(contributions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive gifts per fund label."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        contributions.filter(F.col("total_amount") > 0)
        .groupBy("financial_type")
        .agg(F.count(F.lit(1)).alias("n_gifts"), q.alias("_q"))
        .select(
            "financial_type", "n_gifts",
            F.col("_q")[0].cast("decimal(18,2)").alias("median_amount"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90_amount"),
        )
    )


def fund_month_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(
        "financial_type", F.trunc("receive_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_amount").cast(NET).alias("net_amount"),
    )


def gift_frequency(contributions: DataFrame, regular_from: int = 5) -> DataFrame:
    """Per fund: donors who gave once, occasionally, or at least `regular_from` times, with their number of gifts."""
    per_donor = _gifts(contributions).groupBy("financial_type", "contribution_contact_id").agg(F.count(F.lit(1)).alias("n"))
    frequency = F.when(F.col("n") >= regular_from, "regular").when(F.col("n") == 1, "one-off").otherwise("occasional")
    return per_donor.groupBy("financial_type", frequency.alias("frequency")).agg(
        F.count(F.lit(1)).alias("n_donors"), F.sum("n").alias("n_gifts")
    )


def lapsed_donors(contributions: DataFrame) -> DataFrame:
    """A row for each donor and year with gifts that no gift follows in the next year.

    The latest year of all has no rows, as the year after it is not known yet.
    """
    gifts = _gifts(contributions).filter(F.col("receive_date").isNotNull()).withColumn("year", F.year("receive_date"))
    years = gifts.groupBy("year", "contribution_contact_id").agg(
        F.max("receive_date").alias("last_gift_date"), F.sum("total_amount").cast(NET).alias("year_amount")
    )
    following = F.lead("year").over(Window.partitionBy("contribution_contact_id").orderBy("year"))
    stopped = F.coalesce(F.col("following") > F.col("year") + 1, F.lit(True))
    latest = gifts.agg(F.max("year")).scalar()
    return years.withColumn("following", following).filter(stopped & (F.col("year") < latest)).drop("following")


def _givers(contact: str, account: str) -> Column:
    """What identifies the giver of a row: its contact, unless that is a default contact, and its bank account."""
    return F.array_compact(
        F.array(
            F.when(~F.col(contact).isin(DEFAULT_CONTACT, ANONYMOUS_CONTACT), F.concat(F.lit("contact "), F.col(contact).cast("string"))),
            F.when(F.col(account) != "", F.concat(F.lit("account "), F.col(account))),
        )
    )


def double_booked(payments: DataFrame, contributions: DataFrame, days: int = 3) -> DataFrame:
    """Payments that the contributions hold too: same amount and giver, at most `days` days apart; n_lines counts the latter.

    payments: contact_id (of the payment reference), party_iban, amount, booking_date and the columns that identify a payment,
    which are returned. Each payment looks for its few possible days, so frequent gifts of one giver are not compared in pairs.
    """
    booked = (
        contributions.groupBy("contribution_contact_id", "banknummer", "total_amount", "receive_date").agg(F.count(F.lit(1)).alias("n"))
        .select("banknummer", F.col("total_amount").alias("amount"), F.col("receive_date").alias("day"), "n", F.explode(_givers("contribution_contact_id", "banknummer")).alias("giver"))
    )
    day = F.col("booking_date").cast("date")
    kept = [c for c in payments.columns if c not in ("contact_id", "party_iban")]
    sought = payments.filter(day.isNotNull()).select(
        *kept, "party_iban", F.explode(F.sequence(F.date_sub(day, days), F.date_add(day, days))).alias("day"), _givers("contact_id", "party_iban").alias("givers")
    ).withColumn("giver", F.explode("givers"))
    # A contribution that shares both contact and account counts by its account only.
    by_account = F.coalesce((F.col("party_iban") != "") & (F.col("party_iban") == F.col("banknummer")), F.lit(False))
    found = sought.join(booked, ["giver", "amount", "day"]).filter(F.col("giver").startswith("account ") | ~by_account)
    return found.groupBy(*kept).agg(F.sum("n").alias("n_lines"))
