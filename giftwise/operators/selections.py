"""Selections of contacts by flag, held as one bitmap for each flag so that they combine without another pass over the contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The flags that selections are made by; a contact's flag set is their codes joined without separator.
FLAGS = ("SYH", "SYM", "SY1", "SSE", "SYE", "OPA", "TGN", "KDI", "KOR", "WAKORD", "K05", "K08", "K09", "K12", "K13", "K14", "K15", "K22")


def flag_bitmaps(latest: DataFrame) -> DataFrame:
    """(flag, bucket, contacts): the contacts that hold each flag, 32,768 ids to a bucket, as bitmaps that Spark combines before the shuffle.

    A contact holds a flag if its flag set contains the code anywhere, case ignored.
    """
    holds = F.filter(F.array(*map(F.lit, FLAGS)), lambda flag: F.upper("cod").contains(flag))
    held = latest.select("contact_id", F.explode(holds).alias("flag"))
    return held.groupBy("flag", F.bitmap_bucket_number("contact_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("contact_id")).alias("contacts")
    )


def flag_pairs(bitmaps: DataFrame) -> DataFrame:
    """(flag_a, flag_b, n_contacts) for every pair of different flags, also those that nobody holds together."""
    flags = sorted(FLAGS)
    pairs = bitmaps.sparkSession.createDataFrame([(a, b) for a in flags for b in flags if a < b], "flag_a string, flag_b string")
    a, b = (bitmaps.select(F.col("flag").alias(f"flag_{x}"), "bucket", F.col("contacts").alias(x)) for x in "ab")
    met = a.join(b, "bucket").filter("flag_a < flag_b").select("flag_a", "flag_b", "bucket", F.explode(F.array("a", "b")).alias("contacts"))
    both = met.groupBy("flag_a", "flag_b", "bucket").agg(F.bitmap_count(F.bitmap_and_agg("contacts")).alias("n"))
    counts = both.groupBy("flag_a", "flag_b").agg(F.sum("n").alias("n_contacts"))
    return pairs.join(counts, ["flag_a", "flag_b"], "left").select("flag_a", "flag_b", F.coalesce("n_contacts", F.lit(0)).cast("bigint").alias("n_contacts"))
