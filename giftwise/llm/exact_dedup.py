"""Find texts that are exactly equal, however many copies one text has.

1. Copies are first combined where they stand: each task sends one row for each different text that it holds.
2. These rows meet by digest. Texts that may be very frequent meet in salted groups, so that none
   of them takes more than a small part of the copies.
3. The winners of the salted groups are combined once more.

All three steps group by the text itself; the digest only says where texts meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.session import stored

CELLS = 1 << 14
SALTS = 32


def _frequent_cells(rows: DataFrame) -> list[int]:
    """Cells, of CELLS to which texts are dealt by hash, that hold more than a 256th of all rows; 256 at most."""
    counts = rows.groupBy("cell").count().collect()
    total = sum(r["count"] for r in counts)
    return [r["cell"] for r in counts if r["count"] * 256 > total]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def mark_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", normalise: Callable[[Column], Column] = lambda text: text, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Which of several equal texts stays, for each row: doc_id, keep_id, group_size, kept, text_digest.

    Texts are equal if they are the same after `normalise`; a null text counts as empty. The row with the largest id stays; one
    without an id stays only if no copy has one. Rows that repeat another one's id and text can't be told apart and
    share its fate. group_size counts all rows. Other columns are ignored.
    """
    text = normalise(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("text"), F.lit(CELLS)).cast("int"))
    frequent = F.col("cell").isin(_frequent_cells(rows.select("cell")))
    salt = F.when(frequent, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(-1)
    rows = rows.select("doc_id", "text", digest(F.col("text")).alias("digest"), salt.alias("salt"))
    best = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = rows.groupBy("digest", "salt", "text").agg(*best)
    # Only the winners of salted groups need their text once more.
    part = stored(groups.withColumn("text", F.when(F.col("salt") >= 0, F.col("text"))), "copies")
    again = part.filter("salt >= 0").groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    whole = part.filter("salt < 0").select("digest", "salt", "keep_id", "group_size").unionByName(
        again.select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "keep_id", "group_size")
    )
    keys = ["digest", "salt"]
    if not whole.groupBy(*keys).count().filter("count > 1").isEmpty():
        # Different texts share a digest: the text itself has to say which group a row is in.
        keys = ["digest", "text"]
        whole = groups.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    marked = rows.join(whole.drop("salt") if "salt" not in keys else whole, keys)
    return marked.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_digest"))
