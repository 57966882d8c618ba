"""Dense, gap-free numbering of a DataFrame without a single-task window.

A global `row_number()` needs every row in one task. Instead the rows are
numbered inside each partition and shifted by the running total of the
preceding partitions' row counts. That table of offsets has one row per
partition, so broadcasting it is bounded by the partition count, not by the
data. Where the numbers must follow an order, the rows are range-partitioned
and sorted on it first (a distributed sort); otherwise they stay where they are.

A second evaluation of the same plan (another branch of the query, or a
retried stage after a lost executor) may put rows elsewhere. The rows are
therefore written once, with their place, as a table in the shared folder, and
both the counts and the numbering read that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.session import stored


def dense_numbering(
    df: DataFrame, order: list[Column | str] | None = None, name: str = "n", start: int | Column = 0
) -> DataFrame:
    """Add `name` = start + 1, start + 2, ... following `order` (ascending, NULL first), or in any order without one.

    Rows equal in every order column may take their numbers in either order;
    all other rows are numbered deterministically, whatever the input
    partitioning.
    """
    local = "_gw_local"
    part = "_gw_part"
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    # monotonically_increasing_id is (partition << 33) + position within the partition.
    placed = placed.withColumn(part, F.spark_partition_id()).withColumn(
        local, F.monotonically_increasing_id() - F.shiftleft(F.col(part).cast("bigint"), 33)
    )
    placed = stored(placed, "numbering")
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_gw_rows"))
    offsets = counts.select(
        part,
        (F.sum("_gw_rows").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("_gw_offset"),
    )
    numbered = placed.join(F.broadcast(offsets), part, "inner")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(
        name, (start_col + F.coalesce(F.col("_gw_offset"), F.lit(0)) + F.col(local) + 1).cast("bigint")
    ).drop(part, local, "_gw_offset")
