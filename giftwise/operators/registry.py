"""Ids that stay the same from run to run.

A registry is a folder that holds, for each run, the keys that this run saw first and the ids it gave them. A run
reads it, numbers only keys that are not in it, and adds these; nothing that was written before changes. Links to an id
therefore stay valid when later data brings new keys or leaves old ones out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.functions.ids import dense_numbering


def read_registry(like: DataFrame, folder: str) -> DataFrame:
    """All ids given so far: the columns of `like`, id and run. Empty if no run has been written to the folder."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    schema = f"{fields}, id bigint, run int"
    try:
        return like.sparkSession.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.sparkSession.createDataFrame([], schema)


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Equal keys; two nulls are equal."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in names])


def register(keys: DataFrame, folder: str, run: int, highest_id: int = 0) -> DataFrame:
    """Give every different row of `keys` an id that it keeps, and return the whole registry: the key, id, run and active.

    New keys are numbered in ascending order of their columns (null first), from one above the highest id given so far and
    `highest_id`, ids that are in use elsewhere. `run`: the run that gave an id; `active`: whether `keys` holds the row. Repeating a
    run adds nothing. Runs on one folder must follow each other.
    """
    names = keys.columns
    keys, known = keys.distinct(), read_registry(keys, folder)
    new = keys.join(known, _same(keys, known, names), "left_anti")
    if not new.isEmpty():
        start = max(highest_id, known.agg(F.max("id")).first()[0] or 0)
        dense_numbering(new, [F.col(c).asc_nulls_first() for c in names], name="id", start=start).write.mode("append").parquet(f"{folder}/run={run}")
        known = read_registry(keys, folder)
    seen = keys.select(*(F.col(c).alias(f"_{c}") for c in names), F.lit(True).alias("_seen"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
    return known.join(seen, same, "left").select(*names, "id", "run", F.coalesce("_seen", F.lit(False)).alias("active"))
