"""Mix the sources of a corpus to target weights by dependent rounding, with DataFrame functions only.

A source that has to give f times its words takes each text floor(f) times and once more
with the rest as probability. Pivotal rounding (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", Biometrika 1998) draws these last copies together: two texts exchange words until
one of them is wholly in or out, so a source's total stays on target while each text keeps
its probability. Blocks of texts are rounded in parallel; the one text that each block leaves
undecided goes to the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftwise.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK = 256
MOST_COPIES = 3


def source_targets(sizes: DataFrame, most: int = MOST_COPIES, weights: int = 3) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    Sources weigh 1 to `weights`, repeating, in order of their code points, null last. Targets share all words by weight
    but stop at `most` times the source's own words; the others share the excess. That is min(cap, level * weight) for the
    one level at which the targets add up to all words.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    ordered = total.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % weights + 1)
    ratio = F.col("cap") / F.col("weight")
    lower = Window.orderBy("ratio", "weight", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    return (
        ordered.withColumn("cap", F.col("source_size").cast("double") * most)
        .withColumn("ratio", ratio)
        .withColumn("full", F.coalesce(F.sum("cap").over(lower.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(lower.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.col("sharing"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _uniform(seed: int, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(held: Column, new: Column, seed: int) -> Column:
    """Move words between two texts until one is in or out: struct(settled text with copy 0 or 1, held text)."""
    a, b, wa, wb = held["p"], new["p"], held["words"], new["words"]
    up, down = F.least((1 - a) * wa, b * wb), F.least(a * wa, (1 - b) * wb)
    rises = _uniform(seed, held["draw"], new["draw"]) * (up + down) < down

    def decided(text: Column, copy: int, other: Column, p: Column) -> Column:
        return F.struct(
            text.withField("p", F.lit(float(copy))).alias("settled"),
            other.withField("p", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))).alias("held"),
        )

    return F.when(
        rises,
        F.when((1 - a) * wa <= b * wb, decided(held, 1, new, b - (1 - a) * wa / wb)).otherwise(decided(new, 0, held, a + b * wb / wa)),
    ).otherwise(
        F.when(a * wa <= (1 - b) * wb, decided(held, 0, new, b + a * wa / wb)).otherwise(decided(new, 1, held, a - (1 - b) * wb / wa))
    )


def _round_blocks(open_texts: DataFrame, seed: int) -> DataFrame:
    """(source, text, last): each block's texts with p 0 or 1, and last, the one left undecided."""

    def step(state: Column, new: Column) -> Column:
        pair = _settle(state["held"], new, seed)
        return F.struct(F.concat(state["settled"], F.array(pair["settled"])).alias("settled"), pair["held"].alias("held"))

    blocks = open_texts.groupBy("source", "block").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    start = F.struct(F.slice("texts", 1, 0).alias("settled"), F.col("texts")[0].alias("held"))
    folded = blocks.select("source", F.aggregate(F.slice("texts", 2, F.greatest(F.size("texts") - 1, F.lit(0))), start, step).alias("state"))
    marked = F.concat(
        F.transform("state.settled", lambda t: F.struct(t.alias("text"), F.lit(False).alias("last"))),
        F.array(F.struct(F.col("state.held").alias("text"), F.lit(True).alias("last"))),
    )
    return folded.select("source", F.inline(marked))


def mix_sources(documents: DataFrame, seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: doc_id, source, size (words), source_size, target, copies.

    Documents that agree in id, source and size share one decision. A null text has no words; one without words is taken
    as often as its source's whole copies. The same input gives the same mix. Other columns are ignored.
    """
    sizes = stored(
        documents.select(
            F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixture",
    )
    targets = stored(source_targets(sizes), "mixture")  # so that Spark sees its size before it plans the join
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    grouped = sizes.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows"))
    texts = stored(
        grouped.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(factor).cast("int"))
        .withColumn("p", F.when(F.col("size") > 0, factor - F.col("whole")).otherwise(0.0))
        .drop("of"),
        "mixture",
    )
    words = (F.col("size") * F.col("rows")).cast("double")
    # Long texts come first in a block, so that a short one is left undecided.
    text = F.struct((-words).alias("order"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"), "doc_id", "size", words.alias("words"), "p")
    undecided = texts.filter("p > 0").select("source", text.alias("text"))
    most = undecided.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = [], 0
    while most:
        blocks = -(-most // BLOCK)
        placed = undecided.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "text.draw"), F.lit(blocks)))
        done = stored(_round_blocks(placed, seed + level), "mixture")
        last = done.filter("last").select("source", "text")
        settled.append(done.filter("not last").select("source", "text"))
        if blocks == 1:
            drawn = (_uniform(seed, F.col("text.draw")) < F.col("text.p")).cast("double")
            settled.append(last.withColumn("text", F.col("text").withField("p", drawn)))
            break
        undecided, most, level = last, min(blocks, most - 1), level + 1
    decided = texts.filter("p = 0").select("source", "doc_id", "size", F.lit(0).alias("more"))
    for part in settled:
        decided = decided.unionByName(part.select("source", "text.doc_id", "text.size", F.col("text.p").cast("int").alias("more")))
    decided = decided.select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "more")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z"))
    return texts.join(decided, same).select(
        F.explode(F.expr("array_repeat(whole + more, int(rows))")).alias("copies"), "doc_id", "source", "size", "source_size", "target"
    )


def mixed_documents(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix, one row for each copy that it takes; `copy` numbers them from 1 and replaces a column of that name."""
    taken = mix_sources(documents, seed).filter("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("of"), size.alias("words"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size"))
    copies = rows.join(taken.hint("shuffle_hash"), same).select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    return copies.select(*(F.col("row")[c].alias(c) for c in documents.columns if c != "copy"), "copy")
