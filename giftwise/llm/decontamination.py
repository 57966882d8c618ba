"""Find passages of evaluation benchmarks in training texts by winnowing, with DataFrame functions only.

Winnowing (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", SIGMOD 2003) keeps the lowest of the hashes of the word k-grams in each
window of neighbouring k-grams. Two texts that share `width` words share a whole window and
so a kept hash, at the same place of the passage. Kept hashes are joined, and each hit is extended word
by word on both sides to tell whether it reaches `width` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftwise.llm.repeats import NO_ID, keyed, text_tag
from giftwise.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every character outside ASCII belongs to a word.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5
WIDTH = 13


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _grams(name: str, length: int) -> str:
    """SQL for the hashes of all runs of `length` words."""
    return f"transform(if(size({name}) < {length}, array(), sequence(1, size({name}) - {length} + 1)), i -> xxhash64(slice({name}, i, {length})))"


def _winnowed(texts: DataFrame, width: int, short: list[int]) -> DataFrame:
    """(other columns, key, k, pos): the kept k-grams of the column `words`, and every run as long as a short item.

    To compare hashes and keep the place of the lowest in one number, 30 bits of the hash stand above the place.
    """
    neighbours = width - GRAM + 1
    ranked = texts.withColumn("grams", F.expr(_grams("words", GRAM))).withColumn(
        "ranked", F.expr("transform(grams, (g, i) -> shiftleft(g & 1073741823L, 33) | i)")
    )
    lowest = f"""array_distinct(transform(
        if(size(ranked) < {neighbours}, array(), sequence(1, size(ranked) - {neighbours} + 1)),
        i -> array_min(slice(ranked, i, {neighbours})) & 8589934591L))"""
    kept = F.expr(f"transform({lowest}, p -> struct(grams[int(p)] as key, {GRAM} as k, int(p) as pos))")
    runs = [F.expr(f"transform({_grams('words', n)}, (g, i) -> struct(g as key, {n} as k, i as pos))") for n in short]
    return ranked.select(*[c for c in texts.columns if c != "words"], F.inline(F.concat(kept, *runs) if runs else kept))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """(id, tag, pos, k, item, item_pos): where a text and an item share a kept k-gram."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    # Items shorter than the window are sought as a whole; they have at most width - 1 different lengths.
    short = [r[0] for r in items.select(F.size("words").alias("n")).filter(f"n > 0 and n < {width}").distinct().collect()]
    long_items = _winnowed(items.filter(F.size("words") >= width), width, [])
    whole = items.filter(f"size(words) > 0 and size(words) < {width}").select(
        "item", F.xxhash64("words").alias("key"), F.size("words").alias("k"), F.lit(0).alias("pos")
    )
    prints = long_items.unionByName(whole).withColumnRenamed("pos", "item_pos").distinct()
    texts = documents.select("id", "tag", words(F.col("text")).alias("words"))
    return _winnowed(texts, width, sorted(short)).join(prints, ["key", "k"]).select("id", "tag", "pos", "k", "item", "item_pos")


def shared_passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """(id, tag, item, begin, end): word runs of a text that also stand in an item, at least `width` words or the whole item."""
    hits = stored(benchmark_hits(documents, benchmark, width), "benchmark-hits")
    by_text = hits.groupBy("id", "tag").agg(F.collect_set(F.struct("pos", "k", "item", "item_pos")).alias("hits"))
    around = width - GRAM
    texts = documents.select("id", "tag", "text").join(by_text.hint("shuffle_hash"), ["id", "tag"])
    context = (
        texts.select("id", "tag", words(F.col("text")).alias("words"), "hits")
        .select("id", "tag", F.inline(F.expr(f"""transform(hits, h -> struct(
            h.pos as pos, h.k as k, h.item as item, h.item_pos as item_pos,
            slice(words, greatest(h.pos - {around}, 0) + 1, least(h.pos, {around})) as before,
            slice(words, h.pos + 1, h.k) as own, slice(words, h.pos + h.k + 1, {around}) as after))""")))
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("item_words"))
    # How many words agree next to the k-gram: up to the first that differs or is missing.
    back = f"""coalesce(array_position(transform(sequence(1, {around}), i ->
        coalesce(get(before, size(before) - i) = get(item_words, item_pos - i), false)), false), 0)"""
    on = f"""coalesce(array_position(transform(sequence(1, {around}), i ->
        coalesce(get(after, i - 1) = get(item_words, item_pos + k + i - 1), false)), false), 0)"""
    reach = lambda found: F.expr(f"int(if({found} = 0, {around}, {found} - 1))")
    return (
        context.join(items, "item")
        .filter(F.expr("own = slice(item_words, item_pos + 1, k)"))
        .withColumn("back", reach(back))
        .withColumn("on", reach(on))
        .filter(F.expr(f"back + k + on >= least({width}, size(item_words))"))
        .select("id", "tag", "item", F.expr("pos - back").alias("begin"), F.expr("pos + k + on").alias("end"))
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, share: int = 20) -> DataFrame:
    """Which documents hold passages of benchmark items.

    Words are runs of ASCII letters and digits and of other characters outside ASCII, with A-Z lower-cased. A word is hit if it lies in an
    occurrence of `width` consecutive words of an item, or of the whole item if it is shorter. Returns doc_id, n_words,
    n_hit, items (sorted ids, as strings) and contaminated: n_hit is above 0 and at least a `share`-th of n_words. A null
    text has no words and an item without words is never found. Other columns are ignored.
    """
    texts = keyed(documents, "doc_id", "text")
    spans = shared_passages(texts, benchmark, width).groupBy("id", "tag").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    hit = F.expr("""aggregate(spans, struct(0 as n, 0 as reach), (a, s) ->
        struct(a.n + greatest(s.end - greatest(a.reach, s.begin), 0) as n, greatest(a.reach, s.end) as reach)).n""")
    counted = documents.select(
        "doc_id", text_tag("text").alias("tag"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    found = spans.select(F.col("id"), F.col("tag").alias("of"), hit.cast("long").alias("hit"), "items")
    joined = counted.join(found, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("id")) & (F.col("tag") == F.col("of")), "left")
    n_hit = F.coalesce("hit", F.lit(0))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"), "tag",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, share: int = 20) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = (
        find_benchmark_passages(documents, benchmark, width, share).filter("contaminated")
        .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("tag").alias("_tag")).distinct()
    )
    return documents.join(bad, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id")) & (text_tag("text") == F.col("_tag")), "left_anti")
