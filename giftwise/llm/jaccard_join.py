"""Link texts whose sets of word n-grams are alike, exactly, by a join in the metric space of Jaccard distances.

Pivots divide the space into Voronoi cells. Two sets within a distance r of each other are in
one cell, or the one outside is no further than 2 r nearer to its own pivot; sets in that window are copied into the
cell, and cells are joined in the same way until a direct comparison is cheaper (Das Sarma, He and
Chaudhuri, "ClusterJoin: a similarity joins framework using map-reduce", VLDB 2014).

Nearly all sets of a corpus are at distance 1 from any pivot, so pivots alone cannot divide it. Spark
therefore first cuts it into regions between which no link is possible:

1. Two linked sets differ in at most k n-grams. If n-grams are dealt to more than k classes by their hash, some classes hold the
   same n-grams in both (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006). Each set names its k + 1
   classes that tell most, by counts of a fixed size over all texts; linked sets share one of these names.
2. What is connected by such names is a region: groups of near copies, rarely anything else.
3. A region that is too large for a task is divided by pivots and windows in Spark, again and again. Where that
   gains nothing, as nearly all sets are near copies of one, only those that are not are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftwise.llm.repeats import NO_ID, keyed, packed_texts, text_tag, unpacked
from giftwise.llm.text import LOWER, Names, Words, chunks, mix
from giftwise.operators.components import connected_components
from giftwise.session import stored

CELLS = 1 << 20
PIVOTS = 8
#: N-grams of a region, whatever the number and length of its texts, up to which one task joins it.
REGION_GRAMS = 1 << 21
#: Sets that are compared with one other at a time, so that groups found meanwhile spare the rest.
AT_ONCE = 64
MEMBER = "region string, key string, n long, size long, packed binary"


def gram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the different n-grams of each text of a chunk, sorted in each text, and where each text's begin and the last end.

    A text of fewer than `size` words has one: all its words.
    """
    words = Words(LOWER[data], offsets)
    count = np.diff(words.first)
    grams = np.where(count >= size, count - size + 1, count > 0)
    row = np.repeat(np.arange(len(count)), grams)
    begin = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams)
    names = Names(words.hashes()).of(begin, np.minimum(begin + size, words.first[row + 1]))
    edge = np.append(0, np.cumsum(grams))
    for a, b in zip(edge[:-1], edge[1:], strict=True):
        names[a:b].sort()
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    return names[new], np.append(0, np.cumsum(new))[edge]


def _gram_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts the n-grams of each of CELLS cells stand. Its size is fixed, whatever the corpus."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                total += np.bincount((gram_sets(data, offsets, size)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([p.tobytes() for p in total.reshape(parts, -1)])], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()])})

    total = np.zeros((parts, CELLS // parts), np.int64)
    schema = "part int, counts binary"
    for r in texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        total[r.part] = np.frombuffer(r.counts, np.int64)
    return total.reshape(-1)


class Levels:
    """Sizes of sets in levels, such that linked sets are in one level or in neighbouring ones.

    most[i]: largest size of level i; differ[i]: n-grams in which linked sets of levels i - 1 and i differ at most.
    """

    def __init__(self, percent: int, largest: int):
        most = [0]
        while len(most) < 3 or most[-2] < largest:
            most.append(max(most[-1] + 1, 100 * most[-1] // percent))
        self.percent, self.most = percent, np.array(most)
        self.differ = 2 * self.most * (100 - percent) // (100 + percent)

    def rare(self, n: np.ndarray) -> np.ndarray:
        """So many n-grams of a set of size n, first in any fixed order, that linked sets have one in common."""
        return n - (n * self.percent + 99) // 100 + 1


def _first_of_rows(row: np.ndarray, order: tuple[np.ndarray, ...], most: np.ndarray) -> np.ndarray:
    """Indexes of the first most[r] entries of each row r, sorted by `order`, the last key first."""
    sort = np.lexsort((*order, row))
    count = np.bincount(row, minlength=len(most))
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return sort[place < most[row[sort]]]


def region_names(names: np.ndarray, edge: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, name) pairs: different sets that are linked have a name in common. Arguments as from `gram_sets`, and each n-gram's weight."""
    n = np.diff(edge)
    levels = Levels(percent, int(n.max(initial=0)))
    level, owner = np.searchsorted(levels.most, n), np.repeat(np.arange(len(n)), n)
    sums, weights = np.append(np.uint64(0), np.cumsum(mix(names))), np.append(0, np.cumsum(weight))
    rows, found = [], []
    for tag in (level, level + 1):
        differ = np.where(n > 0, levels.differ[tag], 0)
        classes = (differ + 1) * 4 // 3
        # Names are sorted, so each class is a run of them.
        own = ((names >> np.uint64(32)) * classes[owner].astype(np.uint64)) >> np.uint64(32)
        begin = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]))[: len(own)])
        end = np.append(begin[1:], len(own))
        begin, end = begin[some := differ[owner[begin]] > 0], end[some]
        if not len(begin):
            continue
        row = owner[begin]
        content = mix(mix(sums[end] - sums[begin] + own[begin]) + tag[row].astype(np.uint64))
        chosen = _first_of_rows(row, (content, weights[begin] - weights[end]), differ + 1)
        rows.append(row[chosen])
        found.append(content[chosen])
        # Sets with many empty classes may have only these in common; they also share one of their rarest n-grams.
        few = (np.bincount(row, minlength=len(n)) <= differ) & (differ > 0)
        if few.any():
            at = np.flatnonzero(few[owner])
            at = at[_first_of_rows(owner[at], (names[at], -weight[at]), levels.rare(n))]
            rows.append(owner[at])
            found.append(mix(names[at] + mix(tag[owner[at]].astype(np.uint64))))
    return (np.concatenate(rows), np.concatenate(found)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _signatures(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each text: id, tag, n (n-grams), two names of its set, and the names that it shares with linked sets."""
    counts = np.maximum(_gram_counts(texts, size), 1)
    weights = texts.sparkSession.sparkContext.broadcast((1 + 8 * np.log2(counts.max() / counts)).astype(np.uint8))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                names, edge = gram_sets(data, offsets, size)
                n = np.diff(edge)
                sums = [np.append(np.uint64(0), np.cumsum(mix(names ^ np.uint64(c))))[edge] for c in (1, 2)]
                owner, regions = region_names(names, edge, weights.value[(names % np.uint64(CELLS)).astype(np.int64)].astype(np.int64), percent)
                order = np.argsort(owner, kind="stable")
                cut = np.searchsorted(owner[order], np.arange(len(n) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(n)), batch.column("tag").slice(row, len(n)), pa.array(n, pa.int64()),
                     *(pa.array((s[1:] - s[:-1]).view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(regions[order].view(np.int64)))],
                    ["id", "tag", "n", "set", "set2", "names"],
                )

    return stored(texts.mapInArrow(sign, "id long, tag long, n long, set long, set2 long, names array<long>"), "jaccard")


def _possible_links(signatures: DataFrame) -> DataFrame:
    """Pairs (u, v) of names of sets that connect all sets of a region."""

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each name of a batch, with its smallest set, and one for each other set linked with that."""
        for batch in batches:
            lists = batch.column("names")
            sets = np.repeat(batch.column("set").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
            names = lists.flatten().to_numpy()
            order = np.lexsort((sets, names))
            names, sets = names[order], sets[order]
            new = np.append(True, names[1:] != names[:-1])[: len(names)]
            least = sets[new][np.cumsum(new) - 1]
            keep = new | np.append(False, sets[1:] != sets[:-1])[: len(names)]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (np.where(new, names, sets), sets, least)], ["name", "set", "least"])

    rows = signatures.select("set", "names").filter("n > 0").mapInArrow(by_name, "name long, set long, least long")
    met = rows.withColumn("v", F.min("least").over(Window.partitionBy("name"))).filter("set != v or least != v")
    return met.select(F.explode(F.array("set", "least")).alias("u"), "v").filter("u != v").distinct()


class Region:
    """Sets that are joined by their Jaccard distances; `label` is the lowest index that each one is linked with so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent, self.compared = np.array([len(s) for s in sets], np.int64), percent, 0
        self.begin, self.label = np.cumsum(self.sizes) - self.sizes, np.arange(len(sets))
        owner = np.repeat(self.label, self.sizes)
        _, grams, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
        # N-grams are numbered from rare to frequent in the region; each set starts with its rarest.
        order = np.empty(len(count), np.int64)
        order[np.argsort(count, kind="stable")] = np.arange(len(count))
        self.grams = order[grams]
        self.grams = self.grams[np.lexsort((self.grams, owner))]
        self.rare = Levels(percent, 1).rare(self.sizes)
        at = self._places(self.label, self.rare)
        by_gram = np.argsort(self.grams[at], kind="stable")
        self.holders, self.first = owner[at][by_gram], np.searchsorted(self.grams[at][by_gram], np.arange(len(count) + 1))
        self.own = np.zeros(len(count), np.int32)

    def _places(self, sets: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Where the first `most` n-grams of each of the sets stand."""
        return np.arange(most.sum()) + np.repeat(self.begin[sets] - (np.cumsum(most) - most), most)

    def distances(self, i: int, others: np.ndarray) -> np.ndarray:
        """Link set i with those of the others that are similar enough; returns its distances to them."""
        mine, size = self.grams[self.begin[i] : self.begin[i] + self.sizes[i]], self.sizes[others]
        self.own[mine] = 1
        shared = np.add.reduceat(self.own[self.grams[self._places(others, size)]], np.cumsum(size) - size)
        self.own[mine] = 0
        self.compared += len(others)
        either = self.sizes[i] + size - shared
        linked = self.label[others[shared * 100 >= self.percent * either]]
        if len(linked):
            met = np.zeros(len(self.label), bool)
            met[linked] = met[self.label[i]] = True
            self.label[met[self.label]] = min(linked.min(), self.label[i])
        return 1 - shared / either

    def compare(self, i: int, cell: np.ndarray) -> None:
        """Link set i with the similar sets of a cell (a mask) that share one of its rarest n-grams."""
        rare = self.grams[self.begin[i] : self.begin[i] + self.rare[i]]
        size = self.first[rare + 1] - self.first[rare]
        others = np.unique(self.holders[np.arange(size.sum()) + np.repeat(self.first[rare] - (np.cumsum(size) - size), size)])
        low, high = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        others = others[cell[others] & (low * 100 >= high * self.percent)]
        while len(others := others[self.label[others] != self.label[i]]):
            self.distances(i, others[:AT_ONCE])
            others = others[AT_ONCE:]

    def windows(self, pivots: list[int], cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of the sets of a cell to each pivot, and whether they belong to its Voronoi cell or the window around it."""
        d = np.array([self.distances(p, cell) for p in pivots]) if len(cell) else np.zeros((len(pivots), 0))
        return d, d <= d.min(0) + 2 * (1 - self.percent / 100) + 1e-9

    def join(self, cell: np.ndarray) -> None:
        """Find all groups of links in a cell."""
        if len(cell) > 4 * PIVOTS:
            _, near = self.windows(cell[:: len(cell) // PIVOTS][:PIVOTS].tolist(), cell)
            parts = [cell[part] for part in near]
            if sum(map(len, parts)) <= 1.5 * len(cell) and max(map(len, parts)) < len(cell):
                for part in parts:
                    self.join(part)
                return
        # Sets in one group need no further comparison with each other.
        groups, size = np.unique(self.label[cell], return_counts=True)
        inside = np.zeros(len(self.label), bool)
        inside[cell] = True
        for i in cell[self.label[cell] != groups[size.argmax()]] if len(cell) else cell:
            self.compare(i, inside)


def _sets(table: pa.Table, size: int) -> list[np.ndarray]:
    """The n-grams of packed texts."""
    sets = []
    for _, data, offsets in chunks(pa.array(unpacked(table.column("size"), table.column("packed")), pa.large_binary())):
        names, edge = gram_sets(data, offsets, size)
        sets += [names[a:b] for a, b in zip(edge[:-1], edge[1:], strict=True)]
    return sets


def _joined(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (u, v), v the smaller, that join each group of similar sets of regions that fit a task."""

    def join(table: pa.Table) -> pa.Table:
        region, keys = Region(_sets(table, size), percent), table.column("key").to_pylist()
        region.join(np.arange(len(keys)))
        least: dict[int, str] = {}
        for label, key in zip(region.label.tolist(), keys, strict=True):
            least[label] = min(least.get(label, key), key)
        links = [(key, least[label]) for label, key in zip(region.label.tolist(), keys, strict=True) if key != least[label]]
        return pa.table({"u": pa.array([u for u, _ in links], pa.string()), "v": pa.array([v for _, v in links], pa.string())})

    return members.groupBy("region").applyInArrow(join, "u string, v string")


def _divided(members: DataFrame, size: int, percent: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Divide regions of more than `most` n-grams once, by pivots: links with pivots, and members of the smaller regions.

    members: as MEMBER, with `parts`, the number of tasks that a region needs.
    """
    key = F.struct("key", "n", "size", "packed")
    drawn = [F.min_by(key, F.xxhash64("key", F.lit(i))).alias(f"p{i}") for i in range(PIVOTS)]
    pivots = members.groupBy("region").agg(F.max("parts").alias("parts"), *drawn)
    pivots = pivots.select("region", "parts", F.explode(F.array_distinct(F.array(*(f"p{i}" for i in range(PIVOTS))))).alias("p"))
    pivots = pivots.select("region", "parts", "p.*", F.lit(True).alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    part = F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part")
    rows = members.select("region", "parts", "key", "n", "size", "packed", F.lit(False).alias("pivot"), part).unionByName(pivots)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "descending"), ("key", "ascending")])
        count = sum(table.column("pivot").to_pylist())
        own, keys = table.slice(count), table.column("key").to_pylist()[:count]
        d, near = Region(_sets(table, size), percent).windows(list(range(count)), np.arange(count, table.num_rows))
        alike = d <= 1 - percent / 100 + 1e-9
        pick = lambda chosen: pa.array([[keys[i] for i in np.flatnonzero(c)] for c in chosen.T], pa.list_(pa.string()))
        return own.drop_columns(["pivot", "part"]).append_column("alike", pick(alike)).append_column("cells", pick(near))

    schema = f"{MEMBER}, parts long, alike array<string>, cells array<string>"
    placed = stored(rows.groupBy("region", "part").applyInArrow(place, schema), "jaccard")
    whole = placed.groupBy("region").agg(F.sum("n").alias("all"), F.sum(F.size("cells") * F.col("n")).alias("copied"))
    cells = placed.select("region", "n", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(F.sum("n").alias("n")).groupBy("region").agg(F.max("n").alias("largest"))
    centre = placed.select("region", "n", F.explode("alike").alias("cell")).groupBy("region", "cell").agg(F.sum("n").alias("n"))
    centre = centre.groupBy("region").agg(F.max_by("cell", F.struct("n", "cell")).alias("centre"))
    known = placed.join(whole.join(cells, "region").join(centre, "region"), "region")
    gains = (F.col("copied") <= 1.5 * F.col("all")) & (F.col("largest") <= 0.9 * F.col("all"))
    smaller = known.filter(gains).withColumn("cell", F.explode("cells")).withColumn("region", F.concat_ws(".", "region", "cell"))
    # All sets alike to the centre are one group; the others are compared with all, one block with one block.
    apart = known.filter(~gains).withColumn("other", ~F.array_contains("alike", F.col("centre")))
    blocks = apart.groupBy("region").agg(F.ceil(F.sum(F.when(F.col("other"), F.col("n"))) / most).alias("others"))
    apart = apart.join(blocks.filter("others > 0"), "region")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n).cast("int") - 1)
    block = lambda n: F.pmod(F.xxhash64("key", F.lit(1)), F.col(n)).cast("int")
    pairs = F.transform(numbers("others"), lambda o: F.concat_ws(":", "region", o, block("parts")))
    own = F.when(F.col("other"), F.transform(numbers("parts"), lambda p: F.concat_ws(":", "region", block("others"), p))).otherwise(F.array())
    compared = apart.withColumn("region", F.explode(F.array_union(pairs, own)))
    links = placed.select(F.col("key").alias("u"), F.explode("alike").alias("v")).filter("u != v")
    columns = ["region", "key", "n", "size", "packed"]
    return links, smaller.select(*columns, F.lit(False).alias("final")).unionByName(compared.select(*columns, F.lit(True).alias("final")))


def _links(members: DataFrame, size: int, percent: int, most: int) -> DataFrame:
    """Links (u, v) that join each group of similar sets. members: as MEMBER."""
    found, members = [], members.withColumn("final", F.lit(False))
    while True:
        members = stored(members, "jaccard")
        large = members.filter("not final").groupBy("region").agg(F.ceil(F.sum("n") / most).alias("parts")).filter("parts > 1")
        if large.isEmpty():
            break
        found.append(_joined(members.join(large, "region", "left_anti"), size, percent))
        links, members = _divided(members.join(large, "region"), size, percent, most)
        found.append(links)
    links = _joined(members, size, percent)
    for more in found:
        links = links.unionByName(more)
    return links


def link_similar_texts(
    documents: DataFrame, size: int = 3, percent: int = 90, id_column: str = "doc_id", text_column: str = "text", most: int = REGION_GRAMS
) -> DataFrame:
    """Group texts that are linked by similar sets of word n-grams: doc_id, tag, n_shingles, component_id, first.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two texts are linked if the n-grams that
    they share are at least `percent` hundredths of those in either. component_id is the smallest id that can be reached by links,
    the text's own one included; null ids count only where there are no others. A text without words is linked with nothing. `tag`
    tells texts of the same id apart, and `first` marks the text with the smallest id of each group. Other columns are ignored.
    `most`: n-grams that one task compares.
    """
    texts = keyed(documents, id_column, text_column)
    signatures = _signatures(texts, size, percent)
    key = F.concat(F.hex("set"), F.lit("-"), F.hex("set2")).alias("key")
    rows = signatures.select("id", "tag", "n", "set", key)
    regions = stored(connected_components(_possible_links(signatures)), "jaccard")
    # One text for each different set of a region.
    members = (
        rows.filter("n > 0").join(regions.withColumnRenamed("node", "set"), "set")
        .groupBy("component", "key").agg(F.min(F.struct("id", "tag")).alias("first"), F.max("n").alias("n"))
        .select("component", "key", "n", "first.*")
    )
    placed = packed_texts(texts).join(members.hint("shuffle_hash"), ["id", "tag"])
    placed = placed.select(F.col("component").cast("string").alias("region"), "key", "n", "size", "packed")
    links = connected_components(_links(placed, size, percent, most))
    groups = links.select(F.col("node").alias("key"), "component")
    alone = F.concat_ws(":", "id", "tag")
    named = rows.join(groups, "key", "left").select("id", "tag", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).otherwise(alone).alias("group"))
    least = named.groupBy("group").agg(F.min(F.when(F.col("id") != NO_ID, F.col("id"))).alias("component_id"), F.min(F.struct("id", "tag")).alias("first"))
    own = F.when(F.col("id") != NO_ID, F.col("id"))
    return named.join(least, "group").select(
        own.alias("doc_id"), "tag", F.col("n").alias("n_shingles"), "component_id", (F.struct("id", "tag") == F.col("first")).alias("first")
    )


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of similar texts, with all its columns; of repeated rows one stays."""
    linked = stored(link_similar_texts(documents, size, percent).filter("first").groupBy("doc_id", "tag").count(), "jaccard")
    keys = linked.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("tag").alias("_tag"), F.col("count").alias("_rows"))
    same = (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id")) & (text_tag("text") == F.col("_tag"))
    if linked.filter("count > 1").isEmpty():
        return documents.join(keys.hint("shuffle_hash"), same, "left_semi")
    found = documents.join(keys.hint("shuffle_hash"), same)
    repeated = found.filter("_rows > 1").dropDuplicates(["_id", "_tag"])
    return found.filter("_rows = 1").unionByName(repeated).select(*documents.columns)
