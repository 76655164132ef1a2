"""Near-duplicate documents: an exact Jaccard join over word shingles with count-vector R-trees.

Two documents link when their sets of four-word shingles overlap by at least 85 % of their union. The
result is each document's connected component, so the join looks for links between components only:

1. Documents with equal sets form one class; one of them stands for it.
2. Linked sets must share one of the first shingles in any fixed order, as many as may differ. Each
   class lists those, frequent shingles last, so that a passage that many documents share brings only
   documents together that consist of it.
3. Each class is compared with the class it shares most of them with; copies of one text meet here.
4. What may still link different components is found by R-trees. Shingles hash to 64 groups, the
   counts per group are a point, and the summed minima of two boxes bound the overlap of all pairs in
   them.

Texts are only fetched for pairs that can link by the parity of their sets: shingles hash to 1,024 bits,
each tells whether an odd number of them falls on it, and every shingle that only one set has flips one
bit at most. Long sets would flip half of them anyhow, so they are then compared by as many bits as fit
their length. Pairs that pass are verified on the full sets.

Frequent shingles are estimated from a bounded sample of documents; they set the order of work, never
a result. A list that many classes share is cut into slices whose pairs are dealt out.

Defined results: NULL or empty texts have no shingles and are their own component; texts of one to
three words have one shingle, all their words; repeated rows with one identifier count as copies; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.components import connected_components
from desklake.llm.stored import Stored, join_hot
from desklake.llm.words import each_text, mix
from desklake.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
GROUPS = 64
#: Bits that hold the parity of a set; longer sets have a second, longer one.
PARITY = 1024
#: Documents sampled to find frequent shingles, and in how many of them a frequent one occurs.
SAMPLE, FREQUENT = 20_000, 10
#: Classes of one shared shingle that one tree holds.
SLICE = 2_000
#: Identifiers up to which a filter on documents is broadcast (eight bytes each); else it is a shuffle join.
BROADCAST_IDS = 1_000_000


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingles of one text's words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sets_of(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id, shingles`` (sorted distinct 64-bit numbers)."""
    def work(batches):
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists([shingles(w, size) for w in each_text(batch.column(1))])],
                                             ["doc_id", "shingles"])
    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, shingles array<long>")


def frequent_shingles(documents: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """Shingles that occur in many of at most about ``SAMPLE`` documents, sorted. Their number is bounded by
    the sample's shingles over ``FREQUENT``."""
    step = -(-max(documents.count(), 1) // SAMPLE)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    found = (sets_of(sample, size).select(F.explode("shingles").alias("s")).groupBy("s").count()
             .where(F.col("count") >= FREQUENT).select("s").toPandas())
    return np.sort(found["s"].to_numpy(np.int64).view(np.uint64))


def parity(own: np.ndarray, bits: int = PARITY) -> bytes:
    """One bit per place, set if an odd number of the shingles falls on it."""
    return np.packbits(np.bincount((own >> np.uint64(9)) % np.uint64(bits), minlength=bits) & 1).tobytes()


def flipped(x: bytes, y: bytes) -> int:
    """Bits in which two parities differ. Their lengths are powers of two; the longer one is folded to the shorter."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def sketches(documents: DataFrame, frequent: np.ndarray, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: number of shingles, a checksum of the set, the first shingles in the common order,
    the counts per group and the set's parity."""
    def one(own: np.ndarray) -> tuple:
        n = len(own)
        if not n:
            return 0, 0, 0, own, b"", b"", None
        common = np.isin(own, frequent, assume_unique=True)
        first = np.concatenate((own[~common], own[common]))[:n - (-(-percent * n // 100)) + 1]
        counts = np.bincount((own >> np.uint64(3)) % np.uint64(GROUPS), minlength=GROUPS)
        counts = counts.astype("u1" if counts.max() < 256 else "<u4")
        marks = mix(own + np.uint64(1))
        return n, marks.sum(dtype=np.uint64).view(np.int64), np.bitwise_xor.reduce(marks).view(np.int64), first, counts.tobytes(), parity(own), parity(own, 1 << (n.bit_length() - 1)) if n >= 2 * PARITY else None

    def work(batches):
        for batch in _slices(batches):
            n, a, b, first, counts, odd, fine = zip(*(one(shingles(w, size)) for w in each_text(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), _lists(list(first)),
                 pa.array(counts, pa.binary()), pa.array(odd, pa.binary()), pa.array(fine, pa.binary())],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "first", "counts", "parity", "long_parity"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_shingles long, mark_a long, mark_b long, first array<long>, counts binary, parity binary, long_parity binary")


def counts_of(stored: list[bytes]) -> np.ndarray:
    """One row of counts per set; they take one byte each, or four where one doesn't fit."""
    return np.array([np.frombuffer(c, "u1" if len(c) == GROUPS else "<u4") for c in stored], np.int32).reshape(-1, GROUPS)


class CountTree:
    """R-tree over points ``counts`` that carry a list key, a component and a size.

    Points are packed in the order of key, component and size, so a box covers few keys and often one
    component; levels of boxes are built above them until one is left.
    """

    FAN = 16

    def __init__(self, key: np.ndarray, component: np.ndarray, size: np.ndarray, counts: np.ndarray, percent: int) -> None:
        self.order, self.percent = np.lexsort((size, component, key)), percent
        k, c, s, g = (x[self.order] for x in (key, component, size, counts))
        self.levels = [(k, k, c, c, s, g)]
        while len(self.levels[-1][0]) > 1:
            k0, k1, c0, c1, s, g = self.levels[-1]
            cut = np.arange(0, len(k0), self.FAN)
            self.levels.append((np.minimum.reduceat(k0, cut), np.maximum.reduceat(k1, cut), np.minimum.reduceat(c0, cut),
                                np.maximum.reduceat(c1, cut), np.minimum.reduceat(s, cut), np.maximum.reduceat(g, cut)))

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k0, k1, c0, c1, size, counts = self.levels[level]
        open_ = (k0[b] <= k1[a]) & (k0[a] <= k1[b]) & ~((c0[a] == c1[a]) & (c0[b] == c1[b]) & (c0[a] == c0[b]))
        a, b = a[open_], b[open_]
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), 100_000):
            x, y = a[at:at + 100_000], b[at:at + 100_000]
            most = np.minimum(counts[x], counts[y]).sum(axis=1, dtype=np.int64)
            keep[at:at + 100_000] = (100 + self.percent) * most >= self.percent * (size[x] + size[y])
        return a[keep], b[keep]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Points of one key and different components whose counts allow a link."""
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        i, j = (x.ravel() for x in np.meshgrid(np.arange(self.FAN), np.arange(self.FAN)))
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                differ = a != b
                yield self.order[a[differ]], self.order[b[differ]]
                continue
            n = len(self.levels[level - 1][0])
            for at in range(0, len(a), 4_000):
                x = (a[at:at + 4_000, None] * self.FAN + i).ravel()
                y = (b[at:at + 4_000, None] * self.FAN + j).ravel()
                inside = (x <= y) & (y < n)
                x, y = self._may_link(level - 1, x[inside], y[inside])
                if len(x):
                    todo.append((level - 1, x, y))


def tree_candidates(points: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs ``a < b`` of classes that share a list and may link by their counts and parities.

    ``points``: ``cell`` (list, or pair of slices of one), ``id``, ``component``, ``n_shingles``, ``counts``,
    ``parity`` (the longest there is). Pairs are tested where they are found: long texts have similar counts, and
    their pairs would grow with the square of a list.
    """
    def join(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, sizes, fine = rows["id"].to_numpy(), rows["n_shingles"].to_numpy(), rows["parity"].to_pylist()
        odd = np.array([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, PARITY // 64), axis=0) for p in fine])
        tree = CountTree(rows["cell"].to_numpy(), rows["component"].to_numpy(), sizes, counts_of(rows["counts"].to_pylist()), percent)
        for every_x, every_y in tree.pairs():
            for at in range(0, len(every_x), 100_000):
                x, y = every_x[at:at + 100_000], every_y[at:at + 100_000]
                most = (100 - percent) * (sizes[x] + sizes[y])
                near = (100 + percent) * np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1, dtype=np.int64) <= most
                x, y, most = x[near], y[near], most[near]
                near = np.array([min(len(fine[i]), len(fine[j])) * 8 == PARITY or (100 + percent) * flipped(fine[i], fine[j]) <= m
                                 for i, j, m in zip(x, y, most)], bool)
                a, b = np.minimum(ids[x], ids[y])[near], np.maximum(ids[x], ids[y])[near]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def work(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 50_000:
                continue
            rows = pa.Table.from_batches(held)
            cells = rows["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield from join(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield from join(pa.Table.from_batches(held))

    return (points.repartition("cell").sortWithinPartitions("cell").select("cell", "id", "component", "n_shingles", "counts", "parity")
            .mapInArrow(work, "a long, b long").distinct())


def may_link(pairs: DataFrame, sketched: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` without those whose sizes and parities rule out a link. ``sketched``: see ``sketches``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, x, y = (batch.column(i).to_pylist() for i in (2, 3, 4))
            near = pa.array([not p or not q or (100 + percent) * flipped(p, q) <= (100 - percent) * n for n, p, q in zip(sizes, x, y)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])

    for column in ("parity", "long_parity"):
        known = sketched.where("n_shingles > 0").select("doc_id", "n_shingles", column).distinct()
        side = lambda name: known.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col(column).alias(f"parity_{name}"))
        both = join_hot(join_hot(pairs, side("b"), ["b"]), side("a"), ["a"])
        pairs = both.select("a", "b", F.col("n_a") + F.col("n_b"), "parity_a", "parity_b").mapInArrow(compare, "a long, b long")
    return pairs.distinct()


def verified(pairs: DataFrame, documents: DataFrame, tables: Stored, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets overlap enough, as a stored table.

    The texts travel, not their sets: text compresses well, and 64-bit shingles don't.
    """
    since = len(tables.order)
    ids = tables.keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = tables.keep(documents.join(wanted, "doc_id", "left_semi"))
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [[shingles(w, size) for w in each_text(batch.column(i))] for i in (2, 3)]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            both = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64)
            linked = pa.array(100 * shared >= percent * (both - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(linked), batch.column(1).filter(linked)], ["a", "b"])

    both = join_hot(join_hot(pairs, side("b"), ["b"]), side("a"), ["a"]).select("a", "b", "text_a", "text_b")
    return tables.settle(both.mapInArrow(compare, "a long, b long").distinct(), since)


def near_duplicates(documents: DataFrame, tables: Stored, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    documents, since = documents.select("doc_id", "text"), len(tables.order)
    every = tables.keep(sketches(documents, frequent_shingles(documents, size), size, percent))
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = every.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = tables.keep(join_hot(every.select("doc_id", *same), classes, same, "left")
                          .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")))
    single = every.join(members.where("doc_id = id AND n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi")
    lists = single.select(F.explode("first").alias("key"), F.col("doc_id").alias("id"))
    shared_keys = lists.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    shared = tables.keep(join_hot(lists, shared_keys.drop("n"), ["key"]))

    best = (shared.where("id > least").groupBy("id", "least").count()
            .groupBy("id").agg(F.max_by("least", F.struct("count", -F.col("least"))).alias("a")))
    stars = tables.keep(may_link(best.select("a", F.col("id").alias("b")), every, percent))
    links = verified(stars, documents, tables, size, percent)
    found = tables.keep(connected_components(links, tables))

    placed = tables.keep(shared.select("key", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
                         .select("key", "id", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key", F.ceil(F.col("n") / SLICE).cast("int").alias("slices")))
    own = F.pmod(F.hash("id"), F.col("slices"))
    dealt = join_hot(placed, mixed, ["key"]).select("key", "id", "component", own.alias("own"),
                                                    F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    cells = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "component")
    known = every.select(F.col("doc_id").alias("id"), "n_shingles", "counts", F.coalesce("long_parity", "parity").alias("parity")).dropDuplicates(["id"])
    pairs = tables.keep(tree_candidates(cells.join(known, "id"), percent))
    more = verified(pairs, documents, tables, size, percent)
    merged = connected_components(links.unionByName(more), tables).withColumnRenamed("node", "id")
    groups = join_hot(members, merged, ["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return tables.settle(groups, since)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), Stored(spark, "jaccard_join"))


def without_near_duplicates(documents: DataFrame, tables: Stored, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` whose identifier is the smallest of its component, columns unchanged."""
    groups = near_duplicates(documents, tables, size, percent)
    return documents.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(documents.columns)
