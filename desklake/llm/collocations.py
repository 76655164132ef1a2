"""Collocations: phrases of two or three words that occur together more often than their parts explain.

Phrases are counted in HAT-tries. A task numbers the words it meets and keeps the counts in hash containers,
each of which holds a range of the trie that word numbers span. A container that grows too large bursts at the
next word; when all of them reach a bound, they are spilled as one sorted run per prefix partition. A partition
holds all phrases that begin with the same two words, and its runs from all tasks are merged together. Only
phrases that occur often enough leave that step, as exact counts.

Words are told apart by 64-bit numbers, which collide with a chance of about one in 10**17 per pair.

Defined results: NULL and empty texts have no words; a NULL language counts as ``und``; repeated rows count as often
as they occur; equal scores rank by count, then by phrase; an empty table gives an empty result; extra columns are
ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from desklake.llm.stored import Stored, join_hot
from desklake.llm.words import mix, word_spans
from desklake.sources.tables import read_table

#: Occurrences a phrase needs, the share of them (in percent) that a longer phrase may hold, and phrases per language.
AT_LEAST, INSIDE, TOP = 10, 50, 2000
#: Bits of a word's number in a phrase; three words fill one 64-bit number.
BITS = 21
#: Phrases a container and a whole trie hold; they bound a task's memory.
BURST, HELD = 32_768, 1_200_000
#: Words counted at a time, and text bytes per prefix partition.
STEP_WORDS, PART_BYTES = 200_000, 8 << 20
#: Slices that each language is ranked in first, so that no task ranks a whole language.
SLICES = 64

_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_GAP = _BREAK | np.isin(np.arange(256), [*b" \t"])
_SECOND, _THIRD = np.uint64(BITS), np.uint64(2 * BITS)
_WORD = np.uint64((1 << BITS) - 1)

RUN = "lang string, part long, size long, words binary, phrases binary, counts binary, spelled array<string>"
COUNTED = "lang string, a long, b long, c long, n long, word string"
_RUN = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("size", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary()),
                  ("counts", pa.binary()), ("spelled", pa.list_(pa.string()))])


class PhraseTrie:
    """Counts of phrases of one to three words.

    A phrase is one number: its words' numbers from the highest bits down, zero for no word. The containers
    (``tables``) cover ranges of these numbers that begin at ``starts``.
    """

    def __init__(self) -> None:
        self.starts, self.tables, self.size = np.zeros(1, np.uint64), [Counter()], 0
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.spelled: list[np.ndarray] = []

    def number(self, hashes: np.ndarray, spell) -> np.ndarray:
        """The words' numbers, new ones for new words. ``spell`` gives the text of words at some places."""
        distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        fresh = np.arange(len(self.hashes) + 1, len(self.hashes) + 1 + new.sum(), dtype=np.uint64)
        self.spelled.append(spell(first[new]))
        at = np.searchsorted(self.hashes, distinct[new])
        self.hashes, self.numbers = np.insert(self.hashes, at, distinct[new]), np.insert(self.numbers, at, fresh)
        return self.numbers[np.searchsorted(self.hashes, distinct)][places]

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        cuts = np.append(np.searchsorted(phrases, self.starts), len(phrases))
        for i in range(len(self.tables))[::-1]:
            if cuts[i] < cuts[i + 1]:
                table = self.tables[i]
                self.size -= len(table)
                table.update(phrases[cuts[i]:cuts[i + 1]].tolist())
                self.size += len(table)
                if len(table) > BURST:
                    self.burst(i)

    def burst(self, i: int) -> None:
        """Divide a container at the first word nearest its middle, or else at the second or third one."""
        table = self.tables[i]
        held = np.sort(np.fromiter(table, np.uint64, len(table)))
        middle = int(held[len(held) // 2])
        cut = next(c for c in (middle >> b << b for b in (2 * BITS, BITS, 0)) if c > held[0])
        upper = Counter({phrase: n for phrase, n in table.items() if phrase >= cut})
        self.tables[i:i + 1] = [Counter({phrase: n for phrase, n in table.items() if phrase < cut}), upper]
        self.starts = np.insert(self.starts, i + 1, np.uint64(cut))
        for k in (i + 1, i):
            if len(self.tables[k]) > BURST:
                self.burst(k)

    def spill(self, lang: str, parts: int) -> Iterator[pa.RecordBatch]:
        """All counts as a sorted run for each prefix partition; the trie is empty afterwards."""
        phrases = np.concatenate([np.fromiter(t.keys(), np.uint64, len(t)) for t in self.tables])
        counts = np.concatenate([np.fromiter(t.values(), np.int64, len(t)) for t in self.tables])
        hashes = np.zeros(len(self.hashes) + 1, np.uint64)
        hashes[self.numbers] = self.hashes
        spelled = np.concatenate([np.array([""], object), *self.spelled])
        first, second = hashes[phrases >> _THIRD], hashes[(phrases >> _SECOND) & _WORD]
        part = mix(first * np.uint64(31) + second) % np.uint64(parts)
        order = np.lexsort((phrases, part))
        phrases, counts, part = phrases[order], counts[order], part[order]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)])) if len(part) else np.zeros(1, np.int64)
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = phrases[a:b]
            used, places = np.unique(np.stack([own >> _THIRD, (own >> _SECOND) & _WORD, own & _WORD]), return_inverse=True)
            alone = own[own & np.uint64((1 << 2 * BITS) - 1) == 0] >> _THIRD
            rows.append({"lang": lang, "part": int(part[a]), "size": b - a, "words": hashes[used].tobytes(), "phrases": pressed(places),
                         "counts": pressed(counts[a:b]), "spelled": spelled[alone].tolist()})
        self.__init__()
        for at in range(0, len(rows), 200):
            yield pa.RecordBatch.from_pylist(rows[at:at + 200], _RUN)


def pressed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes together, then all second ones, compressed."""
    planes = numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpressed(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def phrases_of(numbers: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """All phrases of one to three neighbouring words of one piece."""
    first, two = numbers << _THIRD, pieces[:-1] == pieces[1:]
    pair = first[:-1][two] | numbers[1:][two] << _SECOND
    three = np.flatnonzero(two[:-1] & two[1:])
    return np.concatenate([first, pair, first[three] | numbers[three + 1] << _SECOND | numbers[three + 2]])


def counted(documents: DataFrame, parts: int, at_least: int) -> DataFrame:
    """Phrases ``a, b, c`` (word hashes, 0 for no word) that occur ``at_least`` times in a language, as ``n``; single
    words with their text; and rows of zeros, whose ``n`` sum up to all words of the language."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def count(lang: str, texts: pa.Array) -> None:
            hashes, offsets, data, starts, ends = word_spans(texts, _GAP)
            breaks = np.cumsum(_BREAK[data], dtype=np.int64)
            pieces = breaks[starts] + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) if len(starts) else starts
            spell = lambda at: np.array([data[starts[i]:ends[i]].tobytes().decode() for i in at.tolist()] + [None], object)[:-1]
            trie = tries.setdefault(lang, PhraseTrie())
            trie.add(phrases_of(trie.number(hashes, spell), pieces))

        for batch in batches:
            langs = batch.column(0).fill_null("und")
            for lang in pc.unique(langs).to_pylist():
                texts = batch.column(1).filter(pc.equal(langs, lang)).fill_null("")
                ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // (6 * STEP_WORDS)
                cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
                for a, b in zip(cuts, cuts[1:]):
                    count(lang, texts[a:b])
                    if sum(t.size for t in tries.values()) > HELD or len(tries[lang].hashes) > 1 << (BITS - 1):
                        for name, trie in tries.items():
                            yield from trie.spill(name, parts)
        for name, trie in tries.items():
            yield from trie.spill(name, parts)

    def merge(table: pa.Table) -> pa.Table:
        words, counts, spelled = [], [], []
        for row in table.select(["size", "words", "phrases", "counts", "spelled"]).to_pylist():
            words.append(np.frombuffer(row["words"], np.uint64)[unpressed(row["phrases"], 3 * row["size"])].reshape(3, -1))
            counts.append(unpressed(row["counts"], row["size"]))
            spelled += row["spelled"]
        words, counts = np.concatenate(words, axis=1), np.concatenate(counts).astype(np.int64)
        alone = words[1] == 0
        text = dict(zip(words[0][alone].tolist(), spelled))
        total = int(counts[alone].sum())
        order = np.lexsort(words[::-1])
        words, counts = words[:, order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], (words[:, 1:] != words[:, :-1]).any(axis=0))))
        n = np.add.reduceat(counts, first)
        often = n >= at_least
        a, b, c = words[:, first[often]]
        columns = [np.append(x, np.uint64(0)).view(np.int64) for x in (a, b, c)]
        names = [text[w] if not second else None for w, second in zip(a.tolist(), b.tolist())] + [None]
        return pa.table([pa.array([table["lang"][0].as_py()] * len(names)), *map(pa.array, columns), pa.array(np.append(n[often], total)),
                         pa.array(names, pa.string())], ["lang", "a", "b", "c", "n", "word"])

    return documents.select("lang", "text").mapInArrow(runs, RUN).groupBy("lang", "part").applyInArrow(merge, COUNTED)


def score(both: str, left: Column, right: Column) -> Column:
    """``floor(1000000 * both**2 / (left * right))`` in whole numbers of up to 38 digits."""
    wide = lambda n: n.cast("decimal(14,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(F.col(both)) * wide(F.col(both)), wide(left) * wide(right))


def collocations(documents: DataFrame, tables: Stored, at_least: int = AT_LEAST, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times scores by its weakest cut into two parts, which occur ``l`` and ``r`` times. Phrases
    that mostly (``inside`` percent) lie in one longer phrase are left out.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = tables.keep(counted(documents, size // PART_BYTES + 1, at_least))
    totals = known.where("a = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    single = known.where("a != 0 AND b = 0")
    pairs, triples = known.where("b != 0 AND c = 0"), known.where("c != 0")

    def word(column: str, count: str, text: str) -> DataFrame:
        return single.select("lang", F.col("a").alias(column), F.col("n").alias(count), F.col("word").alias(text))

    def pair(first: str, second: str, count: str) -> DataFrame:
        return pairs.select("lang", F.col("a").alias(first), F.col("b").alias(second), F.col("n").alias(count))

    inner = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"))))
    within = triples.select("lang", "n", inner.alias("p")).groupBy("lang", "p.a", "p.b").agg(F.max("n").alias("longer"))
    two = join_hot(pair("a", "b", "f"), within, ["lang", "a", "b"], "left")
    two = two.where(F.coalesce(100 * F.col("longer") < inside * F.col("f"), F.lit(True)))
    two = join_hot(join_hot(two, word("a", "l", "first"), ["lang", "a"]), word("b", "r", "second"), ["lang", "b"])
    two = two.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "f", "l", "r", score("f", F.col("l"), F.col("r")).alias("score"))
    three = triples.select("lang", "a", "b", "c", F.col("n").alias("f"))
    three = join_hot(join_hot(three, pair("b", "c", "r1"), ["lang", "b", "c"]), pair("a", "b", "l2"), ["lang", "a", "b"])
    for column, count, text in (("a", "l1", "first"), ("b", "middle", "second"), ("c", "r2", "third")):
        three = join_hot(three, word(column, count, text), ["lang", column])
    cuts = [F.struct(score("f", F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
            for k in (1, 2)]
    three = (three.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "f", F.least(*cuts).alias("cut"))
             .select("lang", "phrase", "f", "cut.l", "cut.r", "cut.score"))
    found = two.unionByName(three)
    best = [F.desc("score"), F.desc("f"), "phrase"]
    early = found.withColumn("slice", F.pmod(F.hash("phrase"), F.lit(SLICES)))
    early = early.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("rank") <= top)
    ranked = early.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"), Stored(spark, "collocations"))
