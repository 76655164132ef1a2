"""Language-model scores from a weighted backoff automaton.

The model is a smoothed bigram model over word tokens. Each word is a state; an observed successor is an
arc with its probability. A state's failure arc carries the backoff weight and leads to the root, which
knows every word of the corpus by its smoothed frequency. The state at a token is the word before it, so a
whole block of texts walks through its automaton in a few array operations.

Counts cover all words and word pairs of all training documents. Documents are stored in compressed blocks.
Each block sends its distinct words and pairs, with its own counts, to the tasks that add them up, and gets
the sums back in the order it asked; that makes the block's own part of the automaton. Every word or pair
travels once per block, pairs as short numbers, and no table of all pairs is ever written.

Defined results: a NULL or empty text is one end token; words never seen in training share the mass that
smoothing sets aside; repeated rows are scored alike; with no training documents every score is 0 for the
end token; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.stored import Stored
from desklake.llm.words import mix, word_numbers
from desklake.sources.tables import read_table

DISCOUNT = 0.5
#: Number of the token that ends every text.
END = np.uint64(0)
#: Number of the state that every text starts in.
START = np.uint64(1)
#: Text bytes per block of documents, and per part of the words and pairs that one task adds up.
BLOCK_BYTES = 24 << 20
#: Groups that first words of pairs are dealt to. Each is split further, so that no frequent word fills a part.
FIRST_WORD_GROUPS = 16

ASKED = "part long, block long, words array<long>, fan array<int>, next array<int>, n array<long>"
SUMS = "part long, block long, words array<long>, n array<long>, after array<long>"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all texts, each closed by ``END``, and the offsets of the texts."""
    words, offsets = word_numbers(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order of appearance, and the place of each number among them."""
    found = pa.array(numbers).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


def lists(arrays: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """An Arrow column with one list a row."""
    return pa.array([None if a is None else a.view(np.int64) if a.dtype == np.uint64 else a for a in arrays], pa.list_(kind))


class Block:
    """Tokens of a stored block: its words, its word pairs, and the place of every token among both."""

    def __init__(self, packed: bytes) -> None:
        self.docs = pa.ipc.open_stream(packed).read_all()
        numbers, self.offsets = tokens(self.docs["text"].combine_chunks())
        words, self.word = distinct(numbers)
        self.words = np.append(words, START)
        self.state = np.concatenate(([0], self.word[:-1]))
        self.state[self.offsets[:-1]] = len(words)
        pairs, place = distinct(self.state << 32 | self.word)
        order = np.argsort(pairs)
        self.pairs, rank = pairs[order], np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.pair = rank[place]
        self.training = np.repeat(~self.docs["held_out"].to_numpy(), np.diff(self.offsets))

    def word_counts(self) -> np.ndarray:
        """Occurrences of each word in training texts; for ``START``, the number of those texts."""
        n = np.bincount(self.word[self.training], minlength=len(self.words))
        n[-1] = self.training[self.offsets[:-1]].sum()
        return n

    def word_parts(self, parts: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each part and the places of the words that belong to it."""
        return split(mix(self.words) % np.uint64(parts))

    def pair_parts(self, parts: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each part and the places of the pairs that belong to it, in their order."""
        groups = min(parts, FIRST_WORD_GROUPS)
        first, then = mix(self.words), mix(self.words + np.uint64(1))
        a, b = self.pairs >> 32, self.pairs & 0xFFFFFFFF
        return split(first[a] % np.uint64(groups) + np.uint64(groups) * (mix(first[a] + then[b]) % np.uint64(-(-parts // groups))))


def split(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for places in np.split(order, cuts):
        yield int(part[places[0]]), places


def in_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``block, docs``: documents in compressed blocks of about ``block_bytes`` of text. Numbers of blocks are
    fixed only once the result is written."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([count]), pa.array([sink.getvalue().to_pybytes()])], ["block", "docs"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                held.append(part)
                size += part.nbytes
                if size >= block_bytes:
                    yield packed()
                    count, held, size = count + 1, [], 0
        if held:
            yield packed()
    return documents.mapInArrow(work, "block long, docs binary")


def _asked_pairs(blocks: DataFrame, parts: int) -> DataFrame:
    """Distinct word pairs of each block by part: the words in them, how many successors each has (``fan``),
    those successors as places among the words, and the pairs' training counts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                block = Block(packed.as_buffer())
                n, local = np.bincount(block.pair[block.training], minlength=len(block.pairs)), np.empty(len(block.words), np.int32)
                for part, places in block.pair_parts(parts):
                    a, b = block.pairs[places] >> 32, block.pairs[places] & 0xFFFFFFFF
                    used = np.zeros(len(block.words), bool)
                    used[a] = used[b] = True
                    used = np.flatnonzero(used)
                    local[used] = np.arange(len(used))
                    fan = np.bincount(local[a], minlength=len(used)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part]), pa.array([number]), lists([block.words[used]], pa.int64()), lists([fan], pa.int32()),
                         lists([local[b]], pa.int32()), lists([n[places]], pa.int64())], ["part", "block", "words", "fan", "next", "n"])
    return blocks.mapInArrow(work, ASKED)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each row's end."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())


def add_pairs(asked: pa.Table) -> pa.Table:
    """Sums of the pairs of one part, for each block in its order; and without a block, how many different
    successors each word has in this part."""
    words, ends = _flat(asked["words"])
    words, place = distinct(words)
    first = np.repeat(place, _flat(asked["fan"])[0])
    then, cuts = _flat(asked["next"])
    starts = np.concatenate(([0], ends[:-1]))
    then = place[then + np.repeat(starts, np.diff(cuts, prepend=0))]
    pairs, at = distinct(first << 32 | then)
    n = np.bincount(at, _flat(asked["n"])[0], len(pairs)).astype(np.int64)
    after = np.bincount(pairs[n > 0] >> 32, minlength=len(words))
    rows = len(asked)
    return pa.table({
        "part": pa.array([asked["part"][0].as_py()] * (rows + 1)), "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
        "words": lists([None] * rows + [words[after > 0]], pa.int64()), "n": lists([*np.split(n[at], cuts[:-1]), None], pa.int64()),
        "after": lists([None] * rows + [after[after > 0]], pa.int64())})


def _asked_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Distinct words of each block by part, with their training counts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                block = Block(packed.as_buffer())
                n = block.word_counts()
                for part, places in block.word_parts(parts):
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([number]), lists([block.words[places]], pa.int64()),
                                                      lists([n[places]], pa.int64()), lists([None], pa.int64())], ["part", "block", "words", "n", "after"])
    return blocks.mapInArrow(work, SUMS)


def _successors(sums: DataFrame, parts: int) -> DataFrame:
    """The successor numbers of ``add_pairs``, dealt to the parts of the words."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, after in zip(batch.column(0), batch.column(1)):
                words, after = (x.values.to_numpy() for x in (words, after))
                if len(words):
                    for part, places in split(mix(words.view(np.uint64)) % np.uint64(parts)):
                        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.nulls(1, pa.int64()), lists([words[places]], pa.int64()),
                                                          lists([None], pa.int64()), lists([after[places]], pa.int64())], ["part", "block", "words", "n", "after"])
    return sums.where("block IS NULL").select("words", "after").mapInArrow(work, SUMS)


def add_words(asked: pa.Table) -> pa.Table:
    """Counts and numbers of successors of one part's words, for each block in its order; and without a
    block, the number of training tokens and of different words among them."""
    words, ends = _flat(asked["words"])
    words, at = distinct(words)
    counted = np.repeat(asked["n"].is_valid().to_numpy(), np.diff(ends, prepend=0))
    n = np.bincount(at[counted], _flat(asked["n"])[0], len(words)).astype(np.int64)
    after = np.bincount(at[~counted], _flat(asked["after"])[0], len(words)).astype(np.int64)
    rows = [(b, at[i:j]) for b, i, j in zip(asked["block"].to_pylist(), np.concatenate(([0], ends[:-1])), ends) if b is not None]
    real = n[words != int(START)]
    return pa.table({
        "part": pa.array([asked["part"][0].as_py()] * (len(rows) + 1)), "block": pa.array([*(b for b, _ in rows), None], pa.int64()),
        "words": lists([None] * (len(rows) + 1), pa.int64()), "n": lists([*(n[a] for _, a in rows), np.array([real.sum()])], pa.int64()),
        "after": lists([*(after[a] for _, a in rows), np.array([(real > 0).sum()])], pa.int64())})


def score_texts(documents: DataFrame, held_out: Column, tables: Stored, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of all documents under a model of those that are not held out, smoothed by absolute discounting."""
    blocks = tables.keep(in_blocks(documents.select("doc_id", "text", held_out.alias("held_out")), block_bytes))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // block_bytes + 1
    pairs = tables.keep(_asked_pairs(blocks, parts).groupBy("part").applyInArrow(add_pairs, SUMS))
    words = tables.keep(_asked_words(blocks, parts).unionByName(_successors(pairs, parts)).groupBy("part").applyInArrow(add_words, SUMS))
    total, kinds = (int(x or 0) for x in words.where("block IS NULL").agg(F.sum(F.col("n")[0]), F.sum(F.col("after")[0])).first())

    def score_block(stored: pa.Table, sums: pa.Table) -> pa.Table:
        block = Block(stored["docs"][0].as_buffer())
        seen, after, both = np.zeros(len(block.words)), np.zeros(len(block.words)), np.zeros(len(block.pairs))
        of_words = sums["after"].is_valid().to_pylist()
        place = {(kind, part): i for i, (kind, part) in enumerate(zip(of_words, sums["part"].to_pylist()))}
        for part, places in block.word_parts(parts):
            seen[places], after[places] = (sums[c][place[True, part]].values.to_numpy() for c in ("n", "after"))
        for part, places in block.pair_parts(parts):
            both[places] = sums["n"][place[False, part]].values.to_numpy()
        # The possible unseen words share the reserved mass; they are taken to be one more than the known ones.
        unseen = DISCOUNT * kinds / (kinds + 1) / total if total else 1.0
        root = np.where(seen > 0, (seen - DISCOUNT) / max(total, 1), unseen)
        failure = np.where(seen > 0, DISCOUNT * after / np.maximum(seen, 1), 1)
        state, word = block.pairs >> 32, block.pairs & 0xFFFFFFFF
        arc = np.log10(np.maximum(both - DISCOUNT, 0) / np.maximum(seen[state], 1) + failure[state] * root[word])
        base = np.log10((seen + 1) / (total + kinds + 1))
        sums_of = lambda x: np.add.reduceat(x, block.offsets[:-1])
        return pa.table({
            "doc_id": block.docs["doc_id"], "held_out": block.docs["held_out"], "n_tokens": np.diff(block.offsets),
            "n_known": sums_of((seen > 0).astype(np.int64)[block.word]), "train_tokens": np.full(len(block.docs), total),
            "base_score": sums_of(base[block.word]), "score": sums_of(arc[block.pair])})

    sums = pairs.unionByName(words).where("block IS NOT NULL").select("block", "part", "n", "after")
    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score_block, RESULT)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out, Stored(spark, "lm_scoring"))
