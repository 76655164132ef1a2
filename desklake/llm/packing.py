"""Packing: documents as token sequences of one length, balanced by attention cost.

Each task tokenises its documents and packs them in groups of bounded size. A document's cost is
estimated as a linear plus a quadratic term of its length, since attention compares all its tokens.
Documents are dealt by falling cost, each to the sequence of least cost that has room for it; only when
no sequence has, it is cut. A group gets no more sequences than its tokens need, so it leaves less than
one sequence of padding. Nothing is shuffled, and a repeated task gives the same sequences again.

Defined results: a NULL or empty text is the closing token alone; longer texts than a sequence fill
whole sequences first; repeated rows are packed one by one; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from desklake.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: Tokens packed together; bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: Cost of a piece of n tokens: n + QUADRATIC * n * n (projections against attention scores).
QUADRATIC = 1 / 4096
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


@lru_cache(maxsize=1)
def encoder(ranks_file: str):
    """Byte-level encoder of a rank file, loaded once per worker. Tokens that the vocabulary's JSON file beside it
    adds are recognised where their text occurs."""
    import tiktoken
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str | None, ranks_file: str, end_id: int = END_ID) -> np.ndarray:
    """The text's token ids and the closing id. Very long texts never become Python numbers."""
    text, encode = text or "", encoder(ranks_file)
    ids = encode.encode_to_numpy(text, allowed_special="all")
    return np.append(ids, end_id).astype("<u4")


def cost(length, quadratic: float = QUADRATIC):
    return length + quadratic * length * length


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[Piece]:
    """Places for documents of the given lengths; every token lies in exactly one piece."""
    pieces, rest, sequences = [], [], 0
    for d, n in enumerate(lengths):
        whole = n // capacity
        pieces += [Piece(d, i * capacity, capacity, sequences + i, 0) for i in range(whole)]
        sequences += whole
        if n % capacity:
            rest.append((n % capacity, d, whole * capacity))
    open_ = -(-sum(n for n, _, _ in rest) // capacity)
    load, room = np.zeros(open_), np.full(open_, capacity)
    for n, d, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            fits = room >= n
            s = int(np.argmin(np.where(fits if fits.any() else room > 0, load, np.inf)))
            part = min(n, int(room[s]))
            pieces.append(Piece(d, start, part, sequences + s, capacity - int(room[s])))
            load[s] += cost(part)
            room[s] -= part
            n, start = n - part, start + part
    return pieces


def packed(documents: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and a checksum of its ids."""
    def rows(ids: list[np.ndarray], docs: list, first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(i) for i in ids], capacity)
        columns = zip(*((docs[p.document], p.start, p.length, zlib.crc32(ids[p.document][p.start:p.start + p.length].tobytes()),
                         len(ids[p.document]), first + p.sequence, p.offset) for p in pieces))
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
        return batch, max(p.sequence for p in pieces) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        ids, docs, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(token_ids(text.as_py(), ranks_file, end_id))
                docs.append(doc.as_py())
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    out, used = rows(ids, docs, first)
                    yield out
                    ids, docs, held, first = [], [], 0, first + used
        if ids:
            yield rows(ids, docs, first)[0]

    return documents.select("doc_id", "text").mapInArrow(work, SCHEMA)


def ranks_path(folder: str | None = None) -> str:
    """Rank file of the byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed(read_table(spark, folder, "documents"), ranks_path())
