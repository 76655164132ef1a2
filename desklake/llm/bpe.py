"""Byte-pair encoding and decoding as streams, for vocabularies that mark the ends of words.

Encoding is a transducer that reads a word from left to right and emits a token once no later letter can
change it. How far ahead it must read follows from the merge list alone (``lookahead``), so a word of any
length needs constant memory. Decoding is a state machine over the tokens' bytes that gives out text as soon
as a character is whole.

The vocabulary file is in the JSON format of the ``tokenizers`` library, and ids and decoded texts are the same
as there: texts are composed, put in lower case and cut at white space, letters, digits and other characters;
added tokens are recognised where their text occurs.

Defined results: a NULL or empty text has no ids and decodes to an empty text; repeated rows are encoded alike;
an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.sources.tables import read_table

#: Encoded words that a worker remembers at most, and the longest word among them.
REMEMBERED, LONGEST_REMEMBERED = 150_000, 64
#: Characters of a text encoded at a time; a slice ends at white space.
SLICE = 1 << 16
#: Documents handled together in a task.
ROWS = 500

_WORD, _SPACE = re.compile(r"[^\t-\r ]+"), re.compile(r"[\t-\r ]")
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable bytes for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Letters after a token that may still change it.

    Two texts that part at some place are merged alike up to a border left of it. A merge of ``a`` and ``b``
    across the border moves it to the start of ``a``. A later merge moves it again only if its right side
    starts with that ``a``. The longest such chain, in merge order, is as far as any difference reaches.
    """
    reach: dict[str, int] = {}
    for a, b in merges:
        so_far = max(reach.get(b[:k], 0) for k in range(1, len(b) + 1))
        reach[a] = max(reach.get(a, 0), so_far + len(a))
    return max(reach.values(), default=0)


class Vocabulary:
    """A vocabulary file with its merges, ready to encode and decode."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as source:
            content = json.load(source)
        model = content["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end = model["end_of_word_suffix"]
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.ids = {token: np.uint32(i).tobytes() for token, i in model["vocab"].items()}
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in content["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.ahead = lookahead(merges)
        self.window = self.ahead + max(len(a + b) for a, b in merges)
        self.letters = byte_letters()
        named = {**model["vocab"], **{t["content"]: t["id"] for t in content["added_tokens"]}}
        self.spelled = [b""] * (max(named.values()) + 1)
        for token, i in named.items():
            self.spelled[i] = token.encode()
        #: Ids of words, and of the units that words are made of.
        self.known: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def merged(self, parts: list[str]) -> list[str]:
        """``parts`` after all merges, the earliest merge first and from left to right."""
        last = len(self.rank)
        rank = lambda i: self.rank.get((parts[i], parts[i + 1]), last) if 0 <= i < len(parts) - 1 else last
        ranks = [self.rank.get(pair, last) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < last:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            ranks[max(at - 1, 0):at + 2] = [rank(i) for i in range(max(at - 1, 0), min(at + 1, len(parts) - 1))]
        return parts

    def tokens(self, unit: str) -> Iterator[str]:
        """Tokens of one unit (letters that stand for its bytes), each emitted once it is stable."""
        at = 0
        while len(unit) - at > self.window:
            begin = at
            for token in self.merged(list(unit[at:at + self.window])):
                if at + len(token) - begin > self.window - self.ahead:
                    break
                yield token
                at += len(token)
        yield from self.merged([*unit[at:-1], unit[-1] + self.end])

    def encode_unit(self, unit: str) -> bytes:
        ids = b"".join([self.ids[t] for t in self.tokens("".join([self.letters[b] for b in unit.encode()]))])
        if len(unit) <= LONGEST_REMEMBERED:
            self.units[unit] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        """Ids of the text between two white spaces, as little-endian 32-bit numbers."""
        out = []
        for part in self.split_added.split(word) if self.split_added else [word]:
            if part in self.added:
                out.append(self.added[part])
                continue
            # A capital sigma becomes the same small letter at the end of a word as elsewhere.
            for unit in _UNITS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()):
                out.append(self.units.get(unit) or self.encode_unit(unit))
        return b"".join(out)

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Ids of a text, slice by slice."""
        text, at = text or "", 0
        while at < len(text):
            gap = _SPACE.search(text, at + SLICE)
            words, at = _WORD.findall(text, at, gap.start() if gap else len(text)), gap.end() if gap else len(text)
            for memory in (self.known, self.units):
                if len(memory) > REMEMBERED:
                    memory.clear()
            for word in words:
                if word not in self.known and len(word) <= LONGEST_REMEMBERED:
                    self.known[word] = self.encode_word(word)
            yield b"".join([self.known[w] if w in self.known else self.encode_word(w) for w in words])


class Decoder:
    """Text of a stream of ids. A character whose bytes have not all arrived waits for the rest."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.spelled, self.state, self.between = vocabulary.spelled, codecs.getincrementaldecoder("utf-8")("replace"), b""

    def feed(self, ids: bytes) -> str:
        """The text that is certain after some more ids (little-endian 32-bit numbers)."""
        if not ids:
            return ""
        spelled = b" ".join([self.spelled[i] for i in np.frombuffer(ids, "<u4").tolist()])
        text, self.between = self.state.decode(self.between + spelled), b" "
        return text

    def close(self) -> str:
        return self.state.decode(b"", final=True)


@lru_cache(maxsize=1)
def vocabulary(file: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per worker."""
    return Vocabulary(file)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encoded(documents: DataFrame, file: str) -> DataFrame:
    """``doc_id, ids`` (little-endian 32-bit numbers) of every document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(file)
        for batch in slices(batches):
            ids = [b"".join(words.encode(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, ids binary")


def decoded(tokens: DataFrame, file: str) -> DataFrame:
    """``doc_id, ids, text``: encoded documents with the text that their ids spell."""
    def text_of(ids: bytes) -> str:
        decoder = Decoder(vocabulary(file))
        return "".join([decoder.feed(ids[at:at + 4 * SLICE]) for at in range(0, len(ids), 4 * SLICE)]) + decoder.close()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([text_of(ids.as_py()) for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "ids", "text"])
    return tokens.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids binary, text string")


def vocabulary_path(folder: str | None = None) -> str:
    """File of the word-end vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    file = vocabulary_path()
    return decoded(encoded(read_table(spark, folder, "documents"), file), file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
