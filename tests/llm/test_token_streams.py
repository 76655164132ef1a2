"""Byte-pair encoding as a stream, against the tokenizers library on the same vocabulary."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from desklake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with white space of all kinds, composed and split accents, digits, emoji, added tokens and broken words.
ODD = ["", " \t\n", "don't WE'LL 's", "ÉCOLE école", "ΟΔΟΣ ΣΑΣ İstanbul", "x<|endoftext|>y <|startoftext|>", "a b　c\x1cd\x85e",
       "漢字かな 한글 ½²٣", "👩‍👩 🏽🇩🇪", "\x00\x7f​", "#$%^ &*()_-+", "the " * 9]


@pytest.fixture(scope="module")
def words():
    return bpe.Vocabulary(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def _check(words, library, text):
    ids = b"".join(words.encode(text))
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want, ascii(text[:60])
    decoder = bpe.Decoder(words)
    spelled = "".join(decoder.feed(ids[i:i + 12]) for i in range(0, len(ids), 12)) + decoder.close()
    assert spelled == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(words, library, text):
    _check(words, library, text)


def test_random_texts(words, library):
    draw = random.Random(4)
    for _ in range(500):
        pool = "".join(draw.sample(ODD, 3)) or " "
        _check(words, library, "".join(draw.choice(pool) for _ in range(draw.randint(1, 60))))


def test_words_longer_than_the_window_are_emitted_piece_by_piece(words, library):
    draw = random.Random(5)
    for parts in (["a"], ["th", "e"], ["in", "g", "er", "an", "s", "t"], list("etaoinshrdlu")):
        _check(words, library, "".join(draw.choice(parts) for _ in range(3 * words.window)))


def test_lookahead_follows_chains_of_merges():
    assert bpe.lookahead([("a", "b")]) == 1
    # "b c" can take the b that "a b" wants, and so change what lies before it.
    assert bpe.lookahead([("b", "c"), ("a", "b")]) == 2
    assert bpe.lookahead([]) == 0


def test_decoder_waits_for_whole_characters(words):
    class Bytes:
        spelled = ["é".encode()[:1], "é".encode()[1:]]
    decoder = bpe.Decoder(Bytes)
    one = lambda i: np.uint32(i).tobytes()
    assert decoder.feed(one(0)) == ""
    decoder.between = b""
    assert decoder.feed(one(1)) == "é"
    assert decoder.feed(b"") == "" and decoder.close() == ""


def test_documents_round_trip(spark, library):
    # Repeated rows, NULL and a long text; a column named like one of the results.
    rows = [(1, "One text, twice", 5), (1, "One text, twice", 5), (2, None, 5), (3, "long " * 30_000, 5), (4, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in bpe.decoded(bpe.encoded(docs, FILE), FILE).collect())
    want = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert got == sorted((i, ids, library.decode(ids, skip_special_tokens=False)) for (i, _, _), ids in zip(rows, want))
    assert bpe.encoded(docs.limit(0), FILE).count() == 0
