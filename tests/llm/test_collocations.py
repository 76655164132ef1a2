"""Collocations against counting all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

from desklake.llm import collocations
from desklake.llm.stored import Stored


def plain_collocations(rows, at_least=10, inside=50, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        gone = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * often[q]}
        found = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def _found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, part int").repartition(3)
    return sorted(tuple(r) for r in collocations.collocations(docs, Stored(spark, "test"), **options).collect())


def _rows(n):
    draw = random.Random(8)
    marks = ["x", "y", "Z", "é", "w1", ".", " ", "\n", " ", "\t", ",", "q "]
    return [(draw.choice(["a", None]), "".join(draw.choice(marks) for _ in range(draw.randint(0, 300)))) for _ in range(n)]


def test_all_phrases_are_counted(spark):
    # NULL and empty texts, repeated rows, a language named like the one for NULL.
    rows = _rows(300) + [(None, None), ("b", ""), ("und", "x y x y")] + [("c", "New York, New York")] * 12 + [("c", "one two " * 20_000)]
    assert _found(spark, rows) == plain_collocations(rows)
    assert _found(spark, rows, at_least=3, inside=80, top=5) == plain_collocations(rows, 3, 80, 5)


def test_small_containers_burst_and_spill(spark, monkeypatch):
    for name, value in (("BURST", 40), ("HELD", 900), ("STEP_WORDS", 50)):
        monkeypatch.setattr(collocations, name, value)
    rows = _rows(60)
    trie = collocations.PhraseTrie()
    trie.add(collocations.phrases_of(*(collocations.np.arange(1, 500, dtype="u8"), collocations.np.zeros(499, "i8"))))
    assert len(trie.tables) > 10 and all(len(t) <= 41 for t in trie.tables)
    assert _found(spark, rows) == plain_collocations(rows)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), Stored(spark, "test")).count() == 0
