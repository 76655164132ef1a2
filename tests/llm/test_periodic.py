"""Periodic runs of words against a search of all periods at all places."""

import hashlib
import random

from pyspark.sql import functions as F

from desklake.llm import periodic


def plain_runs(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(
                    all(words[i + k] == words[i + k + p] for k in range(length - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_all_runs_of_random_texts():
    draw, total = random.Random(6), 0
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):
            kinds, words = draw.choice([1, 2, 3, 20, 1000]), []
            for _ in range(draw.randint(0, 4)):
                unit = [b"%d" % draw.randrange(kinds) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 70]))]
                words += (unit * draw.randint(1, 7))[draw.randrange(len(unit)):] + [b"%d" % draw.randrange(kinds) for _ in range(draw.randint(0, 9))]
            texts.append(words)
        for words, (runs, collapsed) in zip(texts, periodic.runs_of(texts)):
            want = plain_runs(words)
            assert [tuple(r) for r in runs.tolist()] == want
            gone = {i for s, n, q in want for i in range(s + q, s + n)}
            assert collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone)
            total += len(want)
    assert total > 500


def test_report_of_odd_documents(spark):
    # Repeated rows, NULL, empty and white-space texts, one run, a run in a long text, ties, a clashing column.
    unit = " ".join(f"u{i}" for i in range(900))
    rows = [(1, "a " * 6), (1, "a " * 6), (2, None), (3, ""), (4, " \n\t"), (5, "a a a a a"), (6, f"x {unit} {unit} {unit} {unit} u0 y"),
            (7, "b b b b b b c d d d d d d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    row = lambda r: (r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
    assert periodic.run_report(docs).count() == len(rows)
    for i in (2, 3, 4):
        assert row(got[i]) == (0, None, None, None, None, digest(""), digest(""))
    assert row(got[1]) == (1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("a"))
    assert row(got[5])[0] == 0 and got[5].collapsed_sha256 == digest("a a a a a")
    assert row(got[6]) == (1, 1, 3601, 900, 4001, digest("1,3601,900\n"), digest(f"x {unit} y"))
    assert row(got[7]) == (2, 0, 6, 1, 6000, digest("0,6,1\n7,6,1\n"), digest("b c d"))
    assert periodic.run_report(docs.limit(0)).count() == 0
