"""Corpus operators on small invented rows, against plain Python versions of the same rules."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from desklake.llm import decontamination, jaccard_join, lm_scoring, packing, quality_rules, sharding
from desklake.llm.stored import Stored

SCHEMA = "doc_id long, text string, words int, source string"
WORDS = [f"w{i}" for i in range(400)]


def _text(start: int, n: int, step: int = 7) -> str:
    return " ".join(WORDS[(start + i * step + i * i) % 400] for i in range(n))


BASE = _text(3, 120)
#: Made-up documents: copies, near copies, NULL, empty and white-space texts, a long one, a repeated passage.
ROWS = [(0, BASE), (1, BASE), (2, BASE + " more"), (3, None), (4, ""), (5, " \t\n"), (6, "Short Text"), (7, "short\ttext"),
        (8, _text(50, 5000, 11)), (9, "again and again over here we go now " * 9), (10, _text(9, 60) + "\n" + _text(90, 40)),
        (11, _text(9, 60) + "\n" + _text(200, 40, 3)), (12, "ÉCOLE École école #1 | $2"), (13, BASE.replace("w3 ", "x3 "))]


@pytest.fixture(scope="module")
def docs(spark):
    # A column named like an internal one must not matter.
    return spark.createDataFrame([(i, t, 1, "s") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture()
def tables(spark):
    return Stored(spark, "test")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_plain_python(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in ROWS:
        w, seen = words(text), {}
        for k in range(len(w) - 7):
            seen.setdefault(tuple(w[k:k + 8]), []).append(k)
        covered = {p for at in seen.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_repeat_words) == want, i
        assert got[i].base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_good_rows_keep_their_columns(docs):
    kept = quality_rules.keep_good(docs, rules=[])
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 10, 11, 13}  # 8 is long but repeats itself


def _jaccard_components(size, percent):
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := words(lower(t))) else set() for i, t in ROWS}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, tables, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, tables, size, percent).collect()}
    assert got == _jaccard_components(size, percent)


def test_only_pairs_that_can_link_get_past_the_parity_of_their_sets(spark):
    # Made-up texts of 300 and 9,000 words, of which the last few or the last half differ.
    rows = []
    for first, n in ((0, 300), (4, 9000)):
        text = [f"p{i}" for i in range(n)]
        other = text[:n // 2] + [f"q{i}" for i in range(n // 2)]
        rows += [(first + i, " ".join(t)) for i, t in enumerate((text, text[:n * 97 // 100], text[:n * 90 // 100], other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sketched = jaccard_join.sketches(docs, np.empty(0, np.uint64))
    pairs = spark.createDataFrame([(i + a, i + b) for i in (0, 4) for a, b in ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))], "a long, b long")
    assert {(r.a, r.b) for r in jaccard_join.may_link(pairs, sketched).collect()} == {(0, 1), (0, 2), (1, 2), (4, 5), (4, 6), (5, 6)}


def test_long_texts_with_similar_counts_are_no_candidates(spark):
    # Made-up texts of 5,000 words: ten different ones, and a copy of the first with a few other words.
    texts = [[f"t{i}x{k}" for k in range(5000)] for i in range(10)]
    texts.append(texts[0][:4950] + ["other"] * 50)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    points = jaccard_join.sketches(docs, np.empty(0, np.uint64)).select(
        F.lit(1).cast("long").alias("cell"), F.col("doc_id").alias("id"), F.col("doc_id").alias("component"), "n_shingles", "counts",
        F.coalesce("long_parity", "parity").alias("parity"))
    assert [(r.a, r.b) for r in jaccard_join.tree_candidates(points).collect()] == [(0, 10)]


def test_benchmark_passages_match_a_plain_search(spark, docs, tables):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[20:45])), (2, "SHORT text"), (3, None), (4, "never seen words"), (5, BASE)],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items, tables).collect()}
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    for r in items.collect():
        w = pattern.findall(lower(r.text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(r.item_id))
    for i, text in ROWS:
        w, hit, ids = pattern.findall(lower(text)), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= own
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(w), len(hit), sorted(ids)), i


def test_proximity_finds_words_slightly_out_of_place(spark, tables):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one very two three four"), (3, "four three two one nine nine one")],
                                 "doc_id long, text string")
    corpus = tables.keep(decontamination.normalised(docs))
    phrases = tables.keep(decontamination.phrases_of(spark.createDataFrame([(1, "one two three four")], "item_id long, text string")))
    near = lambda slop: {r.doc_id for r in decontamination.find_phrases(corpus, phrases, tables, slop=slop).collect()}
    assert near(0) == {1} and near(1) == {1, 2}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stored_tables_leave_no_shuffle_files(spark, tables):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    assert tables.keep(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()).count() == 7
    assert tracker.shuffleStatuses().size() <= before + 1  # that of the last count


def test_packing_places_every_token_once(docs):
    ids = {i: packing.token_ids(t, packing.ranks_path()) for i, t in ROWS}
    pieces = packing.packed(docs, packing.ranks_path()).collect()
    ends, sequences = Counter(), {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        ends[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.CAPACITY


def test_fast_and_plain_tokenizers_agree():
    import os

    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _, text in ROWS + [(0, "  It's  naïve — 日本語 \r\n\n\t x"), (0, "end <|endoftext|> and<|endoftext|>on")]:
        assert packing.token_ids(text, packing.ranks_path()).tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_shards_hold_equal_bytes_and_rebalance_moves_little(spark, tables):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    records = tables.keep(sharding.measured(docs, slots=512))
    sizes = tables.keep(sharding.slot_sizes(records))
    first = tables.keep(sharding.assign_slots(sizes, shards=4))
    placed = sharding.place_records(records, first, sizes).groupBy("shard").agg(
        F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect()
    assert max(r.b for r in placed) - min(r.b for r in placed) < 100 and all(r.n == r.d == r.m + 1 for r in placed)
    second = tables.keep(sharding.rebalance(first, sizes, 5))
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard != b.shard").count()
    loads = [r.b for r in second.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).collect()]
    assert second.count() == first.count() and moved < first.count() / 3 and max(loads) < 1.1 * min(loads)


def test_language_model_counts_and_gains(spark, docs, tables):
    rows = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") == 1, tables).collect()}
    counts = Counter(w for i, t in ROWS if i != 1 for w in words(lower(t)) + [None])
    for i, text in ROWS:
        own = words(lower(text)) + [None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), sum(counts.values()))
    assert rows[1].score > rows[1].base_score and all(r.score <= 1e-6 for r in rows.values())


def test_language_model_equals_plain_counting(spark, tables):
    # Made-up texts; few words, so that pairs repeat, in several blocks and parts.
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["a", "b", "cc", "D", "é", f"r{i}"]) for _ in range(draw.randrange(30)))) for i in range(2100)] + [(2100, None), (3, "a b")]
    got = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), F.col("doc_id") % 5 == 1, tables, block_bytes=5000).collect()
    split = lambda text: [*lower(text or "").split(), None]
    training = [split(t) for i, t in rows if i % 5 != 1]
    count, states = Counter(w for t in training for w in t), Counter(s for t in training for s in ["<start>", *t[:-1]])
    pairs = Counter(p for t in training for p in zip(["<start>", *t[:-1]], t))
    after, total, kinds = Counter(s for s, _ in pairs), sum(count.values()), len(count)

    def chance(state, word):
        root = (count[word] - 0.5) / total if count[word] else 0.5 * kinds / (kinds + 1) / total
        return (max(pairs[state, word] - 0.5, 0) + 0.5 * after[state] * root) / states[state] if states[state] else root

    expected = sorted((i, sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in split(t)),
                       sum(math.log10(chance(*p)) for p in zip(["<start>", *split(t)[:-1]], split(t)))) for i, t in rows)
    for row, (i, base, score) in zip(sorted(got, key=lambda r: (r.doc_id, r.base_score)), expected, strict=True):
        assert row.doc_id == i and abs(row.base_score - base) < 1e-6 and abs(row.score - score) < 1e-6


def test_pairs_of_rare_words_count_in_a_large_vocabulary(spark, tables):
    # Made-up words: 3,000 frequent ones, and two pairs of rarer ones.
    frequent = " ".join(f"f{i}" for i in range(3000))
    rows = [(i, frequent) for i in range(4)] + [(4, "rare pair"), (5, "other couple"), (6, "rare pair"), (7, "rare couple")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") > 5, tables).collect()}
    assert got[6] > got[7] + 1


def test_invented_words_score_below_known_ones(spark, docs, tables):
    more = spark.createDataFrame([(90, "w10 w20 w30", 1, "s"), (91, "zorgul blimfa quonk", 1, "s")], SCHEMA)
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs.unionByName(more), F.col("doc_id") >= 90, tables).collect()}
    assert got[91] < got[90]
