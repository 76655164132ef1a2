"""Benchmark decontamination with a distributed positional index.

Words of the corpus that a searched phrase may start from are kept as postings (word, document,
position). A phrase is looked up from its rarest words: their posting lists, each shifted by the
word's offset in the phrase, are intersected, and the surviving starts are checked in the texts.
Frequent words are never fetched unless a phrase has no rarer ones, and no task holds the list of a
whole word: postings are spread by document.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.

Defined results: NULL and empty texts have no words; a document without hits still gets its row;
repeated rows are searched one by one only if their identifiers differ; an empty corpus or benchmark
gives rows without hits; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.stored import Stored, broadcast_small, join_hot
from desklake.llm.url_filters import LOWER, UPPER
from desklake.sources.tables import read_table

WINDOW = 10
#: Words of each phrase, rarest first, whose posting lists are intersected before the full check.
ANCHORS = 2


def words_of(text: Column) -> Column:
    """Words of a text. Only words that have an upper-case letter pay for translating A-Z."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F&&[^A-Z]]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, UPPER, LOWER)))


def normalised(documents: DataFrame) -> DataFrame:
    """``doc_id, body, n_words`` with the words joined by spaces, so that later scans only split."""
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    return words.select("doc_id", F.array_join("words", " ").alias("body"), F.size("words").cast("long").alias("n_words"))


def phrases_of(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``window`` words of the items (shorter items: all their words), with the
    identifiers of the items they come from: ``phrase, words, items``."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    every = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("words"))
    return every.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("words").alias("phrase"), "words", "items")


def _terms(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase", F.posexplode("words").alias("offset", "word"))


def index_postings(corpus: DataFrame, sought: DataFrame) -> DataFrame:
    """Postings ``word, doc_id, position`` of the corpus (see ``normalised``) for the stored distinct words
    ``sought``."""
    places = corpus.where("n_words > 0").select("doc_id", F.posexplode(F.split("body", " ")).alias("position", "word"))
    return join_hot(places, broadcast_small(sought), ["word"]).select("word", "doc_id", "position")


def rarest_terms(phrases: DataFrame, corpus: DataFrame, tables: Stored, anchors: int = ANCHORS) -> DataFrame:
    """The ``anchors`` rarest words of each phrase: ``phrase, offset, word, rank``, rarest first.

    Rarity is the word's number of occurrences in the whole corpus; only counts are shuffled.
    """
    sought = tables.keep(_terms(phrases).select("word").distinct())
    counts = index_postings(corpus, sought).groupBy("word").agg(F.count("*").alias("n"))
    ranked = _terms(phrases).join(counts, "word", "left").groupBy("phrase").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset"))), 1, anchors).alias("t"))
    return ranked.select("phrase", F.posexplode("t").alias("rank", "t")).select("phrase", "rank", "t.offset", "t.word")


def _holds(words: Column, start: Column, sought: Column, slop: int) -> Column:
    """Whether the phrase ``sought`` stands at ``start`` (from 0) in a text's ``words``."""
    if not slop:
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(sought)) == sought)
    low = lambda i: F.greatest(start + 1 + i - slop, F.lit(1))
    near = lambda i: F.slice(words, low(i), F.greatest(start + i + slop + 2 - low(i), F.lit(0)))
    return F.forall(F.transform(sought, lambda w, i: F.array_contains(near(i), w)), lambda hit: hit)


def find_phrases(corpus: DataFrame, phrases: DataFrame, tables: Stored, anchors: int = ANCHORS, slop: int = 0) -> DataFrame:
    """Occurrences ``doc_id, phrase, start, length`` of phrases.

    With ``slop`` 0 the words must follow each other exactly. With more, every word may stand up to
    ``slop`` places before or after its place in the phrase, counted from the phrase's rarest word.
    """
    chosen = tables.keep(rarest_terms(phrases, corpus, tables, anchors))
    postings = tables.keep(index_postings(corpus, tables.keep(chosen.select("word").distinct())))
    found = (join_hot(postings, broadcast_small(chosen.where("rank = 0")), ["word"])
             .select("phrase", "doc_id", (F.col("position") - F.col("offset")).alias("start")))
    for rank in range(1, anchors):
        other = chosen.where(F.col("rank") == rank).select("phrase", "word", "offset")
        at = F.col("start") + F.col("offset")
        wanted = found.join(broadcast_small(other), "phrase", "left").withColumn("position", F.explode_outer(F.sequence(at - slop, at + slop)))
        found = (wanted.where("word IS NOT NULL").join(postings, ["word", "doc_id", "position"], "left_semi")
                 .unionByName(wanted.where("word IS NULL")).select("phrase", "doc_id", "start"))
    starts = tables.keep(found.distinct().join(phrases.select("phrase", F.col("words").alias("sought")), "phrase")
                         .groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "start", "sought")).alias("starts")))
    texts = corpus.join(broadcast_small(starts.select("doc_id")), "doc_id", "left_semi").select("doc_id", "body")
    # The words are an element of an array here, so that a text is split once and not for every start.
    held = F.transform(F.array(F.split("body", " ")), lambda words: F.filter(
        "starts", lambda s: _holds(words, s["start"], s["sought"], slop)))
    return texts.join(starts, "doc_id").select("doc_id", F.explode(F.flatten(held)).alias("s")).select(
        "doc_id", "s.phrase", "s.start", F.size("s.sought").alias("length")).distinct()


def covered_words(spans: Column) -> Column:
    """Words covered by sorted ``start, length`` spans, overlaps counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(a: Column, s: Column) -> Column:
        end = F.greatest(a["end"], s["start"] + s["length"])
        return F.struct((a["n"] + end - F.greatest(a["end"], F.least(s["start"], end))).cast("long").alias("n"), end.alias("end"))

    return F.aggregate(spans, zero, add, lambda a: a["n"])


def contamination(documents: DataFrame, items: DataFrame, tables: Stored, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an item's window), the identifiers of the
    items found and whether there are any."""
    since = len(tables.order)
    corpus = tables.keep(normalised(documents))
    phrases = tables.keep(phrases_of(items, window))
    found = find_phrases(corpus, phrases, tables)
    hits = found.join(phrases.select("phrase", "items"), "phrase").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    hits = hits.select("doc_id", covered_words(F.col("spans")).alias("n_hit"), "item_ids")
    none = F.array().cast("array<string>")
    found = corpus.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
    return tables.settle(found, since)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                          Stored(spark, "decontamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def without_leaks(documents: DataFrame, items: DataFrame, tables: Stored, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` without a benchmark passage, columns unchanged. Only the identifiers of the
    others are joined."""
    leaks = contamination(documents, items, tables, window).where("contaminated").select("doc_id")
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
