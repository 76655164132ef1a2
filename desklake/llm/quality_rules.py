"""Quality rules: a table of thresholds compiled into one projection over whole texts.

Each rule bounds one measure of a text (word length, symbols, stop words, repeated lines). All
measures are built-in expressions over the text's own words and lines, so a document is judged where
it is read: no shuffle, no user function, and a hot source costs no more than any other.

Defined results: a NULL or empty text has no words and is rejected; repeated rows are judged alike;
an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.sources.tables import read_table

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "was", "with", "as", "by", "this", "are", "be",
    "from", "at", "or", "an", "a", "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans",
    "pour", "par", "sur", "au", "der", "die", "das", "und", "ist", "von", "den", "dem", "ein", "eine", "zu", "mit",
    "auf", "für", "im", "nicht", "el", "los", "las", "y", "se", "no", "con", "una", "por", "es",
]

WINDOW = 8


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``; a None bound is open."""
    measure: str
    low: float | None
    high: float | None


RULES = [
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_neighbour_share", None, 0.3),
    Rule("duplicate_line_share", None, 0.5),
]


def words_of(text: Column) -> Column:
    """Words between white space (space, tab, line feed, vertical tab, form feed, return)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words inside windows that occur twice or more in the text.

    Window hashes are sorted with their positions, so equal windows are neighbours; the covered words
    are then summed from the gaps between the repeated windows' starts. Texts without a repeated
    window, nearly all, stop at the first comparison.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
        hit = F.filter(s, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return F.array_sort(F.transform(hit, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)),
                                                               F.lit(WINDOW)).cast("long")),
                           F.lit(0).cast("long"), lambda a, x: a + x)

    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    counted = bind(ordered, lambda s: bind(starts(s), covered))
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), F.lit(0).cast("long")).otherwise(counted)


def measures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios of every text: one row per input row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = documents.select(F.col(id_col), text.alias("body"), words_of(F.col(text_col)).alias("words"),
                             F.filter(F.split(text, "\n"), lambda l: l.rlike(r"\S")).alias("lines"))
    hashed = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windowed = hashed.select(
        "*", F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    long = lambda c, name: c.cast("long").alias(name)
    counted = windowed.select(
        id_col, long(F.size("words"), "n_words"), long(F.length(F.array_join("words", "")), "word_chars"),
        long(F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")), "n_symbols"),
        long(F.size("lines"), "n_lines"), long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        long(F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))), "n_stop_words"),
        long(F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))), "n_repeated_neighbours"))
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return counted.select("*", share("word_chars", "n_words").alias("mean_word_chars"),
                          share("n_symbols", "n_words").alias("symbols_per_word"),
                          share("n_stop_words", "n_words").alias("stop_word_share"),
                          share("n_repeated_neighbours", "n_words").alias("repeated_neighbour_share"),
                          share("n_dup_lines", "n_lines").alias("duplicate_line_share"))


def compile_rules(rules: list[Rule]) -> Column:
    """One boolean expression that holds when a text meets every rule."""
    verdict = F.lit(True)
    for measure, low, high in rules:
        if low is not None:
            verdict = verdict & (F.col(measure) >= low)
        if high is not None:
            verdict = verdict & (F.col(measure) <= high)
    return verdict


def judge(documents: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Measures of every text with ``base_failed`` (under 20 words, or over 30 % of them in repeated
    eight-word windows) and ``kept`` (neither that nor a broken rule)."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measures(documents, id_col, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(RULES if rules is None else rules)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def keep_good(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``documents`` that the rules keep, columns unchanged; judged in place, row by row."""
    row = F.struct(*[F.col(c) for c in documents.columns]).alias("row")
    judged = judge(documents.select(row, F.col("text")), rules, id_col="row")
    # A filter would be pushed down and repeat every measure; unpacking the kept rows computes them once.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("row"))))
