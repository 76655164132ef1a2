"""Periodic runs of words: stretches that repeat one unit of words at least four times.

Runs are found at scales that double. At each scale a rule that looks only at the nearby words selects a few
positions of a text (a string synchronising set: where the hash of a window is the least around), so equal
contexts are selected alike. Two neighbouring positions with equal contexts propose their distance as a
period, which is then followed word by word to both ends of the run. Regions with a much smaller period would
select every position; they are known from smaller scales and left out. Periods below ``DIRECT`` are read off
the words directly.

All texts of a slice are searched as one array, set apart by marks that occur once. No text is shuffled.

Defined results: a NULL or empty text has no runs and an empty ``collapsed`` text; repeated rows are treated alike;
an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.llm.words import mix

#: A run holds its period at least so many times, and at least so many words.
TIMES, LEAST = 4, 6
#: First period that synchronising positions look for.
DIRECT = 8
#: Words searched together; bounds a task's memory.
SLICE_WORDS = 500_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of places of each row of neighbouring numbers."""
    if not len(places):
        return places, places
    first = np.flatnonzero(np.concatenate(([True], np.diff(places) != 1)))
    return places[first], np.diff(np.append(first, len(places)))


def _follow(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    end, step = at, 64
    while (same := words[end:len(words) - period][:step] == words[end + period:][:step]).all():
        end, step = end + step, 2 * step
    end += int(np.argmin(same))
    begin, step = at, 64
    while begin:
        low = max(begin - step, 0)
        same = words[low:begin] == words[low + period:begin + period]
        if not same.all():
            begin = low + int(np.flatnonzero(~same)[-1]) + 1
            break
        begin, step = low, 2 * step
    return begin, end + period


def _selected(windows: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose own window, or the one ``scale`` further, is the least of those between them."""
    none = np.uint64(2**64 - 1)
    order = np.where(periodic, none, windows)
    least, step = order, 1
    while step < scale:
        least, step = np.minimum(least, np.roll(least, -step)), 2 * step
    last = np.roll(order, -scale)
    least = np.minimum(least, last)
    return np.flatnonzero(((least == order) | (least == last)) & (least != none))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    ``words`` holds the words of all texts as numbers, each text closed by a number that occurs nowhere else;
    ``sizes`` are the lengths of the texts with that mark.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, len(words))):
        start, n = _stretches(np.flatnonzero(words[:-period] == words[period:]))
        long = n + period >= max(LEAST, TIMES * period)
        for a, b in zip(start[long].tolist(), (start + n + period)[long].tolist()):
            # A stretch that a smaller period fills is that period's run.
            found.setdefault((a, b), period)
    places, scale = np.arange(len(words)), DIRECT
    windows = words.astype(np.uint64)
    for doubling in range(DIRECT.bit_length() - 1):
        windows = mix(windows * np.uint64(31) + np.roll(windows, -(1 << doubling)))
    while (long := sizes > TIMES * scale).any():
        keep = np.repeat(long, sizes)
        places, windows, sizes = places[keep], windows[keep], sizes[long]
        contexts = mix(windows * np.uint64(31) + np.roll(windows, -scale))
        periodic = np.zeros(len(places), bool)
        for (a, b), period in found.items():
            if TIMES * period <= scale <= b - a and (at := np.searchsorted(places, a)) < len(places) and places[at] == a:
                periodic[at:at + b - a - scale + 1] = True
        at = _selected(windows, scale, periodic)
        order = np.argsort(contexts[at], kind="stable")
        at, context = places[at[order]], contexts[at[order]]
        apart = np.diff(at)
        near = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
        known, end = 0, 0
        for period, begin in sorted(zip(apart[near].tolist(), at[near].tolist())):
            if period == known and begin + period < end:
                continue
            a, end = _follow(words, begin, period)
            known = period
            if end - a >= TIMES * period:
                found.setdefault((a, end), period)
        windows, scale = contexts, 2 * scale
    rows = sorted((a, period, b - a) for (a, b), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def runs_of(texts: list[list[bytes]]) -> list[tuple[np.ndarray, bytes]]:
    """Each text's runs, and its words without those after the first period of a run, joined by spaces."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    words = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    words[inside] = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, len(words) - len(texts))
    words[ends - 1] = mix(np.arange(1, len(texts) + 1, dtype=np.uint64)).view(np.int64)
    found = find_runs(words, sizes)
    cuts = np.searchsorted(found[:, 0], np.concatenate(([0], ends)))
    out = []
    for text, end, size, a, b in zip(texts, ends, sizes, cuts, cuts[1:]):
        runs = found[a:b] - [end - size, 0, 0]
        if len(runs):
            keep = np.ones(len(text), bool)
            for start, length, period in runs.tolist():
                keep[start + period:start + length] = False
            text = [text[i] for i in np.flatnonzero(keep).tolist()]
        out.append((runs, b" ".join(text)))
    return out


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of every text by start, then period (``start`` is a word's number, from
    0), and the text with each run cut to its first period."""
    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts)
        every = np.concatenate([runs for runs, _ in found])
        offsets = np.concatenate(([0], np.cumsum([len(runs) for runs, _ in found]))).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs),
                                           pa.array([text for _, text in found], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids.append(doc.as_py())
                texts.append((text.as_py() or b"").split())  # at the six white spaces of ASCII
                held += len(texts[-1]) + 1
                if held >= SLICE_WORDS:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield rows(ids, texts)

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = periodic_runs(documents).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.encode(text, "UTF-8"), 256).alias("runs_sha256"), F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
