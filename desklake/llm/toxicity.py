"""Toxicity scores from a small bidirectional recurrent network with attention pooling.

Every word enters the network as the embedding of its hash and the mean embedding of its character
triples, so parts of words count too. Gated recurrent units read the words in both directions, attention
weighs their states within a window, and a logistic unit scores the sum. A text's score is that of its most
toxic window. A window starts at every word: the units read each stretch of text once, and the attention of
all windows comes from sums that neighbouring windows share.

The network is trained in numpy on a bounded sample of labelled texts (``SAMPLE`` of each label). Labels
hold for texts, not windows, so after a first pass only the highest-scoring windows of toxic texts stay
positive examples. The weights are a few hundred kilobytes and are sent to every task.

Defined results: a NULL or empty text scores 0; shorter texts than a window are padded; repeated rows score
alike; without labelled rows of both kinds every text scores 0; extra columns are ignored.
Very long texts are read in stretches that overlap by ``EDGE`` words on each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklake.llm.words import word_spans
from desklake.sources.tables import read_table

#: Words of a window (a power of two), and between the starts of those that the network is trained on.
WINDOW, STRIDE = 32, 16
#: Words that the recurrent units read at a stretch when scoring, and those at each end that only warm them up.
STRETCH, EDGE = 128, 16
#: Text bytes scored together in a task; a longer text is scored alone.
PIECE_BYTES = 2 << 20
WORDS, TRIPLES, WIDTH, HIDDEN = 4096, 8192, 8, 8
#: Labelled texts of each label used for training.
SAMPLE = 800
THRESHOLD = 0.3
EPOCHS = (1, 2)
#: Batches each phase trains on at least, so that few texts are seen more often.
LEAST_BATCHES = 150


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(seed: int = 5) -> dict[str, np.ndarray]:
    """Random weights. Both directions are stacked in the first dimension of the recurrent ones."""
    draw = np.random.default_rng(seed)
    normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
    return {"word": normal(0.1, WORDS, WIDTH), "triple": normal(0.3, TRIPLES, WIDTH), "input": normal(0.3, 2, 2 * WIDTH, 3 * HIDDEN),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32), "state": normal(0.3, 2, HIDDEN, 3 * HIDDEN),
            "attend": normal(0.1, 2 * HIDDEN), "out": normal(0.3, 2 * HIDDEN), "out_bias": np.full(1, -1, np.float32)}


class Vocabulary:
    """Distinct words of some texts, with their hash bucket and character triples."""

    def __init__(self, texts: pa.Array) -> None:
        numbers, self.offsets, data, starts, ends = word_spans(texts)
        distinct, first, self.ids = np.unique(numbers, return_index=True, return_inverse=True)
        self.buckets = (distinct % np.uint64(WORDS)).astype(np.int64)
        lengths = ends[first] - starts[first]
        self.cuts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
        at = np.arange(lengths.sum()) - np.repeat(self.cuts - starts[first], lengths)
        edge = np.ones(len(at) + 1, bool)
        edge[:-1] = False
        edge[self.cuts] = True
        before = np.where(edge[:-1], 32, data[at - 1]).astype(np.int64)
        after = np.where(edge[1:], 32, data[np.minimum(at + 1, max(len(data) - 1, 0))]).astype(np.int64)
        self.triples = (before * 65_537 + data[at].astype(np.int64) * 257 + after) * 40_503 % TRIPLES
        self.lengths = lengths

    def features(self, w: dict[str, np.ndarray]) -> np.ndarray:
        """Input of each distinct word, and zeros for the padding after the last."""
        if not len(self.buckets):
            return np.zeros((1, 2 * WIDTH), np.float32)
        chars = np.add.reduceat(w["triple"][self.triples], self.cuts) / self.lengths[:, None]
        return np.vstack([np.hstack([w["word"][self.buckets], chars]), np.zeros((1, 2 * WIDTH))]).astype(np.float32)

    def part(self, windows: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
        """The words of some windows only, and the windows with places among those."""
        used, places = np.unique(windows, return_inverse=True)
        real = used[used < len(self.buckets)]
        own = object.__new__(Vocabulary)
        own.buckets, own.lengths = self.buckets[real], self.lengths[real]
        own.cuts = np.cumsum(own.lengths) - own.lengths
        own.triples = self.triples[np.arange(own.lengths.sum()) + np.repeat(self.cuts[real] - own.cuts, own.lengths)]
        return own, places.reshape(windows.shape)

    def windows(self, size: int = WINDOW, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word places of windows that cover all texts (padding: the number of distinct words), each window's
        text, and where in the text it starts."""
        lengths = np.diff(self.offsets)
        n = np.where(lengths > 0, np.maximum(-(-(lengths - size) // stride), 0) + 1, 0)
        text = np.repeat(np.arange(len(lengths)), n)
        start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * stride
        at = start[:, None] + np.arange(size)
        inside = at < lengths[text][:, None]
        places = self.offsets[text][:, None] + np.where(inside, at, 0)
        return np.where(inside, np.append(self.ids, 0)[places], len(self.buckets)), text, start


def read_words(w: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of both directions at every word of each window. ``inputs`` holds the distinct words' features;
    ``keep`` collects what the backward pass needs."""
    n, size = windows.shape
    projected = [inputs @ w["input"][d] + w["bias"][d] for d in (0, 1)]
    states = np.zeros((size, n, 2 * HIDDEN), np.float32)
    for d in (0, 1):
        h, own = np.zeros((n, HIDDEN), np.float32), slice(d * HIDDEN, (d + 1) * HIDDEN)
        for t in range(size) if d == 0 else range(size - 1, -1, -1):
            x, u = projected[d][windows[:, t]], h @ w["state"][d]
            gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((d, t, h, z, r, new, u[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t, :, own] = h
    return states


def forward(w: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of every window, for training."""
    states = read_words(w, inputs, windows, keep)
    score = np.where((windows < len(inputs) - 1).T, states @ w["attend"], -1e9)
    weight = np.exp(score - score.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if keep is not None:
        keep.append((states, weight, pooled))
    return pooled @ w["out"] + w["out_bias"][0]


def gradients(w: dict[str, np.ndarray], words: Vocabulary, inputs: np.ndarray, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss of the windows."""
    keep: list = []
    logit = forward(w, inputs, windows, keep)
    states, weight, pooled = keep.pop()
    g = {k: np.zeros_like(v) for k, v in w.items()}
    error = ((sigmoid(logit) - target) / len(target)).astype(np.float32)
    g["out"], g["out_bias"][0] = error @ pooled, error.sum()
    to_pooled = error[:, None] * w["out"]
    to_weight = np.einsum("tnh,nh->tn", states, to_pooled)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    g["attend"] = np.einsum("tn,tnh->h", to_score, states)
    to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
    to_inputs, carried = np.zeros_like(inputs), [np.zeros((len(windows), HIDDEN), np.float32) for _ in (0, 1)]
    for d, t, h, z, r, new, u in reversed(keep):
        dh = carried[d] + to_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
        dn = dh * (1 - z) * (1 - new * new)
        dz, dr = dh * (h - new) * z * (1 - z), dn * u * r * (1 - r)
        to_x = np.hstack([dz, dr, dn])
        to_u = np.hstack([dz, dr, dn * r])
        g["state"][d] += h.T @ to_u
        g["bias"][d] += to_x.sum(axis=0)
        g["input"][d] += inputs[windows[:, t]].T @ to_x
        np.add.at(to_inputs, windows[:, t], to_x @ w["input"][d].T)
        carried[d] = dh * z + to_u @ w["state"][d].T
    np.add.at(g["word"], words.buckets, to_inputs[:-1, :WIDTH])
    np.add.at(g["triple"], words.triples, np.repeat(to_inputs[:-1, WIDTH:] / words.lengths[:, None], words.lengths, axis=0))
    return g


def train(texts: pa.Array, toxic: np.ndarray, epochs: tuple[int, int] = EPOCHS, batch: int = 256, rate: float = 0.02, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network by Adam; after the first epochs a toxic text's clean windows are left out."""
    w, words, draw = new_weights(seed), Vocabulary(texts), np.random.default_rng(seed)
    windows, text, _ = words.windows()
    target = toxic[text].astype(np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in (0, 1))
    use, step = np.arange(len(text)), 0
    for phase, rounds in enumerate(epochs):
        if phase:
            inputs = words.features(w)
            logit = np.concatenate([forward(w, inputs, windows[i:i + 4096]) for i in range(0, len(windows), 4096)])
            best = np.full(len(toxic), -np.inf)
            np.maximum.at(best, text, logit)
            use = np.flatnonzero((target == 0) | (logit >= np.minimum(best[text], 0)))
        hit, clean = use[target[use] == 1], use[target[use] == 0]
        # Twice as many clean windows as toxic ones, drawn anew each time.
        drawn = min(len(clean), 2 * len(hit))
        for _ in range(max(rounds, LEAST_BATCHES * batch // (len(hit) + drawn))):
            some = np.concatenate([hit, draw.choice(clean, drawn, replace=False)])
            draw.shuffle(some)
            for i in range(0, len(some), batch):
                part, step = some[i:i + batch], step + 1
                own, places = words.part(windows[part])
                inputs = own.features(w)
                # Hiding half of the word embeddings makes the network read the characters too.
                inputs[:, :WIDTH] *= 2 * draw.integers(0, 2, (len(inputs), 1))
                for k, grad in gradients(w, own, inputs, places, target[part]).items():
                    mean[k] += 0.1 * (grad - mean[k])
                    square[k] += 0.01 * (grad * grad - square[k])
                    w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
    return w


def fit(texts: pa.Array, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Train on three quarters of the texts and set the level of the scores by the others, so that
    ``THRESHOLD`` separates texts the network hasn't seen."""
    apart = np.arange(len(toxic)) % 4 == 3
    w = train(texts.filter(pa.array(~apart)), toxic[~apart])
    if 0 < toxic[apart].sum() < apart.sum():
        w["out_bias"] += np.log(THRESHOLD / (1 - THRESHOLD)) - best_cut(score_texts(w, texts.filter(pa.array(apart))), toxic[apart])
    return w


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Logit that separates the texts' scores best, halfway between the neighbouring texts."""
    order = np.argsort(scores)
    logit = np.log(np.clip(scores[order], 1e-6, 1 - 1e-6) / np.clip(1 - scores[order], 1e-6, 1))
    missed = np.cumsum(toxic[order]) / max(toxic.sum(), 1)
    cleared = np.cumsum(1 - toxic[order]) / max((1 - toxic).sum(), 1)
    at = int(np.argmax((cleared - missed)[:-1]))
    return float(logit[at] + logit[at + 1]) / 2


def score_texts(w: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Highest score of all windows of each text; 0 for texts without words."""
    words = Vocabulary(texts)
    lengths, scores = np.diff(words.offsets), np.zeros(len(texts))
    # Each text is followed by room for the part of a window that reaches beyond its end.
    first = words.offsets[:-1] + np.arange(len(texts)) * WINDOW
    weight, voted = np.zeros((2, len(words.ids) + len(texts) * WINDOW))
    stretches, text, start = words.windows(STRETCH, STRETCH - 2 * EDGE)
    inputs = words.features(w)
    for i in range(0, len(text), 1024):
        some, own = stretches[i:i + 1024], text[i:i + 1024]
        states = read_words(w, inputs, some)
        at = start[i:i + 1024][:, None] + np.arange(STRETCH)
        # Words that two stretches share are taken from the one in which they are further from an end.
        inner = (np.arange(STRETCH) >= np.where(start[i:i + 1024] > 0, EDGE, 0)[:, None]) & (some < len(words.buckets))
        inner &= (np.arange(STRETCH) < STRETCH - EDGE) | (start[i:i + 1024] + STRETCH >= lengths[own])[:, None]
        place = (first[own][:, None] + at)[inner]
        weight[place] = np.exp((states @ w["attend"]).T[inner].astype(np.float64))
        voted[place] = weight[place] * (states @ w["out"]).T[inner]
    for step in (1 << k for k in range(WINDOW.bit_length() - 1)):
        for sums in (weight, voted):
            sums[:-step] += sums[step:].copy()
    windows = np.where(lengths > 0, np.maximum(lengths - WINDOW, 0) + 1, 0)
    own = np.repeat(np.arange(len(texts)), windows)
    at = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    np.maximum.at(scores, own, sigmoid(voted[at] / weight[at] + w["out_bias"][0]))
    return scores


def pieces(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, about ``PIECE_BYTES`` of its text column at a time."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learned from labels not held out."""
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(sample) for t in (0, 1)]
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    rows = documents.select("doc_id", "text").join(ids, "doc_id").where("text IS NOT NULL").orderBy("doc_id").toPandas()
    toxic = rows["toxic"].to_numpy(np.int64)
    model = None
    if 0 < toxic.sum() < len(toxic):
        model = fit(pa.array(rows["text"], pa.string()), toxic)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 2):
                scores = score_texts(sent.value, part.column(2)) if sent.value else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                                 ["doc_id", "held_out", "score", "predicted"])

    return documents.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        work, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; one label in four is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
