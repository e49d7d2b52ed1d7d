"""Toxicity of texts by a small recurrent network.

Each word enters by itself and by its letters: the mean over its runs of four characters, so
that new forms of known insults are caught. A gated recurrent network reads overlapping windows
of words in both directions, attention pools the words of a window, and the worst window decides.
The network is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import texts
from hangar.llm.texts import read, store

WINDOW, STRIDE = 64, 48
_BUCKETS, _INPUT, _STATE = 1 << 15, 8, 8
_CHUNK = 2048

# Lower case for A to Z, and ASCII signs as white space, so that a comma does not make a new word.
_CLEAN = texts.TO_LOWER.copy()
_CLEAN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


class Words:
    """Windows over the words of some texts: what the network reads.

    ``bucket`` and ``grams`` describe the distinct words (number 0 is padding), ``windows`` holds word
    numbers, ``row`` the text of each window. Every text has a window, even one without words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _CLEAN[data]
        starts, ends, codes, firsts = texts.words(data, offsets)
        codes, at, where = np.unique(codes, return_index=True, return_inverse=True)
        self.bucket = np.append(0, 1 + codes % np.uint64(_BUCKETS - 1)).astype(np.int32)
        # Runs of four characters from the one before the word to the blank behind it.
        size = ends[at] - starts[at]
        self.gram_start = np.append(0, np.cumsum(size))[:-1]
        place = np.arange(int(size.sum())) - np.repeat(self.gram_start, size)
        first = np.repeat(starts[at], size) + place
        left = np.repeat(size, size) - place
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint64)
        code = np.where(place > 0, padded[first - 1], 32)
        for j in range(3):
            code = code * np.uint64(0x100) + np.where(left > j, padded[first + j], 32)
        self.grams = (texts.mix(code) % np.uint64(_BUCKETS)).astype(np.int32)
        self.gram_count = size
        count = np.diff(firsts)
        each = 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE))
        self.row = np.repeat(np.arange(len(count)), each)
        step = np.arange(len(self.row)) - np.repeat(np.cumsum(each) - each, each)
        begin = firsts[:-1][self.row] + step * STRIDE
        index = begin[:, None] + np.arange(WINDOW)
        inside = index < firsts[1:][self.row][:, None]
        self.windows = np.where(inside, np.append(where + 1, 0)[np.where(inside, index, len(where))], 0).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """Two gated recurrent units, forwards and backwards, under attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.p = {"word": normal(_BUCKETS, _INPUT, by=0.1), "gram": normal(_BUCKETS, _INPUT, by=0.2),
                  "into": normal(2 * _INPUT, 6 * _STATE, by=0.5), "bias": np.zeros(6 * _STATE, np.float32),
                  "state": normal(2, _STATE, 3 * _STATE, by=0.3), "look": normal(2 * _STATE, by=0.3),
                  "out": normal(2 * _STATE, by=0.5), "base": np.zeros(1, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """Word and character inputs of the distinct words; padding has none."""
        x = np.zeros((len(words.bucket), 2 * _INPUT), np.float32)
        x[:, :_INPUT] = self.p["word"][words.bucket]
        if len(words.grams):
            x[1:, _INPUT:] = np.add.reduceat(self.p["gram"][words.grams], words.gram_start) / words.gram_count[:, None]
        x[0] = 0
        return x

    def run(self, projected: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Logit of each window; with ``keep`` also what the training needs."""
        p, n, s = self.p, len(windows), _STATE
        h = np.zeros((2, n, s), np.float32)
        states, kept = np.empty((WINDOW, n, 2 * s), np.float32), []
        for t in range(WINDOW):
            x = np.stack((projected[windows[:, t], :3 * s], projected[windows[:, WINDOW - 1 - t], 3 * s:]))
            u = h @ p["state"]
            gates = _sigmoid(x[:, :, :2 * s] + u[:, :, :2 * s])
            z, r = gates[:, :, :s], gates[:, :, s:]
            new = np.tanh(x[:, :, 2 * s:] + r * u[:, :, 2 * s:])
            if keep:
                kept.append((h, z, r, new, u[:, :, 2 * s:]))
            h = new + z * (h - new)
            states[t, :, :s], states[WINDOW - 1 - t, :, s:] = h[0], h[1]
        seen = states @ p["look"] + np.where(windows.T > 0, 0, -1e4).astype(np.float32)
        weight = np.exp(seen - seen.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        logit = pooled @ p["out"] + p["base"]
        return (logit, states, weight, pooled, kept) if keep else logit

    def gradients(self, words: Words, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss of texts whose logit is the softmax-weighted mean over their windows."""
        p, s, windows = self.p, _STATE, words.windows
        x = self.inputs(words)
        logit, states, weight, pooled, kept = self.run(x @ p["into"] + p["bias"], windows, keep=True)
        rows = len(label)
        worst = np.full(rows, -np.inf)
        np.maximum.at(worst, words.row, logit)
        share = np.exp(logit - worst[words.row])
        share = share / np.bincount(words.row, share, rows)[words.row]
        total = np.bincount(words.row, share * logit, rows)
        off = (_sigmoid(total) - label) / rows
        d = (off[words.row] * share * (1 + logit - total[words.row])).astype(np.float32)
        g = {"out": pooled.T @ d, "base": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("tns,ns->tn", states, d_pooled)
        d_seen = weight * (d_weight - (weight * d_weight).sum(0))
        g["look"] = np.einsum("tn,tns->s", d_seen, states)
        d_states = weight[:, :, None] * d_pooled + d_seen[:, :, None] * p["look"]
        d_projected = np.zeros((len(x), 6 * s), np.float32)
        g["state"] = np.zeros_like(p["state"])
        dh = np.zeros((2, len(windows), s), np.float32)
        for t in reversed(range(WINDOW)):
            h, z, r, new, u = kept[t]
            dh = dh + np.stack((d_states[t, :, :s], d_states[WINDOW - 1 - t, :, s:]))
            d_new = dh * (1 - z) * (1 - new * new)
            d_z, d_r = dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r)
            into = np.concatenate((d_z, d_r, d_new), 2)
            for k, at in ((0, t), (1, WINDOW - 1 - t)):
                np.add.at(d_projected[:, 3 * s * k:3 * s * (k + 1)], windows[:, at], into[k])
            back = np.concatenate((d_z, d_r, d_new * r), 2)
            g["state"] += h.transpose(0, 2, 1) @ back
            dh = dh * z + back @ p["state"].transpose(0, 2, 1)
        d_projected[0] = 0
        g["into"], g["bias"] = x.T @ d_projected, d_projected.sum(0)
        dx = d_projected @ p["into"].T
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], words.bucket, dx[:, :_INPUT])
        if len(words.grams):
            np.add.at(g["gram"], words.grams, np.repeat(dx[1:, _INPUT:] / words.gram_count[:, None], words.gram_count, 0))
        return g

    def scores(self, words: Words, rows: int) -> np.ndarray:
        """Probability for each text: that of its worst window."""
        projected = self.inputs(words) @ self.p["into"] + self.p["bias"]
        logit = np.concatenate([self.run(projected, words.windows[i:i + _CHUNK]) for i in range(0, len(words.windows), _CHUNK)])
        worst = np.full(rows, -np.inf)
        np.maximum.at(worst, words.row, logit)
        return _sigmoid(worst)


def _words(raw: list[bytes]) -> Words:
    return Words(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(x) for x in raw])))


def train(sample: list[tuple[str, int]], prior: float = 0.5, steps: int = 350, batch: int = 48, rate: float = 0.01, least_texts: int = 4,
          drop: float = 0.5, decay: float = 0.003, seed: int = 0) -> Network:
    """Fit a network to texts and labels (Adam); half of each batch is toxic.

    ``prior`` is the share of toxic texts where the scores will be used. Words and letter runs of fewer than ``least_texts`` texts have no input of their own: the network
    could only learn its sample by heart from them. For the same reason a part of the words, ``drop``, is
    left out at random, and weights decay. Without texts of both labels all scores are ``prior``.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    toxic, clean = ([i for i, (_, y) in enumerate(sample) if y == k] for k in (1, 0))
    if not toxic or not clean:
        network.p["out"] *= 0
        network.p["base"] += np.log(prior / (1 - prior))
        return network
    raw = [(text or "").encode() for text, _ in sample]
    often = {"word": np.zeros(_BUCKETS, int), "gram": np.zeros(_BUCKETS, int)}
    for x in raw:
        words = _words([x])
        often["word"][np.unique(words.bucket)] += 1
        often["gram"][np.unique(words.grams)] += 1
    common = {k: (n >= least_texts)[:, None] for k, n in often.items()}
    for k, mask in common.items():
        network.p[k] *= mask
    first = {k: np.zeros_like(v) for k, v in network.p.items()}
    second = {k: np.zeros_like(v) for k, v in network.p.items()}
    for step in range(1, steps + 1):
        chosen = [*rng.choice(toxic, batch // 2), *rng.choice(clean, batch - batch // 2)]
        words = _words([raw[i] for i in chosen])
        words.windows[rng.random(words.windows.shape) < drop] = 0
        for k, g in network.gradients(words, np.array([sample[i][1] for i in chosen])).items():
            g = g * common.get(k, 1)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            by = rate * min(1, 2 * (1 - step / (steps + 1)))
            network.p[k] *= 1 - decay * by / rate
            network.p[k] -= by * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    network.p["base"] += np.log(prior / (1 - prior))
    return network


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000, most_chars: int = 6000) -> Network:
    """Train on up to ``sample`` labelled texts, half of them toxic if there are enough, each of at most ``most_chars``.

    ``labels`` has ``doc_id`` and ``toxic``. These bounds hold for training only; the share of toxic
    texts is that of all labelled rows of ``docs``.
    """
    labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    size = F.length(F.coalesce("text", F.lit(""))).alias("size")
    known = store(docs.select("doc_id", size).join(labels, "doc_id"))
    share = known.agg(F.avg("toxic")).first()[0]
    # Ids are chosen first, so that no text but those of the sample leaves its task.
    short = known.filter(F.col("size") <= most_chars).select("doc_id", "toxic").distinct()
    chosen = {r["doc_id"]: r["toxic"] for label in (1, 0) for r in short.filter(F.col("toxic") == label)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2).collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], docs.select("doc_id").schema)
    found = docs.select("doc_id", "text").filter(size <= most_chars).join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    rows = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=lambda r: r[0])
    return train([(text, chosen[i]) for i, text in rows], min(0.9, max(0.01, share or 0)))


def score_toxicity(docs: DataFrame, network: Network, out: str = "score") -> DataFrame:
    """Add ``out`` (0 to 1) to every row, from all windows of its whole text.

    A null text counts as empty; that has one window of padding, and so one fixed score. Repeated rows
    score alike, and an empty table gives no rows. A column of that name that was there is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network.p)
    kept = [c for c in docs.columns if c != out]
    at = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network()
        network.p = shared.value
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column(at), 2 << 20):
                found = pa.array(network.scores(Words(data, offsets), last - first), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, found], names=[*kept, out])

    schema = docs.select(*kept).schema.add(out, "double")
    return docs.select(*kept).mapInArrow(score, schema)


def toxicity_of_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """One row per document: its score, whether its label was kept from training, and the verdict."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = lambda: F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    network = fit(docs.filter(~held_out()), labels)
    return score_toxicity(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with a network trained on those that ``labels`` covers.

    Rows keep their columns, whatever these are called. See ``score_toxicity`` for null texts, repeated rows
    and empty tables; without toxic or without clean labels every row gets one score.
    """
    return score_toxicity(docs, fit(docs, labels), "_toxicity").filter(F.col("_toxicity") < threshold).select(*docs.columns)
