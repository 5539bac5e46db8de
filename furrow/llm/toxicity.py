"""Toxicity scores from a bidirectional recurrent network with attention over words.

A word enters as the mean vector of its character trigrams joined with a vector
of its own, if it is common in the training texts.  The network reads windows of
``window`` words that overlap by half, attention weighs the words of a window, and
the most toxic window decides for the document, wherever it stands in the text.

A run of letters that goes on for long, as in scripts without spaces, is read as
several words, so that all of it counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from furrow.llm.encoder import text_slices
from furrow.llm.recurrent import Adam, Parameters, gradients, run, sum_by
from furrow.llm.samples import sample_by_label
from furrow.llm.storage import crc32_remainder, read_table
from furrow.llm.words import ALPHANUMERIC, Words, text_bytes

_LANES = 2048
_LONGEST = 40  # bytes of a word, or a few more to end with a whole character


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of letters and digits; one that is too long is cut into several."""
    words = Words(data, offsets, ALPHANUMERIC)
    more = np.maximum(words.size - 1, 0) // _LONGEST
    if not more.any():
        return words
    cuts = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    cuts = np.repeat(words.start, more) + cuts * _LONGEST
    for _ in range(3):
        cuts -= (data[cuts] & 0xC0) == 0x80
    return Words(data, offsets, ALPHANUMERIC, cuts)


class Vocabulary:
    """The distinct words of some texts: ``hash``, and each one's character trigrams, from ``first`` on."""

    def __init__(self, data: np.ndarray, words: Words, buckets: int):
        self.hash, at, self.index = np.unique(words.hash, return_index=True, return_inverse=True)
        start, size = words.start[at], words.size[at]
        # Each word between two marks, one after the other; a word of n bytes has n trigrams.
        ends = np.cumsum(size)
        self.first = np.append(0, ends)
        place = np.arange(self.first[-1])
        text = np.full(self.first[-1] + 2 * len(size), 32, np.uint32)
        text[place + np.repeat(2 * np.arange(len(size)) + 1, size)] = _lowered(data[place + np.repeat(start - ends + size, size)])
        value = (text[:-2] * np.uint32(0x9E3779B1) ^ text[1:-1]) * np.uint32(0x85EBCA77) ^ text[2:]
        value = value * np.uint32(0xC2B2AE3D)
        value = value[place + np.repeat(2 * np.arange(len(size)), size)]
        self.grams = ((value ^ (value >> np.uint32(15))) % np.uint32(buckets)).astype(np.int32)


class Windows:
    """Overlapping windows over the words of each text: ``text`` and ``word``, the index of the first word, and ``size``."""

    def __init__(self, first: np.ndarray, window: int):
        words = np.diff(first)
        step = window // 2
        count = np.where(words > 0, np.maximum(-(-(words - window) // step), 0) + 1, 0)
        self.text = np.repeat(np.arange(len(words)), count)
        place = (np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)) * step
        self.word = first[self.text] + place
        self.size = np.minimum(window, words[self.text] - place)


class ToxicityModel:
    """Scores texts; ``common`` holds the sorted hashes of the words with a vector of their own."""

    def __init__(self, common: np.ndarray, size: int = 8, width: int = 8, buckets: int = 1 << 14, window: int = 32, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.common, self.size, self.window, self.buckets = common, size, window, buckets
        weights = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
        self.parameters: Parameters = {
            "grams": weights(buckets, width) * 0.1, "words": weights(len(common) + 1, width) * 0,
            "input0": weights(2 * width, 3 * size), "input1": weights(2 * width, 3 * size),
            "inner0": weights(size, 3 * size), "inner1": weights(size, 3 * size),
            "attend": weights(2 * size), "out": weights(2 * size) * 3, "bias": np.full(1, -1, np.float32),
        }
        self.scale, self.shift, self.least = 1.0, 0.0, -5.0

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return np.where(self.common[at] == hashes, at + 1, 0)

    def _vectors(self, vocabulary: Vocabulary) -> np.ndarray:
        p, first = self.parameters, vocabulary.first
        letters = np.empty((len(vocabulary.hash), p["grams"].shape[1]), np.float32)
        step = 1 << 14
        for a in range(0, len(letters), step):
            edges = first[a : a + step + 1]
            letters[a : a + step] = np.add.reduceat(p["grams"].take(vocabulary.grams[edges[0] : edges[-1]], axis=0), edges[:-1] - edges[0], axis=0)
        letters /= np.diff(first)[:, None]
        return np.concatenate([letters, p["words"][self._known(vocabulary.hash)]], axis=1)

    def _pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights (steps x windows) and the weighted mean state of each window."""
        weight = np.exp(np.clip(states @ self.parameters["attend"], -30, 30)) * mask
        weight /= weight.sum(axis=0)
        return weight, (states * weight[:, :, None]).sum(axis=0)

    def _index(self, windows: Windows, chosen: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(int(windows.size[chosen].max()))[:, None]
        mask = steps < windows.size[chosen]
        return index[np.where(mask, windows.word[chosen] + steps, 0)], mask.astype(np.float32)

    def window_scores(self, vocabulary: Vocabulary, windows: Windows) -> np.ndarray:
        """Log-odds of each window."""
        p, vectors = self.parameters, self._vectors(vocabulary)
        tables = [vectors @ p["input0"], vectors @ p["input1"]]
        scores = np.zeros(len(windows.text), np.float32)
        order = np.argsort(windows.size, kind="stable")
        for a in range(0, len(order), _LANES):
            chosen = order[a : a + _LANES]
            index, mask = self._index(windows, chosen, vocabulary.index)
            some = None if mask.all() else mask
            states = np.concatenate([run(tables[k], index, p[f"inner{k}"], some, k == 1) for k in (0, 1)], axis=2)
            scores[chosen] = self._pooled(states, mask)[1] @ p["out"] + p["bias"]
        return scores

    def _learn(self, adam: Adam, vocabulary: Vocabulary, windows: Windows, chosen: np.ndarray, labels: np.ndarray) -> None:
        p = self.parameters
        index, mask = self._index(windows, chosen, vocabulary.index)
        used, local = np.unique(index, return_inverse=True)
        local = local.reshape(index.shape)
        size = np.diff(vocabulary.first)[used]
        owner = np.repeat(np.arange(len(used)), size)
        grams = vocabulary.grams[np.arange(len(owner)) + np.repeat(vocabulary.first[used] - np.cumsum(size) + size, size)]
        count, known = size[:, None].astype(np.float32), self._known(vocabulary.hash[used])
        width = p["grams"].shape[1]
        vectors = np.concatenate([sum_by(owner, p["grams"][grams], len(used)) / count, p["words"][known]], axis=1)
        traces = [], []
        states = np.concatenate(
            [run(vectors @ p[f"input{k}"], local, p[f"inner{k}"], mask, k == 1, traces[k]) for k in (0, 1)], axis=2
        )
        weight, pooled = self._pooled(states, mask)
        slope = ((_sigmoid(pooled @ p["out"] + p["bias"]) - labels) / len(chosen)).astype(np.float32)
        d_pooled = slope[:, None] * p["out"]
        d_weight = (states * d_pooled).sum(axis=2)
        d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
        outer = weight[:, :, None] * d_pooled + d_attend[:, :, None] * p["attend"]
        slopes = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        slopes["attend"] = np.einsum("tbh,tb->h", states, d_attend)
        d_vectors = 0
        for k in (0, 1):
            d_table, slopes[f"inner{k}"] = gradients(
                local, len(used), p[f"inner{k}"], mask, traces[k], outer[:, :, k * self.size : (k + 1) * self.size]
            )
            slopes[f"input{k}"] = vectors.T @ d_table
            d_vectors = d_vectors + d_table @ p[f"input{k}"].T
        slopes["grams"] = sum_by(grams, (d_vectors[:, :width] / count)[owner], self.buckets)
        slopes["words"] = sum_by(known, d_vectors[:, width:], len(p["words"]))
        slopes["words"][0] = 0
        adam.step(slopes)

    def fit(self, texts: pa.Array, labels: np.ndarray, rounds: int = 5, steps: int = 30, batch: int = 192, seed: int = 2) -> ToxicityModel:
        """Train on the windows that decide: in each round, the highest-scoring window of each text, besides random ones."""
        draw = np.random.default_rng(seed)
        data, offsets = text_bytes(texts)
        words = _words(data, offsets)
        vocabulary, windows = Vocabulary(data, words, self.buckets), Windows(words.first, self.window)
        if not len(windows.text) or len(np.unique(labels)) < 2:
            self.shift, self.scale = float(np.clip(2 * np.mean(labels) - 1, -1, 1)) * 3, 0.0
            return self
        adam = Adam(self.parameters, 0.02)
        toxic = labels[windows.text] == 1
        for turn in range(rounds):
            adam.rate = 0.02 * (1 - turn / rounds) + 0.002
            scores = self.window_scores(vocabulary, windows) if turn else draw.normal(size=len(toxic))
            order = np.lexsort((-scores, windows.text))
            top = order[np.flatnonzero(np.diff(windows.text[order], prepend=-1))]
            positive, hard, clean = top[toxic[top]], top[~toxic[top]], np.flatnonzero(~toxic)
            for _ in range(steps):
                third = batch // 3
                chosen = np.concatenate([draw.choice(x, third) for x in (positive, hard, clean)])
                self._learn(adam, vocabulary, windows, chosen, toxic[chosen].astype(np.float32))
        self._calibrate(self._documents(self.window_scores(vocabulary, windows), windows, len(labels)), labels)
        return self

    def _documents(self, scores: np.ndarray, windows: Windows, texts: int) -> np.ndarray:
        best = np.full(texts, -np.inf)
        np.maximum.at(best, windows.text, scores)
        return best

    def _calibrate(self, scores: np.ndarray, labels: np.ndarray) -> None:
        """Fit scale and shift so that a document's best window gives a probability; texts without words get the lowest."""
        seen = np.isfinite(scores)
        self.least = float(scores[seen].min())
        x = np.column_stack([scores[seen], np.ones(int(seen.sum()))])
        weights = np.array([1.0, 0.0])
        for _ in range(30):
            chance = _sigmoid(x @ weights)
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
            weights -= np.linalg.solve(curve, x.T @ (chance - labels[seen]) + 0.1 * (weights - [1, 0]))
            weights = np.clip(weights, [0.1, -30], [10, 30])
        self.scale, self.shift = map(float, weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text."""
        data, offsets = text_bytes(texts)
        words = _words(data, offsets)
        best = np.full(len(texts), -np.inf)
        if len(words.start):
            vocabulary, windows = Vocabulary(data, words, self.buckets), Windows(words.first, self.window)
            best = self._documents(self.window_scores(vocabulary, windows), windows, len(texts))
        return _sigmoid(self.scale * np.where(np.isfinite(best), best, self.least) + self.shift)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = 2400, characters: int = 12_000_000, key: str = "doc_id", text: str = "text"
) -> ToxicityModel | None:
    """Train on at most ``sample`` labelled documents, half of each label; None without any.

    Documents are chosen by a hash of their key, whatever their length, and are
    read as a whole; once those of a label hold half of ``characters``, no
    further ones are taken.  Only keys are joined with the labels; texts are
    read for the chosen keys alone.
    """
    marked = labels.where("toxic is not null").select(key, F.col("toxic").cast("int").alias("toxic"))
    lengths = documents.where(F.length(text) > 0).select(key, F.length(text).cast("long").alias("_length"))
    chosen = sample_by_label(lengths.join(marked, key), "toxic", sample // 2, key)
    before = F.sum("_length").over(Window.partitionBy("toxic").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1))
    chosen = chosen.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < characters // 2)
    # At most ``sample`` keys.
    found = documents.where(F.length(text) > 0).join(F.broadcast(chosen.select(key, "toxic", "_hash").dropDuplicates([key])), key)
    rows = found.select("toxic", text, "_hash").limit(2 * sample).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (-r.toxic, r["_hash"], r[text]))
    texts = pa.array([r[text] for r in rows], pa.large_string())
    data, offsets = text_bytes(texts)
    words = _words(data, offsets)
    of = np.repeat(np.arange(len(rows)), np.diff(words.first))
    pairs = np.unique(np.column_stack([words.hash, of.astype(np.uint64)]), axis=0)
    hashes, count = np.unique(pairs[:, 0], return_counts=True)
    return ToxicityModel(hashes[count >= 5]).fit(texts, np.array([r.toxic for r in rows]))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the probability that a reader would call the text toxic, in place of any column of that name.

    Null and empty texts get the score of the cleanest training text; with
    nothing to learn from, every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(name)

    def score(batches):
        for batch in batches:
            parts = [np.zeros(0)]
            for _, part in text_slices(batch.column(text), 4_000_000):
                parts.append(shared.value.scores(part) if shared.value else np.zeros(len(part)))
            yield batch.append_column(name, pa.array(np.concatenate(parts)))

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(name, DoubleType())]))


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents whose labels the toxicity model doesn't learn from."""
    return crc32_remainder(key, 5) == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its label was kept out of training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(documents.where(~held_out()), labels)
    scored = score_toxicity(documents.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
