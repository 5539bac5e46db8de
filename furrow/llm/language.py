"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text; a document's language is the one with
the highest mean probability over all its bytes, so a long passage in another
language counts by its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from furrow.llm.encoder import text_slices
from furrow.llm.recurrent import Adam, Parameters, gradients, run
from furrow.llm.samples import sample_by_label
from furrow.llm.storage import crc32_remainder, read_table
from furrow.llm.words import text_bytes

UNDETERMINED = "und"
_LANES = 2048


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Labels the bytes of texts with one of ``languages``."""

    def __init__(self, languages: list[str], size: int = 8, window: int = 64, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages, self.size, self.window = languages, size, window
        weights = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
        self.parameters: Parameters = {
            "table0": weights(256, 3 * size), "table1": weights(256, 3 * size),
            "inner0": weights(size, 3 * size), "inner1": weights(size, 3 * size),
            "out": weights(2 * size, len(languages)), "bias": np.zeros(len(languages), np.float32),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 150, batch: int = 256, seed: int = 2) -> LanguageModel:
        """Train on random windows; texts shorter than a window are repeated to fill it."""
        draw, p = np.random.default_rng(seed), self.parameters
        texts = [t if len(t) >= self.window else (t + b" ") * (self.window // (len(t) + 1) + 1) for t in texts]
        by_language = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        adam = Adam(p, 0.02)
        for step in range(steps):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            # Every language equally often, so that a rare one is learned too.
            chosen = np.array([draw.choice(by_language[k]) for k in draw.integers(len(self.languages), size=batch)])
            at = [draw.integers(len(texts[i]) - self.window + 1) for i in chosen]
            index = np.array([np.frombuffer(texts[i], np.uint8, self.window, a) for i, a in zip(chosen, at, strict=True)]).T
            traces = [], []
            states = [run(p[f"table{k}"], index, p[f"inner{k}"], None, k == 1, traces[k]) for k in (0, 1)]
            both = np.concatenate(states, axis=2)
            slope = _softmax(both @ p["out"] + p["bias"])
            slope[:, np.arange(batch), labels[chosen]] -= 1
            slope /= slope.shape[0] * batch
            outer = slope @ p["out"].T
            flat = slope.reshape(-1, slope.shape[2])
            slopes = {"out": both.reshape(-1, both.shape[2]).T @ flat, "bias": flat.sum(axis=0)}
            for k in (0, 1):
                part = outer[:, :, k * self.size : (k + 1) * self.size]
                slopes[f"table{k}"], slopes[f"inner{k}"] = gradients(index, 256, p[f"inner{k}"], None, traces[k], part)
            adam.step(slopes)
        return self

    def _labelled(self, data: np.ndarray) -> np.ndarray:
        """Summed label probabilities of windows (steps x windows of bytes)."""
        p = self.parameters
        score = 0
        for k in (0, 1):
            states = run(p[f"table{k}"], data, p[f"inner{k}"], None, k == 1)
            score = score + states.reshape(-1, self.size) @ p["out"][k * self.size : (k + 1) * self.size]
        score = np.exp(score + p["bias"])
        score /= score.sum(axis=1, keepdims=True)
        return score.reshape(*data.shape, -1).sum(axis=0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean label probabilities over all bytes of each text; zeros for an empty one."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        total = np.zeros((len(sizes), len(self.languages)), np.float64)
        whole = sizes // self.window
        text = np.repeat(np.arange(len(sizes)), whole)
        at = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole)) * self.window
        groups = [(text[i : i + _LANES], at[i : i + _LANES], self.window) for i in range(0, len(text), _LANES)]
        # What is left at the end of each text, with others of the same length.
        rest = sizes - whole * self.window
        for size in np.unique(rest[rest > 0]):
            short = np.flatnonzero(rest == size)
            groups.append((short, offsets[short + 1] - size, int(size)))
        for text, at, size in groups:
            np.add.at(total, text, self._labelled(data[at + np.arange(size)[:, None]]))
        return total / np.maximum(sizes, 1)[:, None]


def fit_languages(
    documents: DataFrame, sample: int = 1000, passages: int = 8, characters: int = 100, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel | None:
    """Train on at most ``sample`` labelled documents of each language; None without any.

    Each gives ``passages`` of ``characters`` from places all over its text.
    Documents and places are chosen by hashes.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), key, text)
    chosen = sample_by_label(known, "lang", sample, key, text)
    starts = [F.pmod(F.xxhash64(F.lit(i), "_hash"), F.greatest(F.length(text) - characters + 1, F.lit(1))) + 1 for i in range(passages)]
    found = [F.substring(F.col(text), start.cast("int"), F.lit(characters)) for start in starts]
    rows = chosen.select("lang", F.explode(F.array(*found)).alias("passage")).collect()
    rows = sorted({(r.lang, r.passage) for r in rows})
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None
    labels = np.array([languages.index(lang) for lang, _ in rows])
    return LanguageModel(languages).fit([passage.encode() for _, passage in rows], labels)


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, text: str = "text", name: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add ``name`` and ``score``, its mean probability over the text, in place of any columns of these names.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there was nothing to learn from.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(name, score)

    def label(batches):
        model = shared.value
        for batch in batches:
            languages, scores = [], []
            for _, part in text_slices(batch.column(text)):
                if model is None:
                    languages += [UNDETERMINED] * len(part)
                    scores += [0.0] * len(part)
                    continue
                found = model.probabilities(part)
                best = found.argmax(axis=1)
                letters = pc.match_substring_regex(part, r"\pL").to_numpy(zero_copy_only=False)
                languages += [model.languages[k] if a else UNDETERMINED for k, a in zip(best, letters, strict=True)]
                scores += np.where(letters, np.clip(found.max(axis=1), 0, 1), 0).tolist()
            batch = batch.append_column(name, pa.array(languages, pa.string()))
            yield batch.append_column(score, pa.array(scores, pa.float64()))

    schema = StructType([*kept.schema, StructField(name, StringType()), StructField(score, DoubleType())])
    return kept.mapInArrow(label, schema)


def held_out(key: str = "doc_id") -> Column:
    """The third of all documents that language identification doesn't learn from."""
    return crc32_remainder(key, 3) == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, and whether it was kept out of training."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    return identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
