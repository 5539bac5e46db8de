"""Drawing documents that resemble a target corpus, by importance weights over hashed word sequences.

Word sequences fall into a fixed number of buckets.  A bucket's gain is the
logarithm of how much more common it is in the target than in the corpus, and a
document weighs the sum of its gains.  Documents are drawn without replacement,
with chances in proportion to the exponential of their weights: each gets a
fixed pseudo-random value from its key, and those with the highest sums of
weight and value are drawn.

Within a batch of texts, an open-addressed table gives every distinct word
sequence a slot, so that its bucket is worked out once.  Keys are 64-bit hashes;
bytes are compared too, so that no two sequences ever share a slot.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.sequence import with_sequence
from furrow.llm.encoder import text_slices
from furrow.llm.storage import read_table, written
from furrow.llm.words import ALPHANUMERIC, text_bytes

_P1, _P2, _P3, _P4, _P5 = (  # the primes of xxHash64
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_SHORT = 32  # bytes from which xxHash64 works in wider steps


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Texts:
    """Bytes that can be read eight at a time from any place."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eights = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def piece(self, start: int, size: int) -> memoryview:
        return memoryview(self.data[start : start + size])

    def hashes(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """xxHash64, seed 0, of every piece."""
        value = _P5 + size.astype(np.uint64)
        for step in range(0, _SHORT - 8, 8):
            some = np.flatnonzero(size >= step + 8)
            lane = _turned(self.eights[start[some] + step] * _P2, 31) * _P1
            value[some] = _turned(value[some] ^ lane, 27) * _P1 + _P4
        at = start + size // 8 * 8
        some = np.flatnonzero(size & 4)
        value[some] = _turned(value[some] ^ (self.eights[at[some]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at = start + size // 4 * 4
        for step in range(3):
            some = np.flatnonzero(size % 4 > step)
            value[some] = _turned(value[some] ^ self.data[at[some] + step].astype(np.uint64) * _P5, 11) * _P1
        value = (value ^ (value >> np.uint64(33))) * _P2
        value = (value ^ (value >> np.uint64(29))) * _P3
        value ^= value >> np.uint64(32)
        for i in np.flatnonzero(size >= _SHORT):
            value[i] = xxhash.xxh64_intdigest(self.piece(start[i], size[i]))
        return value

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the pieces of ``size`` bytes from ``a`` and ``b`` on are equal."""
        equal = np.ones(len(size), bool)
        for step in range(0, _SHORT, 8):
            some = np.flatnonzero((size > step) & (size < _SHORT))
            unused = (8 * np.maximum(step + 8 - size[some], 0)).astype(np.uint64)
            equal[some] &= (self.eights[a[some] + step] ^ self.eights[b[some] + step]) << unused == 0
        for i in np.flatnonzero((size >= _SHORT) & (a != b)):
            equal[i] = self.piece(a[i], size[i]) == self.piece(b[i], size[i])
        return equal


class Interned:
    """Equal pieces of ``texts`` get the same ``slot``.

    For each slot in use, ``used`` has its number, ``bucket`` its piece's bucket and ``count`` how often it occurs.
    """

    def __init__(self, texts: Texts, start: np.ndarray, size: np.ndarray, buckets: int):
        keys = texts.hashes(start, size)
        last = (1 << (2 * len(keys)).bit_length()) - 1
        owner = np.full(last + 1, -1, np.int64)
        self.slot = (keys & np.uint64(last)).astype(np.int64)
        waiting = np.arange(len(keys))
        while len(waiting):
            slot = self.slot[waiting]
            free = owner[slot] < 0
            owner[slot[free]] = waiting[free]
            holder = owner[slot]
            equal = (keys[holder] == keys[waiting]) & (size[holder] == size[waiting])
            some = np.flatnonzero(equal)
            equal[some] = texts.same(start[holder[some]], start[waiting[some]], size[waiting[some]])
            waiting = waiting[~equal]
            self.slot[waiting] = (self.slot[waiting] + 1) & last
        self.used = np.flatnonzero(owner >= 0)
        self.count = np.bincount(self.slot, minlength=last + 1)
        self.bucket = np.zeros(last + 1, np.int64)
        first = owner[self.used]
        ends = zip(start[first].tolist(), (start[first] + size[first]).tolist(), strict=True)
        raw = memoryview(texts.data)
        self.bucket[self.used] = [zlib.crc32(raw[a:b]) % buckets for a, b in ends]


class Features:
    """All runs of one to ``longest`` consecutive words of some texts, A-Z in lower case, with ``words`` of each text."""

    def __init__(self, column: pa.Array, longest: int, buckets: int):
        data, offsets = text_bytes(column)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = ALPHANUMERIC[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        begin = np.flatnonzero(begins)
        first = np.searchsorted(begin, offsets)
        self.words = np.diff(first)
        # The words in a row with one space after each.
        word = np.cumsum(begins)[inside] - 1
        place = np.arange(len(word)) + word
        joined = np.full(len(word) + len(begin), 32, np.uint8)
        joined[place] = data[inside]
        start = place[np.searchsorted(word, np.arange(len(begin)))]
        end = np.append(start[1:], len(joined))[: len(start)] - 1
        text = np.repeat(np.arange(len(self.words)), self.words)
        left = first[text + 1] - np.arange(len(begin))  # words from this one to the end of its text
        runs = [np.flatnonzero(left >= k) for k in range(1, longest + 1)]
        starts = np.concatenate([start[run] for run in runs])
        sizes = np.concatenate([end[run + k] for k, run in enumerate(runs)]) - starts
        self.text = np.concatenate([text[run] for run in runs])
        self.table = Interned(Texts(joined), starts, sizes, buckets)

    def totals(self, gains: np.ndarray) -> np.ndarray:
        """The sum of the gains of each text's features."""
        total = np.zeros(len(self.words), np.int64)
        np.add.at(total, self.text, gains[self.table.bucket][self.table.slot])
        return total


def bucket_counts(documents: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all documents fall into each bucket.

    Tasks send one row per bucket, so what reaches the driver is bounded by ``buckets``.
    """

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), 4_000_000):
                table = Features(texts, longest, buckets).table
                np.add.at(total, table.bucket[table.used], table.count[table.used])
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target than in the corpus, one added to all counts."""
    buckets, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((target + 1.0) * (s + buckets)) / ((corpus + 1.0) * (t + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def chance(key: int | None, seed: int) -> int:
    """A document's pseudo-random value: thousandths of a Gumbel variable, fixed by its key."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def draw_documents(
    documents: DataFrame,
    targets: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rank the drawn documents: ``key, n_features, weight, score, rank`` for every row.

    ``percent`` of the documents with ``least_words`` or more are drawn; ``rank``
    counts from 1 by score, ties to the smaller key, and is null for all others.
    Null texts have no features and weigh 0.  Rows that repeat a key are ranked
    each for itself; a null key comes first among equal scores.  Without targets,
    documents of rare words weigh most.  An empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets, text), bucket_counts(targets, longest, buckets, text))

    def weigh(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1), 4_000_000):
                found, keys = Features(texts, longest, buckets), batch.column(0).slice(first, len(texts))
                weight = found.totals(gains)
                yield pa.record_batch({
                    key: keys,
                    "n_features": np.bincount(found.text, minlength=len(texts)),
                    "weight": weight,
                    "score": weight + np.array([chance(k, seed) for k in keys.to_pylist()], np.int64),
                    "_words": found.words,
                })

    schema = f"`{key}` long, n_features long, weight long, score long, _words long"
    scored = written(documents.select(F.col(key).cast("long"), text).mapInArrow(weigh, schema), "weights")
    enough = F.col("_words") >= least_words
    ranked = with_sequence(scored.where(enough), [F.desc("score"), F.asc_nulls_first(key)], "rank")
    drawn = percent * scored.where(enough).count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~enough), allowMissingColumns=True).drop("_words")


def document_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark's texts."""
    return draw_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
