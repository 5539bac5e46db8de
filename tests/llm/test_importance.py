"""Drawing documents by importance against plain counting over small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from furrow.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + k]).encode() for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(rows, targets, percent, least_words, longest, buckets):
    bucket = lambda feature: zlib.crc32(feature) % buckets
    corpus = Counter(bucket(f) for _, text in rows for f in features(text, longest)[1])
    target = Counter(bucket(f) for text in targets for f in features(text, longest)[1])
    s, t = corpus.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    found = []
    for key, text in rows:
        words, own = features(text, longest)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in own)
        found.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    enough = sorted((r for r in found if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return {row[0]: tuple(row[1:5]) for row in found}


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 50)])
def test_draws_match_plain_counting(spark, longest, buckets):
    draw = np.random.default_rng(14)
    parts = ["the", "The", "sea", "über", "É", "x1", "-", "\n", "old", "wind", "漢字かな交じり文漢字かな交じり文", "w" * 31, "w" * 32, "w" * 33]
    rows = [(i, " ".join(draw.choice(parts, draw.integers(0, 60)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "the sea " * 3000), (503, "y" * 100_000)]
    targets = ["the old sea", None, "", "wind and sea"]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([(t,) for t in targets], "text string")
    got = importance.draw_documents(documents.repartition(4), wanted, longest=longest, buckets=buckets)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected(rows, targets, 10, 20, longest, buckets)


def test_hashes_equal_the_library():
    draw = np.random.default_rng(15)
    data = draw.integers(0, 256, 4000).astype(np.uint8)
    start = draw.integers(0, 3900, 2000)
    size = draw.integers(0, 70, 2000)
    found = importance.Texts(data).hashes(start, size)
    assert found.tolist() == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(start, size, strict=True)]


def test_equal_hashes_do_not_merge_different_words(monkeypatch):
    monkeypatch.setattr(importance.Texts, "hashes", lambda self, start, size: np.full(len(start), 7, np.uint64))
    words = ["one", "two", "one", "onf", "a" * 40, "a" * 39 + "b", "a" * 40]
    table = importance.Features(pa.array([" ".join(words)]), 1, 1000).table
    assert len(table.used) == 5 and table.slot[0] == table.slot[2] and table.slot[4] == table.slot[6]
    assert sorted(table.count[table.used]) == [1, 1, 1, 2, 2]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(empty, empty).collect() == []
    same = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    got = importance.draw_documents(same, empty, percent=50, least_words=1).collect()
    assert len(got) == 4 and sum(r["rank"] is not None for r in got) == 1
