"""Phrase mining against plain counting over small made-up texts."""

import re
from collections import Counter

import numpy as np

from furrow.llm import phrases

PIECE = re.compile("[.,;:!?\n-\r]")
WORD = re.compile("[^ \t]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, least, longest, covered, most):
    counts, totals = {}, Counter()
    for text, lang in rows:
        for piece in PIECE.split(lowered(text or "")):
            words = WORD.findall(piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + size])] += 1
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if p in longer and 100 * longer[p] >= covered * a:
                continue
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def test_phrases_match_plain_counting(spark):
    draw = np.random.default_rng(11)
    parts = ["the", "The", "sea", "wind", "über", "É", "é", "old", "a\tb", ",", ".", "\n", "  ", "in the old town", "x" * 300]
    rows = [(" ".join(draw.choice(parts, draw.integers(0, 60))), ["en", None, "und", "de"][i % 4]) for i in range(300)]
    rows += [(None, "en"), ("", "en"), (" .", "de"), ("the sea " * 4000, "de")] + rows[:20]
    documents = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, phrase string")
    for least, covered, most in ((8, 100, 2000), (20, 70, 5)):
        got = phrases.top_phrases(documents.repartition(5), least, covered=covered, most=most).collect()
        assert sorted(map(tuple, got)) == expected(rows, least, 5, covered, most)


def test_products_beyond_64_bits_stay_exact(spark):
    a, left, right, total = 3 * 10**12 + 1, 4 * 10**12 + 7, 5 * 10**12 + 9, 10**15 + 3
    counts = [(["x", "y"], a), (["x"], left), (["y"], right)]
    found = spark.createDataFrame([("en", w, n) for w, n in counts], "lang string, words array<string>, n long")
    totals = spark.createDataFrame([("en", total)], "lang string, total long")
    assert [r.score for r in phrases.collocations(found, totals).collect()] == [1000 * a * total // (left * right)]


def test_no_documents_give_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.top_phrases(empty).collect() == []


def test_more_phrases_than_can_be_sent(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_COMMON", 6)
    rows = [("the old sea and the wide sea, the old sea", "en"), ("sea and sand and the old sea", "en")] * 5
    documents = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.top_phrases(documents, 5).collect())) == expected(rows, 5, 5, 100, 2000)
