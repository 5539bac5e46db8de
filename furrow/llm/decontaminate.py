"""Finding benchmark questions in documents, also when their names and numbers were changed.

Numbers, names (capitalised words within a sentence) and units become placeholders of their kind, so a
question and its re-parameterised copy share their template.  Windows of template
words are joined by hash.  Along each run of matching windows the values behind
the placeholders are then compared: a real copy replaces every value of the
question by one value throughout.

Short questions, and those made of little but names and numbers, have too few such
windows, and scripts without spaces have no words to cut them from.  These questions
are also looked for as a whole, by the hash of all their words or characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.encoder import text_slices
from furrow.llm.samples import free_name
from furrow.llm.storage import read_table
from furrow.llm.words import ALPHANUMERIC, Words, mixed, text_bytes

WINDOW = 8
_LITERALS = 4  # a window needs so many words that aren't placeholders
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Common units of measure and money, as written after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds "
    "ml l liter liters litre litres gallon gallons cup cups ms s sec min h hr second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees mph kmh"
).split()
_FILTER_BITS = 24
_WHOLE = -1  # the place of a question that is looked for as a whole
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _unit_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array([" ".join(UNITS)]))
    return np.sort(Words(data, offsets, ALPHANUMERIC).hash)


_UNITS = _unit_hashes()


def _capitals(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a capital letter of A-Z or Latin-1 begins, with one more entry; and the bytes with the latter in lower case."""
    accented = np.zeros(len(data) + 1, bool)
    accented[: max(len(data) - 1, 0)] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    folded = data.copy()
    folded[1:][accented[: max(len(data) - 1, 0)]] += 0x20
    accented[:-1] |= (data >= 65) & (data <= 90)
    return accented, folded


#: Signs that tell one sum from another; each is a word of its own.
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"+-*/=<>^%", np.uint8))
_LATIN_MARKS = [0xA0, 0xA1, 0xAB, 0xB7, 0xBB, 0xBF]  # after 0xC2: a fixed space, ¡ « · » ¿
_MARKS = ((0x2000, 0x206F), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
#: Thai, Lao, Tibetan and Burmese; Khmer; Japanese syllables; Chinese characters, twice; narrow Japanese syllables.
_SPACELESS = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))


def _within(codes: np.ndarray, ranges: tuple) -> np.ndarray:
    return np.any([(codes >= a) & (codes <= b) for a, b in ranges], axis=0)


class Sequences:
    """All words of some texts in a row, to name any stretch of them by a hash.

    Punctuation is left out.  Each character of a script without spaces is a word,
    and so is a number with its decimal and thousands marks.  ``first`` has the first
    word of each text and the number of words; ``spaceless`` tells which texts hold such a script.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = _capitals(data)[1]
        three = np.flatnonzero((data[:-2] & 0xF0) == 0xE0)
        code = (data[three].astype(np.int32) & 15) << 12 | (data[three + 1].astype(np.int32) & 63) << 6 | data[three + 2] & 63
        alone = three[_within(code, _SPACELESS)]
        rare = np.flatnonzero((data[:-1] == 0xF0) & (data[1:] >= 0xA0))  # Chinese characters of four bytes
        marks = three[_within(code, _MARKS)]
        latin = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], _LATIN_MARKS))
        digit = (data >= 48) & (data <= 57)
        inner = np.flatnonzero(np.isin(data[1:-1], [44, 46]) & digit[:-2] & digit[2:]) + 1
        inner = inner[~np.isin(inner, offsets) & ~np.isin(inner + 1, offsets)]
        signs = np.flatnonzero(_SIGNS[data])
        data[np.concatenate([marks, marks + 1, marks + 2, latin, latin + 1])] = 32
        data[inner] = 0x80  # a byte that begins no character stands for the mark within a number
        cuts = np.concatenate([alone, alone + 3, rare, rare + 4, signs, signs + 1])
        words = Words(data, offsets, ALPHANUMERIC | _SIGNS, cuts[cuts < len(data)])
        self.first = words.first
        own = np.searchsorted(offsets, np.concatenate([alone, rare]), side="right") - 1
        self.spaceless = np.bincount(own, minlength=len(texts)) > 0
        powers = np.cumprod(np.full(len(words.hash), _STEP), dtype=np.uint64)
        self._sums = np.append(np.uint64(0), np.cumsum(words.hash * powers, dtype=np.uint64))
        self._back = np.cumprod(np.full(len(words.hash), _STEP_BACK), dtype=np.uint64)

    def keys(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A hash of the ``size`` words from each ``start`` on."""
        stretch = (self._sums[start + size] - self._sums[start]) * self._back[start]
        return mixed(stretch + np.asarray(size).astype(np.uint64))


def _head(size: int) -> int:
    """The largest power of two up to ``size``: so many words are looked for first."""
    return 1 << (int(size).bit_length() - 1)


class Templates:
    """Windows of template words over some texts: ``text``, ``place`` in it, ``key``, and ``slots``.

    ``slots`` has a row for each window, with the hash of the value behind each
    placeholder and 0 for ordinary words.  ``total`` counts the windows of each text.
    """

    def __init__(self, texts: pa.Array, window: int = WINDOW):
        data, offsets = text_bytes(texts)
        upper, folded = _capitals(data)
        words = Words(folded, offsets, ALPHANUMERIC)
        start, end = words.start, words.start + words.size
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        lead = data[start]
        number = (lead >= 48) & (lead <= 57)
        # A sentence's first word and words in capitals throughout are no names.
        capital = upper[start] & ~upper[np.minimum(start + 1 + (lead >= 128), len(data))]
        capital[1:] &= ~np.isin(data[end[:-1]], [10, 33, 46, 58, 63]) if len(start) > 1 else True
        capital[words.first[:-1][np.diff(words.first) > 0]] = False
        # The digits behind a decimal or thousands mark belong to the number before it.
        joined = np.zeros(len(start), bool)
        if len(start) > 1:
            mark = np.isin(data[end[:-1]], [44, 46]) & (start[1:] - end[:-1] == 1) & (text[1:] == text[:-1])
            joined[1:] = number[1:] & number[:-1] & mark
        unit = np.isin(words.hash, _UNITS)
        unit[1:] &= number[:-1]
        unit[:1] = False
        kind = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(capital, _NAME, 0))).astype(np.uint64)
        value = words.hash.copy()
        for i in np.flatnonzero(joined):
            value[i] = mixed(value[i - 1 : i] * np.uint64(7) + value[i])[0]
        last = np.append(~joined[1:], True) if len(joined) else joined  # a number's value is known at its last part
        kind, value, text = kind[last], value[last], text[last]
        template = np.where(kind > 0, kind, value)
        count = max(len(template) - window + 1, 0)
        key, literals = np.zeros(count, np.uint64), np.zeros(count, np.int64)
        for k in range(window):
            key = mixed(key * np.uint64(3) + template[k : k + count])
            literals += kind[k : k + count] == 0
        whole = (text[:count] == text[window - 1 :]) if count else np.zeros(0, bool)
        at = np.flatnonzero(whole & (literals >= _LITERALS))
        first = np.searchsorted(text, np.arange(len(texts)))
        self.text, self.key, self.place = text[at], key[at], at - first[text[at]]
        self.total = np.bincount(self.text, minlength=len(texts))
        self._slots, self._at, self._window = np.where(kind > 0, value, 0).astype(np.uint64), at, window

    def slots(self, chosen: np.ndarray) -> np.ndarray:
        return self._slots[self._at[chosen][:, None] + np.arange(self._window)]


def _whole_questions(benchmark: DataFrame, item: str) -> DataFrame:
    """The questions to be found as a whole, as rows of :func:`_windows` at place -1, with their ``size`` and ``head``."""

    def name(batches):
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                words, total = Sequences(part), Templates(part).total
                size = np.diff(words.first)
                # A single window may begin with a capital that is a name only within a longer sentence.
                row = np.flatnonzero((size > 0) & ((total < 2) | words.spaceless))
                start, size = words.first[row], size[row]
                head = np.array([_head(s) for s in size], np.int64)
                yield pa.record_batch({
                    item: batch.column(0).slice(first, len(part)).take(pa.array(row)), "place": np.full(len(row), _WHOLE),
                    "total": np.maximum(total[row], 1), "window": words.keys(start, size).view(np.int64),
                    "slots": pa.array([[]] * len(row), pa.list_(pa.int64())),
                    "size": size, "head": words.keys(start, head).view(np.int64),
                })

    schema = f"`{item}` long, place long, total long, window long, slots array<long>, size long, head long"
    return benchmark.select(F.col(item).cast("long"), "text").mapInArrow(name, schema)


def _stretches(texts: pa.Array, flags: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words that may be a whole question: the text and the key of each, once per text."""
    words = Sequences(texts)
    count = np.diff(words.first)
    text, end = np.repeat(np.arange(len(texts)), count), np.repeat(words.first[1:], count)
    flagged = lambda start, size: start[flags[(words.keys(start, size) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]]
    found = [np.zeros((0, 2), np.uint64)]
    for head in sorted({_head(s) for s in sizes}):
        begun = flagged(np.flatnonzero(np.arange(len(end)) + head <= end), head)
        for size in (s for s in sizes if _head(s) == head):
            start = flagged(begun[begun + size <= end[begun]], size)
            found.append(np.unique(np.column_stack([text[start].astype(np.uint64), words.keys(start, size)]), axis=0))
    rows = np.concatenate(found)
    return rows[:, 0].astype(np.int64), rows[:, 1].copy()


def _windows(source: DataFrame, key: str, text: str, wanted=None) -> DataFrame:
    """One row per window: ``key, place, total, window, slots``; with ``wanted``, only those it may hold.

    Stretches that may be a whole question come as windows without slots.
    """

    def cut(batches):
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                found = Templates(part)
                chosen = np.arange(len(found.key))
                if wanted is not None:
                    flags, sizes = wanted.value
                    chosen = np.flatnonzero(flags[(found.key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                slots = found.slots(chosen).view(np.int64)
                row = found.text[chosen]
                yield pa.record_batch({
                    key: batch.column(0).slice(first, len(part)).take(pa.array(row)), "place": found.place[chosen],
                    "total": found.total[row], "window": found.key[chosen].view(np.int64),
                    "slots": pa.ListArray.from_arrays(np.arange(len(slots) + 1, dtype=np.int32) * WINDOW, slots.reshape(-1)),
                })
                if wanted is not None and sizes:
                    row, keys = _stretches(part, flags, sizes)
                    yield pa.record_batch({
                        key: batch.column(0).slice(first, len(part)).take(pa.array(row)), "place": np.full(len(row), _WHOLE),
                        "total": np.ones(len(row), np.int64), "window": keys.view(np.int64),
                        "slots": pa.array([[]] * len(row), pa.list_(pa.int64())),
                    })

    schema = f"`{key}` long, place long, total long, window long, slots array<long>"
    return source.select(F.col(key).cast("long"), text).mapInArrow(cut, schema)


def _filter(questions: DataFrame, whole: DataFrame):
    """A table of fixed size that tells for most windows that no question has them, and the sizes of whole questions."""

    def mark(batches):
        for batch in batches:
            places = np.unique(batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - _FILTER_BITS))
            yield pa.record_batch({"place": places.astype(np.int64)})

    flags = np.zeros(1 << _FILTER_BITS, bool)
    for row in questions.select("window").union(whole.select("head")).mapInArrow(mark, "place long").distinct().toLocalIterator():
        flags[row.place] = True
    sizes = sorted(row["size"] for row in whole.select("size").distinct().collect())
    return questions.sparkSession.sparkContext.broadcast((flags, sizes))


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, share: float = 0.5, consistent: float = 0.75, key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, matched`` (share of its windows) and ``exact``.

    A run of matching windows counts if at least ``consistent`` of its
    replacements agree, and an item is found if ``share`` of its windows match.
    ``exact`` says that no value was changed.  Null and empty texts hold nothing.
    An item with fewer than two windows, or in a script without spaces, is also found
    wherever all its words stand in a row, however few they are; ``matched`` is then 1.
    """
    whole = _whole_questions(benchmark, item)
    questions = _windows(benchmark, item, "text").union(whole.drop("size", "head"))
    passages = _windows(documents, key, "text", _filter(questions, whole)).drop("total")
    questions = questions.withColumnsRenamed({"place": "item_place", "slots": "item_slots", "total": "windows"})
    met = passages.join(questions, "window")
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s.item_slots != 0)
    run = met.select(key, item, "windows", "item_place", (F.col("place") - F.col("item_place")).alias("_shift"), values.alias("_values"))
    # One run holds at most an item's windows.
    runs = run.groupBy(key, item, "windows", "_shift").agg(
        F.collect_set("item_place").alias("_places"), F.array_distinct(F.flatten(F.collect_list("_values"))).alias("_values")
    )
    different = lambda name: F.size(F.array_distinct(F.col(f"_values.{name}")))
    agree = F.least(different("item_slots"), different("slots")) >= consistent * F.size("_values")
    same = F.forall("_values", lambda s: s.item_slots == s.slots)
    found = runs.where(agree).groupBy(key, item, "windows").agg(
        F.array_distinct(F.flatten(F.collect_list("_places"))).alias("_found"), F.min(same).alias("exact")
    )
    matched = F.when(F.array_contains("_found", F.lit(_WHOLE).cast("long")), 1.0).otherwise(F.size("_found") / F.col("windows"))
    return found.select(key, item, matched.alias("matched"), "exact").where(F.col("matched") >= share)


def without_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item; keys may be null or repeated."""
    name = free_name(documents, "_name")
    named = documents.withColumn(name, F.xxhash64(key, "text"))
    leaks = benchmark_leaks(named, benchmark, key=name).select(name).distinct()
    return named.join(leaks, name, "left_anti").select(documents.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
