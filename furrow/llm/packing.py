"""Packing tokenised documents into training sequences of a fixed capacity.

Only a document's length decides where it can go, so the plan is made from the
number of pieces of each length: at most ``capacity`` numbers, however large the
corpus.  Pieces over a third of the capacity come at most two to a sequence and
are paired greedily, the longest with the longest that still fits.  Shorter
pieces, longest first, go to the sequences with the tightest gap that takes
them.  The plan deals out ranges of ranks ("the pieces of length 700 from the
40th on go two each into sequences 90 to 99"), and every piece finds its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.encoder import encoder, text_slices
from furrow.llm.storage import read_table, shuffle_partitions, written


class _Sequences:
    """Sequences begun so far, as ranges of numbers for each size of the gap left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.open = np.zeros(capacity + 1, bool)
        self.count = 0

    def add(self, gap: int, first: int, count: int) -> None:
        if count:
            self.ranges[gap].append((first, count))
            self.open[gap] = gap > 0

    def tightest(self, length: int) -> int | None:
        gap = length + int(np.argmax(self.open[length:]))
        return gap if self.open[gap] else None

    def take(self, gap: int) -> tuple[int, int]:
        found = self.ranges[gap].pop()
        self.open[gap] = bool(self.ranges[gap])
        return found

    def begin(self, count: int) -> int:
        self.count += count
        return self.count - count


def plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given their number.

    Rows of ``length, first rank, first sequence, pieces per sequence, offset``,
    by length and rank.  The number of rows depends on ``capacity`` alone: a
    sequence takes part in one row for each different length it holds.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = _Sequences(capacity)

    def place(length: int, count: int, first: int, each: int, offset: int) -> None:
        rows.append((length, int(used[length]), first, each, offset))
        used[length] += count
        left[length] -= count

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fits = np.flatnonzero(left[third + 1 : min(length, capacity - length) + 1])
            partner = third + 1 + int(fits[-1]) if len(fits) else 0
            count = int(left[length])
            if partner == length:
                count = count // 2
                if not count:  # one is left over: it pairs with a shorter one, if any
                    partner = third + 1 + int(fits[-2]) if len(fits) > 1 else 0
                    count = 1
            count = min(count, int(left[partner])) if partner else count
            first = sequences.begin(count)
            place(length, count, first, 1, 0)
            if partner:
                place(partner, count, first, 1, length)
            sequences.add(capacity - length - partner, first, count)

    for length in range(third, 0, -1):
        while left[length]:
            gap, rest = sequences.tightest(length), int(left[length])
            each = (gap or capacity) // length
            first, count = sequences.take(gap) if gap else (sequences.begin(-(-rest // each)), -(-rest // each))
            gap = gap or capacity
            full = min(count, rest // each)
            place(length, min(rest, each * count), first, each, capacity - gap)
            sequences.add(gap - each * length, first, full)
            if full < count:
                some = rest - full * each  # fewer than a sequence takes
                sequences.add(gap - some * length, first + full, 1 if some else 0)
                begun = full + bool(some)
                sequences.add(gap, first + begun, count - begun)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenized_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``.

    ``piece`` counts from 0 and ``start`` is its place among the document's ids.
    """

    def cut(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, lengths = encoder(tokenizer_file).encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                pieces = -(-(lengths + 1) // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(capacity, lengths[row] + 1 - piece * capacity)
                ends = np.cumsum(size)
                raw = memoryview(ids.astype("<u4").tobytes())
                found = {
                    key: batch.column(0).slice(first, len(texts)).take(pa.array(row)),
                    "piece": piece.astype(np.int32), "start": piece * capacity, "length": size,
                    "ids_crc32": [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends, size, strict=True)],
                }
                if with_ids:
                    found["ids"] = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
                yield pa.record_batch(found)

    schema = f"`{key}` long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col(key).cast("long"), text).mapInArrow(cut, schema)


def placed(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with their ``length``.

    A piece's rank among those of its length is counted in slices, so that a
    length that many pieces share is spread over all tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = plan(counts, capacity)
    shared = spark.sparkContext.broadcast(rows)

    def place(batches):
        rows = shared.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            row = rows[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            later = rank - row[:, 1]
            batch = batch.drop_columns(["_rank"])
            batch = batch.append_column("sequence_id", pa.array(row[:, 2] + later // row[:, 3]))
            yield batch.append_column("offset", pa.array(row[:, 4] + later % row[:, 3] * length))

    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(spark))))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
        .select("length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*order)) - 1
    ranked = sliced.withColumn("_rank", within.cast("long")).join(earlier, ["length", "_slice"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, and ``ids`` if asked for.  Concatenating the pieces of a sequence by
    ``offset`` gives its tokens without gaps.  Only documents longer than
    ``capacity`` are cut.  A null text counts as empty and holds the end id
    alone; rows that share a key are packed each for itself; an empty table
    gives no rows.
    """
    pieces = tokenized_pieces(documents, tokenizer_file, capacity, end_id, with_ids=with_ids)
    return placed(written(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: where each piece lies, and its ids' checksum."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)
