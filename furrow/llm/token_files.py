"""Token ids of a corpus as compact files that numpy decodes by table look-up.

Ids are replaced by their rank in the corpus, most frequent first, so that most
take one byte.  A rank below 256 is stored in one byte, any other in ``wide``
bytes; one bit per id says which, and these control bits stand in bytes of their
own.  Reading needs no loop over ids: a table gives the eight lengths behind
each control byte, their running sum gives every id's place.

A folder holds ``ranks.bin`` (ids by rank, unsigned 32-bit) and one file for
each range of keys.  A file is a row of blocks: a header, the documents' keys
and lengths, the control bytes, the data bytes.  Each attempt of a task writes a
file of its own; only files named in the folder's ``manifest`` table count.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.encoder import encoder, slices, text_slices
from furrow.llm.storage import new_folder, open_input, open_output, read_table, shuffle_partitions, written

_HEADER = struct.Struct("<4sIQQI")
_MAGIC = b"IDS1"
_NULL_KEY = -(1 << 63)


def lengths_table(wide: int) -> np.ndarray:
    """Byte lengths of the eight ids behind each value of a control byte."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    return np.where(bits, wide, 1).astype(np.uint8)


def wide_bytes(vocabulary: int) -> int:
    return max(2, (int(vocabulary - 1).bit_length() + 7) // 8)


def pack_ranks(ranks: np.ndarray, wide: int) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks."""
    long = ranks > 255
    size = np.where(long, wide, 1)
    at = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint8)
    data[at] = ranks & 255
    at, rest = at[long], ranks[long]
    for k in range(1, wide):
        data[at + k] = (rest >> (8 * k)) & 255
    return np.packbits(long, bitorder="little").tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int, wide: int) -> np.ndarray:
    """The ranks behind ``control`` and ``data``; the inverse of :func:`pack_ranks`."""
    size = lengths_table(wide)[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    at = np.cumsum(size, dtype=np.int64) - size
    data = np.frombuffer(data, np.uint8)
    ranks = data[at].astype(np.uint32)
    long = np.flatnonzero(size > 1)
    for k in range(1, wide):
        ranks[long] |= data[at[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def write_block(out, keys: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, wide: int) -> None:
    control, data = pack_ranks(ranks, wide)
    body = keys.astype("<i8").tobytes() + lengths.astype("<u8").tobytes() + control + data
    out.write(_HEADER.pack(_MAGIC, len(keys), len(ranks), len(data), zlib.crc32(body)))
    out.write(body)


def read_blocks(source, wide: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, lengths and ranks of each block of a file."""
    while head := source.read(_HEADER.size):
        magic, documents, ids, size, check = _HEADER.unpack(head)
        control = (ids + 7) // 8
        body = source.read(16 * documents + control + size)
        if magic != _MAGIC or zlib.crc32(body) != check:
            raise ValueError("damaged block of token ids")
        keys = np.frombuffer(body, "<i8", documents)
        lengths = np.frombuffer(body, "<u8", documents, 8 * documents).astype(np.int64)
        rest = body[16 * documents :]
        yield keys, lengths, unpack_ranks(rest[:control], rest[control:], ids, wide)


def id_type(vocabulary: int) -> np.dtype:
    """The smallest unsigned integers that hold every id, little-endian."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def encoded(documents: DataFrame, tokenizer_file: str, end_id: int, kind: np.dtype, key: str, text: str) -> DataFrame:
    """``key, ids`` of each document; ``ids`` are the bytes of integers of type ``kind``, ``end_id`` last."""

    def encode(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, lengths = encoder(tokenizer_file).encode(texts)
                raw = np.insert(ids, np.cumsum(lengths), end_id).astype(kind).tobytes()
                offsets = np.append(0, kind.itemsize * np.cumsum(lengths + 1))
                held = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)]
                )
                yield pa.record_batch({key: batch.column(0).slice(first, len(texts)), "ids": held.cast(pa.binary())})

    return documents.select(F.col(key).cast("long"), text).mapInArrow(encode, f"`{key}` long, ids binary")


def _joined_ids(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """The ids of all rows of a column written by :func:`encoded`, in a row."""
    return np.frombuffer(b"".join(memoryview(row.as_buffer()) for row in column), kind)


def id_counts(stored: DataFrame, vocabulary: int, kind: np.dtype) -> np.ndarray:
    """How often each id below ``vocabulary`` occurs in a table of :func:`encoded`.

    Tasks send one row per id, so what reaches the driver is bounded by the vocabulary.
    """

    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                total += np.bincount(_joined_ids(part, kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    counted = stored.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, np.int64)
    for row in counted.toLocalIterator():
        counts[row.id] = row.n
    return counts


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    files: int | None = None,
) -> str:
    """Encode every document, followed by ``end_id``, into files in ascending key order.

    Texts are encoded once: their ids are stored, counted for the ranks, and then
    sorted by key.  Returns the folder.  A null text counts as empty, a null key
    stands first; rows that share a key are all kept.  An empty table gives no files.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "token-ids")
    vocabulary = max(encoder(tokenizer_file).vocabulary, end_id + 1)
    kind = id_type(vocabulary)
    stored = written(encoded(documents, tokenizer_file, end_id, kind, key, text), "ids")
    counts = id_counts(stored, vocabulary, kind)
    by_rank = np.argsort(-counts, kind="stable").astype(np.uint32)
    with open_output(f"{folder}/ranks.bin") as out:
        out.write(by_rank.tobytes())
    ranks = np.empty(len(by_rank), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    shared, wide = spark.sparkContext.broadcast(ranks), wide_bytes(len(ranks))

    def write(batches):
        part = TaskContext.get().partitionId()
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        out, documents, tokens = None, 0, 0
        for batch in batches:
            keys = batch.column(0).fill_null(_NULL_KEY).to_numpy()
            for first, rows in slices(batch.column(1)):
                lengths = pc.binary_length(rows).to_numpy().astype(np.int64) // kind.itemsize
                out = out or open_output(name)
                write_block(out, keys[first : first + len(rows)], lengths, shared.value[_joined_ids(rows, kind)], wide)
                documents, tokens = documents + len(rows), tokens + int(lengths.sum())
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "tokens": tokens}])

    ordered = stored.repartitionByRange(files or shuffle_partitions(spark), key)
    manifest = ordered.sortWithinPartitions(key).mapInArrow(write, "part long, file string, documents long, tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return folder


def documents_with_ids(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> dict:
    """Columns of :func:`read_token_files` that hold the ids themselves."""
    return {"ids": pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), ids.astype(np.int32))}


def documents_with_checksums(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> dict:
    """A checksum in place of the ids: ``crc32`` over them as little-endian unsigned 32-bit integers."""
    raw, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(lengths)
    return {"ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(ends - 4 * lengths, ends, strict=True)]}


def read_token_files(
    spark: SparkSession,
    folder: str,
    columns: Callable[..., dict] = documents_with_ids,
    kind: str = "ids array<int>",
    key: str = "doc_id",
) -> DataFrame:
    """One row per stored document: key, ``start`` (ids before it), ``n_tokens`` and what ``columns`` makes of its ids."""

    def read(batches):
        with open_input(f"{folder}/ranks.bin") as source:
            by_rank = np.frombuffer(source.read(), np.uint32)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with open_input(row["file"]) as source:
                    for keys, lengths, ranks in read_blocks(source, wide_bytes(len(by_rank))):
                        starts = start + np.cumsum(lengths) - lengths
                        start += int(lengths.sum())
                        found = {key: pa.array(keys, mask=keys == _NULL_KEY), "start": starts, "n_tokens": lengths}
                        yield pa.record_batch(found | columns(keys, starts, lengths, by_rank[ranks]))

    files = spark.read.schema("part long, file string, documents long, tokens long").parquet(f"{folder}/manifest")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    dealt = files.repartitionByRange(shuffle_partitions(spark), "part")
    return dealt.mapInArrow(read, f"`{key}` long, start long, n_tokens long, {kind}")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus' token files, read back from them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file, end_id=0)
    return read_token_files(spark, folder, documents_with_checksums, "ids_crc32 long")
