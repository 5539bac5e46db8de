"""Joining documents whose sets of word shingles are nearly equal.

Two documents are linked if their sets share at least ``percent`` of their union.
Equal sets count once from the start.  The join has two parts:

1. Sets that may be similar are brought together.  Each has a sketch of
   smallest hash values, in bands; sets that share a band fall into one cluster
   if the rest of their sketches is close, too.  Two sets at the threshold share
   none of the bands with a chance of 3 in 10 billion.
2. Within a cluster, signature trees compare the sets exactly.  A node holds the
   OR of its sets' bitmaps and the range of their sizes, which bound how much any
   two sets below two nodes can share.  Pairs of nodes that can't reach the
   threshold, or whose sets are all connected already, are not opened.

A cluster of any size is cut into blocks, and each pair of blocks is a task of
its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.components import connected_components
from furrow.llm.encoder import text_slices
from furrow.llm.samples import free_name
from furrow.llm.storage import read_table, shuffle_partitions, written
from furrow.llm.words import Words, mixed, text_bytes

SHINGLE, PERCENT = 5, 80
_BANDS, _ROWS = 72, 6
# Sets at the threshold differ in 65 of 432 marks on average, and in more than these with a chance of 3 in a trillion.
_DIFFER = 120
_BITS = 4096
_LEAF = 32
_FILTER_BITS = 1 << 26


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a shorter text is one shingle, one without words has none."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    hashes, first = words.hash, words.first
    rolling = np.zeros(max(len(hashes) - shingle + 1, 0), np.uint64)
    for k in range(shingle):
        rolling = mixed(rolling * np.uint64(3) + hashes[k : k + len(rolling)])
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= shingle:
            sets.append(np.unique(rolling[a : b - shingle + 1]))
        else:
            value = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                value = mixed(value * np.uint64(5) + h)
            sets.append(value)
    return sets


def sliced_sets(texts: pa.Array, size: int = 500_000) -> Iterator[tuple[int, list[np.ndarray]]]:
    """:func:`shingle_sets` of about ``size`` bytes of text at a time, which bounds the memory, each with its first text's place."""
    for first, part in text_slices(texts, size):
        yield first, shingle_sets(part)


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    draw = mixed(np.arange(1, 2 * _BANDS * _ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    return draw[0] | np.uint32(1), draw[1]


_MULTIPLY, _FLIP = _multipliers()


def least_hashes(tokens: np.ndarray) -> np.ndarray:
    """A set's smallest value under each hash function; two sets agree in as large a part of them as they share of their union."""
    least = np.full(len(_MULTIPLY), 0xFFFFFFFF, np.uint32)
    short = (tokens >> np.uint64(20)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, ((short[i : i + 1024] * _MULTIPLY) ^ _FLIP).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of a set's smallest hash values."""
    key = np.arange(_BANDS, dtype=np.uint64)
    for column in least.reshape(_BANDS, _ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def marks(least: np.ndarray) -> np.ndarray:
    """Two bits of each smallest hash value: first all upper bits, then all lower ones, each padded to whole 64-bit words."""
    scrambled = least * np.uint32(0x9E3779B1)
    bits = np.zeros((2, -(-len(least) // 64) * 64), bool)
    bits[0, : len(least)], bits[1, : len(least)] = scrambled >> 31, (scrambled >> 30) & 1
    return np.packbits(bits).view(np.uint64)


def set_key(tokens: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(mixed(np.array([mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def sketches(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key, n_shingles, set_id, bands, marks`` of each document; the last three are null for an empty set."""

    def sketch(batches):
        for batch in batches:
            for first, sets in sliced_sets(batch.column(1)):
                least = [least_hashes(s) if len(s) else None for s in sets]
                yield pa.record_batch({
                    key: batch.column(0).slice(first, len(sets)), "n_shingles": [len(s) for s in sets],
                    "set_id": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array([None if x is None else band_keys(x).tobytes() for x in least], pa.binary()),
                    "marks": pa.array([None if x is None else marks(x).tobytes() for x in least], pa.binary()),
                })

    schema = f"`{key}` long, n_shingles long, set_id long, bands binary, marks binary"
    return documents.select(F.col(key).cast("long"), text).mapInArrow(sketch, schema)


def _distinct(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a key and a set, sorted."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[: len(keys)]
    return keys[new], sets[new]


def shared_bands(sketched: DataFrame, most: int = 4096) -> DataFrame:
    """``part, band, set_id`` of all sets that share a band with another one.

    Sets of a band that must be compared are in one part.  A band of more than
    ``most`` sets is cut into blocks, and each pair of blocks is a part.
    """
    known = sketched.where("set_id is not null").select("set_id", "bands")
    slices = max(shuffle_partitions(sketched.sparkSession), known.count() // 20_000)

    def gather(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            names, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            bands = np.frombuffer(b"".join(batch.column("bands").take(pa.array(first)).to_pylist()), np.uint64)
            keys, sets = _distinct(bands, np.repeat(names, _BANDS))
            edges = np.searchsorted(keys, np.array([(i << 64) // slices for i in range(1, slices)], np.uint64))
            parts = zip(np.split(keys, edges), np.split(sets, edges), strict=True)
            rows = [{"slice": i, "keys": k.tobytes(), "sets": s.tobytes()} for i, (k, s) in enumerate(parts) if len(k)]
            yield pa.RecordBatch.from_pylist(rows, _SLICE)

    def meet(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        keys, sets = _distinct(joined("keys", np.uint64), joined("sets", np.int64))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        count = np.diff(np.append(first, len(keys)))
        usual = np.repeat((count > 1) & (count <= most), count)
        found = [(np.full(usual.sum(), table["slice"][0].as_py()), keys[usual], sets[usual])]
        for at, size in zip(first[count > most], count[count > most], strict=True):
            blocks = np.array_split(sets[at : at + size], -(-size // most))
            for i, one in enumerate(blocks):
                for j, other in enumerate(blocks[i + 1 :], i + 1):
                    both = np.concatenate([one, other])
                    part = mixed(keys[at : at + 1] + np.uint64(i * len(blocks) + j)).view(np.int64)
                    found.append((np.repeat(part, len(both)), np.repeat(keys[at], len(both)), both))
        part, band, names = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"part": part, "band": band.view(np.int64), "set_id": names})

    packed = known.mapInArrow(gather, "slice int, keys binary, sets binary")
    return packed.groupBy("slice").applyInArrow(meet, "part long, band long, set_id long")


_SLICE = pa.schema([("slice", pa.int32()), ("keys", pa.binary()), ("sets", pa.binary())])


def close_pairs(sketch: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows of ``marks`` that differ in few places, enough of them to connect all such rows."""
    half, left, pairs = sketch.shape[1] // 2, np.arange(len(sketch)), []
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            differ = sketch[left] ^ sketch[x]
            near = np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1) <= _DIFFER
            pairs += [(x, y) for y in left[near]]
            todo += left[near].tolist()
            left = left[~near]
    return pairs


def candidate_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets that share a band and whose marks are close, enough of them to connect all such sets.

    In a large table a set shares some band with many that it has little in
    common with.  Without a look at the marks, those would chain most of the
    table into one cluster.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, names = table["band"].to_numpy(), table["set_id"].to_numpy()
        sketch = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint64).reshape(len(band), -1)
        edges = [0, *(np.flatnonzero(np.diff(band)) + 1), len(band)]
        pairs = [(i + x, i + y) for i, j in zip(edges[:-1], edges[1:], strict=True) for x, y in close_pairs(sketch[i:j])]
        found = np.unique(names[np.array(pairs, np.int64).reshape(-1, 2)], axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    known = sketched.where("set_id is not null").select("set_id", "marks").distinct()
    return shared_bands(sketched).join(known, "set_id").groupBy("part").applyInArrow(compare, "a long, b long")


class _Groups:
    """Disjoint groups of numbers that can be joined."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


class _Node:
    """Some sets by number, with their bitmaps' OR, their sizes' range, and the most tokens that a set's bits may hide."""

    def __init__(self, members: list[int], sets: list[np.ndarray], children: tuple = ()):
        self.members, self.children = members, children
        if children:
            self.bits = children[0].bits | children[1].bits
            self.low = min(c.low for c in children)
            self.high = max(c.high for c in children)
            self.hidden = max(c.hidden for c in children)
            return
        sizes = [len(sets[m]) for m in members]
        self.low, self.high, self.hidden = min(sizes), max(sizes), 0
        flags = np.zeros(_BITS, bool)
        for m in members:
            places = np.unique(sets[m] % np.uint64(_BITS)).astype(np.int64)
            flags[places] = True
            self.hidden = max(self.hidden, len(sets[m]) - len(places))
        self.bits = np.packbits(flags).view(np.uint64)
        self.tokens = np.unique(np.concatenate([sets[m] for m in members]))


def signature_tree(members: list[int], sets: list[np.ndarray]) -> _Node:
    """A binary tree over the sets; those that share their smallest hash stand together."""
    members = sorted(members, key=lambda m: (int(sets[m][0]), len(sets[m])))
    nodes = [_Node(members[i : i + _LEAF], sets) for i in range(0, len(members), _LEAF)]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        nodes = [_Node(p[0].members + p[1].members, sets, tuple(p)) if len(p) > 1 else p[0] for p in pairs]
    return nodes[0]


def _overlaps(a: _Node, b: _Node, sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set of one leaf shares with each of the other."""
    shared = np.intersect1d(a.tokens, b.tokens, assume_unique=True)
    sides = []
    for node in (a, b):
        rows = np.zeros((len(node.members), len(shared)), np.float32)
        for row, m in zip(rows, node.members, strict=True):
            at = np.searchsorted(shared, sets[m])
            at[at == len(shared)] = 0
            row[at[shared[at] == sets[m]]] = 1
        sides.append(rows)
    return sides[0] @ sides[1].T


def linked_pairs(sets: list[np.ndarray], left: list[int], right: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` (the same list, or two without common members).

    Exact, but of links that only repeat a connection, some are left out.
    """
    groups, found = _Groups(len(sets)), []
    one = signature_tree(left, sets)
    todo = [(one, one if left is right else signature_tree(right, sets))]
    while todo:
        a, b = todo.pop()
        # A common part must reach percent / (100 + percent) of both sizes together.
        most = min(a.high, b.high, int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden))
        if (100 + percent) * most < percent * (a.low + b.low) or 100 * min(a.high, b.high) < percent * max(a.low, b.low):
            continue
        root = groups.root(a.members[0])
        if all(groups.root(m) == root for m in a.members) and all(groups.root(m) == root for m in b.members):
            continue
        if a.children or b.children:
            if a is b:
                x, y = a.children
                todo += [(x, y), (x, x), (y, y)]
            elif len(a.members) >= len(b.members):
                todo += [(x, b) for x in a.children]
            else:
                todo += [(a, x) for x in b.children]
            continue
        common = _overlaps(a, b, sets)
        sizes = [np.array([len(sets[m]) for m in n.members]) for n in (a, b)]
        union = sizes[0][:, None] + sizes[1] - common
        for i, j in np.argwhere(100 * common >= percent * union):
            x, y = a.members[i], b.members[j]
            if x != y and groups.join(x, y):
                found.append((x, y))
    return found


def _compare(table: pa.Table) -> pa.Table:
    """Links between the two blocks of a group, or within its only block."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["tokens"]]
    names, block = table["set_id"].to_numpy(), table["block"].to_numpy()
    sides = [np.flatnonzero(block == k).tolist() for k in np.unique(block)]
    one, other = table["one"][0].as_py(), table["other"][0].as_py()
    pairs = [] if one != other and len(sides) < 2 else linked_pairs(sets, sides[0], sides[-1])
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": names[a], "b": names[b]})


def possible_members(documents: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The documents whose key is among ``members``, and a few others: those whose key's hash is shared.

    The hashes are kept as bitmaps of at most 8 MB in all, so they can be sent to
    every executor, and texts that no join needs are not shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS)) + 1
    bitmaps = members.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    flagged = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    placed = documents.withColumn("_bucket", F.bitmap_bucket_number(place))
    return placed.join(F.broadcast(bitmaps), "_bucket").where(flagged).select(documents.columns)


def set_links(documents: DataFrame, members: DataFrame, key: str, text: str, block: int = 256) -> DataFrame:
    """Links ``a, b`` between sets of a cluster; ``members`` has a document for each set (``key, set_id, cluster``)."""

    def tokens(batches):
        for batch in batches:
            for first, sets in sliced_sets(batch.column(text)):
                rows = batch.slice(first, len(sets)).drop_columns([text])
                yield rows.append_column("tokens", pa.array([s.tobytes() for s in sets], pa.binary()))

    blocks = F.ceil(F.col("sets") / block)
    counted = members.join(members.groupBy("cluster").agg(F.count("*").alias("sets")), "cluster")
    counted = counted.select(key, "set_id", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id"), blocks).alias("block"))
    texts = possible_members(documents.select(F.col(key).cast("long").alias(key), text), members, key)
    held = texts.join(counted, key).select(text, "set_id", "cluster", "blocks", "block")
    held = held.mapInArrow(tokens, "set_id long, cluster long, blocks long, block long, tokens binary")
    paired = held.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.select(
        "cluster", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "set_id", "tokens"
    )
    return paired.groupBy("cluster", "one", "other").applyInArrow(_compare, "a long, b long")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles``, and ``component_id``, the smallest key that links lead to.

    Documents without words or text are linked with nothing.  Rows that share a
    key are one document to the result's keys; an empty table gives no rows.
    """
    parts = shuffle_partitions(documents.sparkSession)
    sketched = written(sketches(documents, key, text), "sketches")
    clusters = connected_components(candidate_pairs(sketched)).withColumnsRenamed({"node": "set_id", "root": "cluster"})
    # Many documents may share a set: they are counted in slices.
    named = sketched.select(key, "n_shingles", "set_id", F.pmod(F.xxhash64(key), F.lit(parts)).alias("_slice"))
    slices = named.where("set_id is not null").groupBy("set_id", "_slice").agg(F.min(key).alias("_least"))
    firsts = slices.groupBy("set_id").agg(F.min("_least").alias(key))
    members = written(clusters.join(firsts, "set_id"), "clusters")
    roots = connected_components(set_links(documents, members, key, text))
    linked = roots.join(firsts, roots["node"] == firsts["set_id"]).select("node", "root", key)
    smallest = linked.groupBy("root").agg(F.min(key).alias("_first"))
    linked = linked.join(smallest, "root").select(F.col("node").alias("set_id"), "_first")
    found = firsts.join(linked, "set_id", "left").select("set_id", F.coalesce("_first", key).alias("component_id"))
    placed = slices.join(found, "set_id").select("set_id", "_slice", "component_id")
    result = named.join(placed, ["set_id", "_slice"], "left")
    return result.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, one of each group of similar ones: that with the smallest key.

    Keys may be null or repeated: rows are told apart by numbers of their own, which
    are written first so that every step sees the same ones.
    """
    row = free_name(documents, "_row")
    rows = written(documents.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = similar_documents(rows, row, text).join(rows.select(row, F.col(key).alias("_key")), row)
    first = F.min(F.struct(F.col("_key").isNull().alias("_unnamed"), "_key", F.col(row).alias("_number")))
    kept = groups.groupBy("component_id").agg(first.alias("_first")).select(F.col("_first._number").alias(row))
    return rows.join(kept, row, "left_semi").select(documents.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents with nearly the same shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
