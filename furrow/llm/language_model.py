"""Scoring documents with a backoff automaton over words.

The model is built from counts of all training words and word pairs, which no
machine has to hold at once.  Documents are dealt into blocks.  Each block asks
for the counts of the words and pairs that occur in it: its sorted keys are cut
into slices, each slice is added up over all blocks, and the totals go back in
the same order.  A block then has all of the model that its texts can touch.

In the automaton every word seen in training is a state.  An arc leads from a
state along a word that has followed it; any other word takes the state's
failure arc to the root, which knows all words.  Probabilities mix the share of
a pair among those of its first word with that of the word alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.storage import crc32_remainder, read_table, shuffle_partitions
from furrow.llm.words import Words, mixed, text_bytes

_END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a document, and for what precedes its first word


class Tokens:
    """The tokens of some documents: all words and an end for each, as hashes."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        words = Words(data, offsets)
        count = np.diff(words.first)
        self.length = count + 1
        self.last = np.cumsum(self.length) - 1
        self.hash = np.insert(words.hash, words.first[1:], _END)
        before = np.append(_END, self.hash[:-1])
        self.pair = pair_keys(before, self.hash)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """48-bit keys of word pairs."""
    return mixed(first * np.uint64(0xD6E8FEB86659FD93) + second) >> np.uint64(16)


def _slices(keys: np.ndarray, bits: int, count: int) -> np.ndarray:
    """Where each of ``count`` even slices of the key space begins in sorted keys, and the end."""
    edges = [(i << bits) // count for i in range(1, count)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


def _counts(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, inverse = np.unique(keys, return_inverse=True)
    return unique, np.bincount(inverse, trained, len(unique)).astype(np.uint32)


def _block_counts(slices: int):
    def count(key: tuple, table: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"].combine_chunks().fill_null(""))
        trained = np.repeat(table["trained"].to_numpy(), tokens.length)
        words, word_counts = _counts(tokens.hash, trained)
        pairs, pair_counts = _counts(tokens.pair, trained)
        w, p = _slices(words, 64, slices), _slices(pairs, 48, slices)
        rows = [
            {
                "slice": i, "block": key[0].as_py(),
                "words": words[w[i] : w[i + 1]].tobytes(), "word_counts": word_counts[w[i] : w[i + 1]].tobytes(),
                "pairs_high": (pairs[p[i] : p[i + 1]] >> np.uint64(16)).astype(np.uint32).tobytes(),
                "pairs_low": pairs[p[i] : p[i + 1]].astype(np.uint16).tobytes(),
                "pair_counts": pair_counts[p[i] : p[i + 1]].tobytes(),
            }
            for i in range(slices)
        ]
        return pa.Table.from_pylist(rows, _REQUEST)

    return count


_REQUEST = pa.schema(
    [("slice", pa.int32()), ("block", pa.int64())]
    + [(n, pa.binary()) for n in ("words", "word_counts", "pairs_high", "pairs_low", "pair_counts")]
)
_REQUEST_SQL = "slice int, block long, words binary, word_counts binary, pairs_high binary, pairs_low binary, pair_counts binary"
_TOTALS_SQL = "block long, slice int, tokens long, distinct long, word_totals binary, pair_totals binary"


def _column(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table[name]]


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all blocks for each distinct key, and which of them each block's keys stand for."""
    unique, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return np.bincount(inverse, np.concatenate(counts), len(unique)), inverse


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of one slice over all blocks, returned to each block in the order it asked."""
    words = _column(table, "words", np.uint64)
    total, place = _totals(words, _column(table, "word_counts", np.uint32))
    highs, lows = _column(table, "pairs_high", np.uint32), _column(table, "pairs_low", np.uint16)
    pairs = [h.astype(np.uint64) << np.uint64(16) | low for h, low in zip(highs, lows, strict=True)]
    pair_total, pair_place = _totals(pairs, _column(table, "pair_counts", np.uint32))
    parts = lambda all_, place, keys: [x.tobytes() for x in np.split(all_[place], np.cumsum([len(k) for k in keys])[:-1])]
    n = len(table)
    return pa.table({
        "block": table["block"], "slice": table["slice"],
        "tokens": np.full(n, int(total.sum())), "distinct": np.full(n, np.count_nonzero(total)),
        "word_totals": pa.array(parts(total.astype(np.uint64), place, words), pa.binary()),
        "pair_totals": pa.array(parts(pair_total.astype(np.float32), pair_place, pairs), pa.binary()),
    })


class BackoffAutomaton:
    """States are words; ``arcs`` are keys of word pairs.  All weights are log10 probabilities."""

    def __init__(self, words, totals, pairs, first, second, pair_totals, tokens: int, distinct: int, share: float):
        """``first`` and ``second`` give each pair's words by their place in the sorted ``words``."""
        alone = (totals + 1.0) / (tokens + distinct + 1.0)
        self.root = np.log10(alone)
        self.failure = np.where(totals > 0, np.log10(1 - share), 0.0)
        self.words = words
        seen = pair_totals > 0
        self.arcs = pairs[seen]
        # Every pair's first word was counted as often as it is followed by something.
        chance = share * pair_totals[seen] / np.maximum(totals[first[seen]], 1) + (1 - share) * alone[second[seen]]
        self.weight = np.log10(chance)

    def follow(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Weights of one step of many traversals, each from its state along its next word."""
        if not len(self.arcs):
            return self.failure[state] + self.root[word]
        key = pair_keys(self.words[state], self.words[word])
        arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
        return np.where(self.arcs[arc] == key, self.weight[arc], self.failure[state] + self.root[word])

    def traverse(self, tokens: np.ndarray, start: int, lane: int = 256) -> np.ndarray:
        """The weight of each token, read from left to right from state ``start``.

        The row of tokens is cut into lanes that advance together.  A state is the
        word last read, so the state in which a lane begins is known.
        """
        weights = np.zeros(len(tokens))
        at = np.arange(0, len(tokens), lane)
        state = np.where(at > 0, tokens[at - 1], start)
        for _ in range(lane):
            at, state = at[at < len(tokens)], state[at < len(tokens)]
            word = tokens[at]
            weights[at] = self.follow(state, word)
            state, at = word, at + 1
        return weights


_SCORES_SQL = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(share: float, key: str):
    def score(documents: pa.Table, totals: pa.Table) -> pa.Table:
        tokens = Tokens(documents["text"].combine_chunks().fill_null(""))
        totals = totals.sort_by("slice")
        known = np.concatenate(_column(totals, "word_totals", np.uint64) or [np.zeros(0, np.uint64)]).astype(np.float64)
        n, distinct = int(np.sum(totals["tokens"].to_numpy())), int(np.sum(totals["distinct"].to_numpy()))
        words, index = np.unique(tokens.hash, return_inverse=True)
        pairs, at = np.unique(tokens.pair, return_index=True)
        start = int(np.searchsorted(words, _END))
        before = np.append(start, index[:-1])
        pair_totals = np.concatenate(_column(totals, "pair_totals", np.float32)).astype(np.float64)
        automaton = BackoffAutomaton(words, known, pairs, before[at], index[at], pair_totals, n, distinct, share)
        first = tokens.last - tokens.length + 1
        each = lambda values: np.add.reduceat(values, first)
        return pa.table({
            key: documents[key], "held_out": pa.array(~documents["trained"].to_numpy()), "n_tokens": tokens.length,
            "n_known": each((known[index] > 0).astype(np.int64)), "train_tokens": np.full(len(first), n),
            "base_score": each(automaton.root[index]), "score": each(automaton.traverse(index, start)),
        })

    return score


def score_documents(
    documents: DataFrame, trained: Column, share: float = 0.2, blocks: int | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probabilities of all documents under a model of those for which ``trained`` holds.

    ``base_score`` counts words alone, ``score`` is the automaton's; ``share`` is the
    weight of word pairs in it.  A null or empty text has one token, its end.
    Documents are dealt by a hash into ``blocks``, each of which one task holds;
    repeated rows are scored each for itself.
    """
    slices = shuffle_partitions(documents.sparkSession)
    blocks = blocks or 4 * slices
    keyed = documents.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), F.col(key).cast("long").alias(key),
        F.coalesce(trained, F.lit(False)).alias("trained"), F.col(text).alias("text"),
    )
    requests = keyed.groupBy("block").applyInArrow(_block_counts(slices), _REQUEST_SQL)
    totals = requests.groupBy("slice").applyInArrow(_add_up, _TOTALS_SQL)
    scored = keyed.groupBy("block").cogroup(totals.groupBy("block"))
    return scored.applyInArrow(_score(share, key), f"`{key}` long, {_SCORES_SQL}")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"), crc32_remainder("doc_id", 7) != 2)
