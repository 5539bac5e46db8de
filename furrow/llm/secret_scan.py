"""Finding and masking credentials in documents.

All rules are compiled into one deterministic automaton that passes once over
the bytes of a text.  Only where it reports that a match ended is the match's
exact place worked out, between the nearest bytes at which no rule was under way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.automaton import Automaton, states_along
from furrow.llm.encoder import text_slices
from furrow.llm.storage import read_table


def _long_value(match: bytes) -> bool:
    """Whether six characters or more follow the sign between a credential's name and its value."""
    sign = min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0)
    value = match[sign + 1 :].lstrip(b" ")
    return len(value) - value.startswith((b'"', b"'")) >= 6


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``keep`` drops matches after they were found; a dropped match still takes its place."""

    kind: str
    pattern: str
    ignore_case: bool = False
    keep: Callable[[bytes], bool] | None = None


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        True,
        _long_value,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

Span = tuple[str, int, int]


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    """One automaton for all rules, which reports matches anywhere, and one for each rule, which measures them."""
    patterns = [(r.pattern, r.ignore_case) for r in rules]
    return Automaton(patterns, anywhere=True), [Automaton([p], anywhere=False) for p in patterns]


def _matches(rule: Rule, automaton: Automaton, data: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost, longest matches that don't overlap."""
    at = 0
    while at < len(data):
        end = automaton.longest(data, at, len(data))
        if end < 0:
            at += 1
            continue
        if rule.keep is None or rule.keep(data[at:end]):
            yield at, end
        at = end


def scan(texts: pa.Array, rules: Sequence[Rule] = RULES, automata: tuple | None = None) -> dict[int, list[Span]]:
    """Spans (kind, start, end in characters) of the texts that hold any, by position in ``texts``."""
    together, single = automata or compiled(tuple(rules))
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return {}
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    states = states_along(together, data, offsets[:-1])
    hits = np.flatnonzero(together.accepts[states])
    found: dict[int, list[Span]] = {}
    if not len(hits):
        return found
    idle = np.flatnonzero(states == 0)
    before, after = np.searchsorted(idle, hits), np.searchsorted(idle, hits, "right")
    text = np.searchsorted(offsets, hits, "right") - 1
    low = np.maximum(offsets[text], np.where(before > 0, idle[np.maximum(before, 1) - 1] + 1 if len(idle) else 0, 0))
    high = offsets[text + 1]
    if len(idle):
        high = np.minimum(high, np.where(after < len(idle), idle[np.minimum(after, len(idle) - 1)], len(data)))
    for start, at in zip(*np.unique(low, return_index=True), strict=True):
        document, end = int(text[at]), int(high[at])
        kinds = int(np.bitwise_or.reduce(together.accepts[states[start:end]]))
        part = data[start:end].tobytes()
        first = None
        for i, rule in enumerate(rules):
            if kinds >> i & 1:
                for a, b in _matches(rule, single[i], part):
                    if first is None:  # characters before this part
                        first = int(np.count_nonzero((data[offsets[document] : start] & 0xC0) != 0x80))
                    inside = [len(part[:x].decode("utf-8", "replace")) for x in (a, b)]
                    found.setdefault(document, []).append((rule.kind, first + inside[0], first + inside[1]))
    order = {r.kind: i for i, r in enumerate(rules)}
    return {k: sorted(v, key=lambda s: (s[1], order[s[0]])) for k, v in found.items()}


def masked(text: str, spans: Sequence[Span], mask: str) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``spans`` (kind, start, end), by start and then in the rules' order.

    Places count characters, the end is exclusive.  A null or empty text has no spans.
    """

    automata = documents.sparkSession.sparkContext.broadcast(compiled(tuple(rules)))

    def find(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                found = scan(part, rules, automata.value)
                spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found.get(i, ())] for i in range(len(part))]
                yield pa.record_batch({key: batch.column(0).slice(first, len(part)), "spans": pa.array(spans, kind)})

    schema = f"`{key}` long, spans array<struct<kind:string,start:long,end:long>>"
    return documents.select(F.col(key).cast("long"), text).mapInArrow(find, schema)


def mask_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """The same rows and columns, with credentials in ``text`` replaced by ``mask``; other texts stay as they are."""

    automata = documents.sparkSession.sparkContext.broadcast(compiled(tuple(rules)))

    def change(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            column = batch.column(at)
            changed = {}
            for first, part in text_slices(column):
                changed |= {first + i: masked(part[i].as_py(), s, mask) for i, s in scan(part, rules, automata.value).items()}
            if changed:
                values = column.to_pylist()
                for i, value in changed.items():
                    values[i] = value
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, column.type))
            yield batch

    return documents.mapInArrow(change, documents.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials: number of each common kind, all their places, and a digest of the common kinds' places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    common = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
