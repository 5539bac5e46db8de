"""Sentence-piece ids and back, for vocabularies whose pieces come from merges.

A word is encoded from left to right: an Aho-Corasick automaton finds every
vocabulary piece in it, and the longest one at a place is taken if it fits the
piece before.  Two pieces fit if merging their joined letters from the start
gives these two again.  Where no piece fits, the last one is taken back and the
place is marked as failed, so that it is never tried twice.  Pieces that all fit
their neighbours are what merging the whole word would give, but no step looks
at more than two of them.

Characters that the vocabulary lacks become the pieces of their UTF-8 bytes.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from functools import cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from furrow.llm.encoder import SIGN, CachedEncoder, text_slices
from furrow.llm.storage import read_table

_BLANK = "▁"  # stands for a space inside pieces
_CUT = re.compile(r" *[^ ]+| +")
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class Vocabulary:
    """The pieces of a model file: their ids, their scores, and the bytes that each id stands for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(" Å  ") != f"{_BLANK}{_BLANK}Å{_BLANK}{_BLANK}":
            raise ValueError("only models that keep texts as they are, with a space in front, are supported")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.bytes = np.zeros(256, np.uint32)
        surface = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                surface.append(bytes([value]))
            elif model.is_unknown(i) or model.is_control(i):
                surface.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
            else:
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                surface.append(piece.replace(_BLANK, " ").encode())
        self.size = np.fromiter(map(len, surface), np.int64, len(surface))
        self.start = np.cumsum(self.size) - self.size
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        #: Whether an id's piece begins with a space, one of which is dropped at the start of a text.
        self.opens = np.zeros(len(surface), bool)
        self.opens[[i for piece, i in self.ids.items() if piece[0] == _BLANK]] = True

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts behind some rows of ids, given the number of ids of each; broken characters become U+FFFD."""
        size = self.size[ids]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        raw = self.surface[np.repeat(self.start[ids] - ends + size, size) + np.arange(total)].tobytes()
        visible = np.append(np.flatnonzero(size), len(ids))
        last = np.cumsum(counts)
        first = visible[np.searchsorted(visible, last - counts)]
        drop = np.where(first < last, np.append(self.opens[ids], False)[first], False)
        ends = np.append(0, ends)
        texts = []
        for a, b in zip((ends[last - counts] + drop).tolist(), ends[last].tolist(), strict=True):
            texts.append(raw[a:b].decode("utf-8", "each_byte"))
        return texts


class PieceEncoder(CachedEncoder):
    """Encodes texts without marks for begin and end."""

    # Texts that begin or end with a space, hold two in a row or write one as the blank's own sign.
    loose = f"^ |^$|  | $|{_BLANK}"

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in vocabulary.ids:
            self.pieces.add_word(piece)
        self.pieces.make_automaton()
        if any(_BLANK in piece.lstrip(_BLANK) for piece in vocabulary.ids):
            raise ValueError("only models whose pieces stay within words are supported")
        self.whole = any(map(SIGN.search, vocabulary.ids))
        super().__init__()

    def _forget(self) -> None:
        super()._forget()
        self.fitting: dict[tuple[str, str], bool] = {}

    def cut(self, text: str) -> list[str]:
        return _CUT.findall(" " + text.replace(_BLANK, " ")) if text else []

    def opening(self, word: str) -> str:
        return " " + word

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: always the pair with the best score, the leftmost of equal ones."""
        score, symbols = self.vocabulary.score.get, list(text)
        while len(symbols) > 1:
            pairs = map(add, symbols, symbols[1:])
            found = [(value, -i) for i, pair in enumerate(pairs) if (value := score(pair)) is not None]
            if not found:
                break
            at = -max(found)[1]
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or begin a word if that is empty."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, in which blanks stand for spaces."""
        longest, known, fitting = [1] * len(text), self.vocabulary.ids, self.fitting
        for last, size in self.pieces.iter(text):
            longest[last - size + 1] = size
        failed = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        at, before, size = 0, "", longest[0]
        while at < len(text):
            while size:
                end, piece = at + size, text[at : at + size]
                if size == 1 or piece in known:
                    fits = fitting.get((before, piece))
                    if fits is None:
                        fits = fitting[before, piece] = self.fits(before, piece)
                    if fits and not failed[end >> 3] >> (end & 7) & 1:
                        break
                size -= 1
            if size:
                pieces.append(piece)
                at, before = end, piece
                size = longest[at] if at < len(text) else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                size = len(pieces.pop())
                at -= size
                size -= 1
                before = pieces[-1] if pieces else ""
        return pieces

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        return self.encode_parts(words) if self.whole else [None] * len(words)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        known, found = self.vocabulary.ids.get, []
        for part in parts:
            pieces = self.split(part.replace(" ", _BLANK))
            ids = list(map(known, pieces))
            if None in ids:
                spelled = [[i] if i is not None else self.vocabulary.bytes[list(p.encode())] for i, p in zip(ids, pieces, strict=True)]
                ids = list(chain.from_iterable(spelled))
            found.append(array("I", ids).tobytes())
        return found

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each between the begin and end id, and the number of ids of each text."""
        ids, counts = self.encode(texts)
        starts = np.cumsum(counts) - counts + 2 * np.arange(len(counts))
        inner = np.ones(len(ids) + 2 * len(counts), bool)
        inner[starts] = inner[starts + counts + 1] = False
        every = np.full(len(inner), self.vocabulary.begin, np.uint32)
        every[inner] = ids
        every[starts + counts + 1] = self.vocabulary.end
        return every, counts + 2


@cache
def encoder(model_file: str) -> PieceEncoder:
    """This process's encoder for a file, kept between tasks."""
    return PieceEncoder(Vocabulary(model_file))


def encode_documents(documents: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the array ``ids``, in place of any column of that name; a null text counts as empty."""
    kept = documents.drop(ids)

    def encode(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(text)):
                found, counts = encoder(model_file).encode_texts(texts)
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield batch.slice(first, len(texts)).append_column(ids, pa.ListArray.from_arrays(offsets, found.astype(np.int32)))

    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_documents(documents: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text`` made from the array ``ids``, in place of any column of that name; null ids give an empty text."""
    kept = documents.drop(text)

    def decode(batches):
        for batch in batches:
            rows = batch.column(ids)
            counts = np.diff(rows.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
            texts = encoder(model_file).vocabulary.decode(rows.flatten().to_numpy(), np.where(rows.is_valid(), counts, 0))
            yield batch.append_column(text, pa.array(texts, pa.string()))

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(text, StringType())]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and digest of every document's ids, and the digest of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def digest(batches):
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, counts = encoder(model_file).encode_texts(texts)
                raw, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(counts)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, len(texts)),
                    "n_tokens": counts,
                    "ids_sha256": [sha(raw[a:b]) for a, b in zip(ends - 4 * counts, ends, strict=True)],
                    "decoded_sha256": [sha(t.encode()) for t in encoder(model_file).vocabulary.decode(ids, counts)],
                })

    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return documents.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
