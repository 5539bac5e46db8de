"""Token ids of many texts, encoding each distinct word once.

Both supported kinds of vocabulary split a text before every single space that
a visible character follows, and encode what lies between two such cuts by
itself.  A text's ids are therefore the ids of its pieces in a row.  The
tokenizer only sees pieces that this process has not met before; ids of whole
texts are gathered with numpy.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every character that Unicode or Python calls white space, as a regular expression's class.
_WHITE = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A space that another white-space character or the end of the text follows.
_LOOSE_SPACE = rf" (?:{_WHITE}|\z)"
_CUT = re.compile(r"(?= \S)")
# A sign after a letter or digit.  The bar is left out: it stands inside the names of special tokens.
SIGN = re.compile(r"(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{}~])")
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
# One word of plain letters, with or without a space.
_PLAIN = re.compile(rf" ?[A-Za-z{_ACCENTED}]+").fullmatch


class _Codes(dict):
    """Numbers keys in order of first use and lists those still to be encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        code = self[key] = len(self)
        self.new.append(key)
        return code


class CachedEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    A subclass says how to encode pieces.  Texts are cut before every space,
    but for those that match ``loose``; :meth:`cut` cuts these.
    """

    loose: str

    def __init__(self, cached_characters: int = 6_000_000):
        self.cached_characters = cached_characters
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.flat = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.characters = 0
        #: Ids of parts of pieces, as the bytes of unsigned 32-bit integers.
        self.parts: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """The pieces of a text that matches ``loose``."""
        raise NotImplementedError

    def opening(self, word: str) -> str:
        """The piece that a text's first word makes."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        """The ids of each piece, as bytes, where it is one plain word; None for the others."""
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of parts of other pieces, as bytes."""
        raise NotImplementedError

    def _learn(self) -> None:
        new, self.codes.new = self.codes.new, []
        for a in range(0, len(new), 1 << 16):
            held = self.encode_words(new[a : a + (1 << 16)])
            mixed = [i for i, ids in enumerate(held) if ids is None]
            cut = [SIGN.split(new[a + i]) for i in mixed]
            unknown = [part for part in dict.fromkeys(chain.from_iterable(cut)) if part not in self.parts]
            self.parts.update(zip(unknown, self.encode_parts(unknown), strict=True))
            for i, row in zip(mixed, cut, strict=True):
                held[i] = b"".join([self.parts[part] for part in row])
            size = np.fromiter(map(len, held), np.int64, len(held)) // 4
            ids = np.frombuffer(b"".join(held), np.uint32)
            if self.used + len(ids) > len(self.flat):
                self.flat = np.concatenate([self.flat[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
            self.flat[self.used : self.used + len(ids)] = ids
            self.start = np.concatenate([self.start, self.used + np.cumsum(size) - size])
            self.length = np.concatenate([self.length, size])
            self.used += len(ids)
        self.characters += sum(map(len, new))

    def _codes_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the pieces of all texts in a row, and the number of pieces of each text."""
        if self.characters > self.cached_characters:
            self._forget()
        code = self.codes.__getitem__
        parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()[:-1].astype(np.int64)
        words = parts.flatten().dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = np.fromiter(map(code, [" " + w for w in known]), np.int64, len(known))[words.indices.to_numpy()]
        first -= first[0] if len(first) else 0
        opening = words.indices.to_numpy()[first]
        found[first] = np.fromiter((code(self.opening(known[i])) for i in opening), np.int64, len(opening))
        counts = np.diff(np.append(first, len(found)))
        loose = np.flatnonzero(pc.match_substring_regex(texts, self.loose).to_numpy(zero_copy_only=False))
        if len(loose):
            rows = np.split(found, first[1:])
            for i in loose:
                cut = self.cut(texts[int(i)].as_py())
                rows[i] = np.fromiter(map(code, cut), np.int64, len(cut))
                counts[i] = len(cut)
            found = np.concatenate(rows)
        if self.codes.new:
            self._learn()
        return found, counts

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        size = self.length[codes]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.start[codes] - ends + size, size) + np.arange(total)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (unsigned 32-bit) of all texts in a row, and the number of ids of each text."""
        codes, pieces = self._codes_of(texts)
        ends = np.append(0, np.cumsum(self.length[codes]))
        return self._gather(codes), np.diff(ends[np.append(0, np.cumsum(pieces))])


class TextEncoder(CachedEncoder):
    """Encodes texts with a ``tokenizers`` file, without added special tokens.

    The tokenizer also cuts between a letter or digit and a sign, so it only
    sees what stands between such cuts.
    """

    loose = _LOOSE_SPACE

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.model = self.tokenizer.model
        #: Words end in a mark and are lower case, or begin with a mark in place of the space.
        self.ends_words = bool(self.model.end_of_word_suffix)
        bytewise = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): bytewise(c)[0][0] for c in _ACCENTED}

    def cut(self, text: str) -> list[str]:
        return _CUT.split(text)

    def opening(self, word: str) -> str:
        """Nothing precedes the first piece, so it has no space."""
        return word

    def encode_words(self, words: list[str]) -> list[bytes | None]:
        # A word of plain letters stays whole until its letters are merged, so it can go straight to the merges.
        tokenize, letters, lower = self.model.tokenize, self.letters, self.ends_words
        found: list[bytes | None] = []
        for word in words:
            if not word.isalpha() and not word[1:].isalpha() or not _PLAIN(word):
                found.append(None)
                continue
            if lower:
                word = word.lstrip(" ").lower()
            elif word[0] == " ":
                word = "Ġ" + word[1:]
            if not word.isascii():
                word = word.translate(letters)
            found.append(array("I", [token.id for token in tokenize(word)]).tobytes())
        return found

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        found = self.encode_words(parts)
        other = [i for i, ids in enumerate(found) if ids is None]
        for a in range(0, len(other), 4096):
            some = other[a : a + 4096]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([parts[i] for i in some], add_special_tokens=False), strict=True):
                found[i] = array("I", e.ids).tobytes()
        return found


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a file, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def slices(column: pa.Array, size: int = 8_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a column of texts or bytes, with the row each starts at.

    A slice holds about ``size`` bytes, and one row at least.
    """
    part = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield a, column.slice(a, b - a)


def text_slices(texts: pa.Array, size: int = 8_000_000) -> Iterator[tuple[int, pa.Array]]:
    """:func:`slices` of a column of texts, nulls as empty texts."""
    return slices(texts.cast(pa.large_string()).fill_null(""), size)
