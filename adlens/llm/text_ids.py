"""Token ids of whole texts at high speed, by looking up every distinct word once.

Both supported kinds of tokenizer treat the words of a text, each with the
white space before it, independently. Words are found and hashed in whole-array
steps; the ids of words met before come from a table that lives as long as the
Python worker, and only new words are tokenized.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from adlens.llm.text_hash import LOWER, SPACE, text_blocks, word_hashes

# Words after which a table is emptied, to bound memory, and bytes looked up at a time.
KNOWN_WORDS = 1_500_000
BLOCK_BYTES = 1 << 21

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True

WordEncoder = Callable[[list[str]], list[list[int]]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others are numbered from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Ids of texts by a tokenizer file, without special tokens added.

    ``encode_words`` turns words in byte letters into ids; by default the
    library's own model does.
    """

    # How the tokenizer cuts a text into the pieces that it merges on their own.
    pieces: regex.Pattern
    # Whether the white space before a word belongs to its pieces.
    keeps_space: bool

    def __init__(self, path: str, encode_words: WordEncoder | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        self.encode_words = encode_words or (lambda words: [[t.id for t in model.tokenize(w)] for w in words])
        self.letters = byte_letters()
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.forget()

    def forget(self) -> None:
        self.keys = np.full(1, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.begin, self.size = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def plain_pieces(self, word: str) -> list[str] | None:
        """The word's pieces by the fast pattern, or None if the library must cut it."""
        raise NotImplementedError

    def _cut(self, word: str) -> list[str | int]:
        """Pieces of a word in byte letters; special tokens as their ids."""
        pieces = self.plain_pieces(word)
        if pieces is not None:
            return ["".join([self.letters[b] for b in piece.encode()]) for piece in pieces]
        out: list[str | int] = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.specials)) + ")", word):
            if part in self.specials:
                out.append(self.specials[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                out += [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        cut = [self._cut(word) for word in words]
        new = list({p for pieces in cut for p in pieces if isinstance(p, str)})
        known = dict(zip(new, self.encode_words(new), strict=True))
        return [[i for p in pieces for i in (known[p] if isinstance(p, str) else (p,))] for pieces in cut]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) + len(keys) > KNOWN_WORDS:
            self.forget()
        ids = self._encode_new(words)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, np.frombuffer(array("I", [i for x in ids for i in x]), np.uint32)))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.begin, begin), (self.size, size))
        )

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slices that are tokenized on their own, and each text's range of them.

        They end where white space or, after a letter, a stop begins.
        """
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
        if not self.keeps_space:
            cut[1:-1] |= space[:-1] & ~space[1:]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        start, end, bounds = cuts[:-1], cuts[1:], np.searchsorted(cuts, offsets)
        if self.keeps_space:
            return start, end, bounds
        word = ~space[start]
        return start[word], end[word], np.concatenate(([0], np.cumsum(word)))[bounds]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers; none for null."""
        for _, data, offsets in text_blocks(texts, BLOCK_BYTES):
            if not len(data):
                yield from (self.ids[:0] for _ in offsets[1:])
                continue
            raw = data.tobytes()
            if not self.keeps_space and b"<|" not in raw:  # else case tells special tokens
                data = LOWER[data]
                raw = data.tobytes()
            start, end, bounds = self._units(data, offsets)
            keys, first, word = np.unique(word_hashes(data, start, end), return_index=True, return_inverse=True)
            new = self.keys[np.searchsorted(self.keys, keys)] != keys
            if new.any():
                if len(self.keys) + new.sum() > KNOWN_WORDS:
                    self.forget()
                    new[:] = True
                spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
                self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.keys, keys)[word]
            size = self.size[at]
            total = np.concatenate(([0], np.cumsum(size)))
            ids = self.ids[np.repeat(self.begin[at] - total[:-1], size) + np.arange(total[-1])]
            edges = total[bounds].tolist()
            yield from (ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))


class WordVocabulary(Vocabulary):
    """A tokenizer that lower-cases, drops white space and marks the ends of words."""

    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    keeps_space = False
    # Characters outside those whose normal form and lower case are certain.
    unusual = regex.compile(r"[^ -~\xa0-įı-ɏ–-…€]")

    def plain_pieces(self, word: str) -> list[str] | None:
        if "<|" in word or not word.isascii() and self.unusual.search(word):
            return None
        return self.pieces.findall(word.lower())


class ByteVocabulary(Vocabulary):
    """A byte-level tokenizer that joins one leading space to each word."""

    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    keeps_space = True

    def plain_pieces(self, word: str) -> list[str] | None:
        return None if "<|" in word else self.pieces.findall(word)


@functools.cache
def word_vocabulary(path: str) -> WordVocabulary:
    """One instance per Python worker, whose table serves all of its tasks."""
    return WordVocabulary(path)


@functools.cache
def byte_vocabulary(path: str) -> ByteVocabulary:
    """One instance per Python worker, whose table serves all of its tasks."""
    return ByteVocabulary(path)
