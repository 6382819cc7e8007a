"""Token ids of whole texts for word-based BPE vocabularies, one word at a time.

The vocabulary files served here lower-case the text, drop white space, split
it into letters, single digits and other symbols, and apply merges inside each
piece only.  The ids of a text are therefore the ids of its white-space
separated words in order, and frequent words need to be encoded once per
worker.  ``WordPieces`` cuts a word into pieces, ``TextEncoder`` keeps the ids
of words already seen and gathers those of whole texts.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from string import punctuation

import numpy as np
import regex

from ledgerlens.llm.text_bytes import PLAIN, as_list, split_words

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PUNCTUATION = punctuation.encode()
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def byte_characters() -> list[str]:
    """The printable stand-in character of each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordPieces:
    """Cuts words into the pieces inside which merges apply, following a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        steps = [step["type"] for step in self.spec["normalizer"]["normalizers"]]
        splits = [s["pattern"]["Regex"] for s in self.spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if steps != NORMALIZERS or splits != [SPLIT_PATTERN]:
            raise ValueError(f"{path} does not hold a lower-casing word BPE vocabulary")
        self.special = {t["content"].encode(): t["id"] for t in self.spec["added_tokens"]}
        self._find = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}")).findall
        self._table = {b: c for b, c in enumerate(byte_characters())}

    def __call__(self, word: bytes) -> list[str]:
        letters = len(word.rstrip(_PUNCTUATION))
        if word[:letters].isalpha():
            text = word.decode().lower()
            return [text[:letters], text[letters:]] if letters < len(word) else [text]
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isprintable():
            return self._find(text.lower())
        text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        return [p.encode().decode("latin-1").translate(self._table) for p in self._find(text)]


def _marked(special: bytes) -> bytes:
    """A special token as a word that no text holds: such strings are always cut out before."""
    return b" \0" + special + b"\0 "


class _Numbered(dict):
    """Numbers its keys in order of first use and lists those not yet handled in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Ids of whole texts; ``encode_pieces`` returns the ids of each distinct new piece as 32-bit integers.

    At most ``keep`` words are remembered; beyond that the memory starts anew,
    which changes speed only.
    """

    def __init__(self, path: str, encode_pieces: Callable[[list[str]], list[bytes]], keep: int = 900_000):
        self.pieces, self.encode_pieces, self.keep = WordPieces(path), encode_pieces, keep
        self._special = regex.compile(b"(" + b"|".join(map(regex.escape, self.pieces.special)) + b")")
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_pieces = _Numbered(), _Numbered()
        self.piece_ids: list[bytes] = []
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.begin = np.zeros(1 << 14, np.int64)
        self.count = np.zeros(1 << 14, np.int64)
        for name in self.pieces.special:
            self.known[_marked(name).strip()]
        self._add([np.int32(i).tobytes() for i in self.pieces.special.values()])

    def _add(self, ids: list[bytes]) -> None:
        """Store the ids of the words that were numbered since the last call."""
        self.known.new = []
        first, lengths = len(self.known) - len(ids), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        total = int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.known) > len(self.begin):
            self.begin, self.count = (np.concatenate([a, np.zeros_like(a)]) for a in (self.begin, self.count))
        self.ids[self.used:self.used + total] = np.frombuffer(b"".join(ids), np.int32)
        self.begin[first:len(self.known)] = self.used + np.cumsum(lengths) - lengths
        self.count[first:len(self.known)] = lengths
        self.used += total

    def _plain(self, text: bytes) -> bytes:
        """A text in lower case whose words are separated by spaces, with special tokens as marked words of their own."""
        if b"<|" not in text:
            return text.translate(PLAIN)
        parts = self._special.split(text)
        return b"".join(_marked(part) if k % 2 else part.translate(PLAIN) for k, part in enumerate(parts))

    def _learn(self) -> None:
        number = self.known_pieces.__getitem__
        cut = [list(map(number, self.pieces(w))) for w in self.known.new]
        self.piece_ids += self.encode_pieces(self.known_pieces.new)
        self.known_pieces.new = []
        ids = self.piece_ids.__getitem__
        self._add([b"".join(map(ids, c)) for c in cut])

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text (null and empty texts have none)."""
        if len(self.known) > self.keep:
            self._forget()
        plain = [self._plain(t) if t else b"" for t in texts]
        words, starts = split_words(np.frombuffer(b"\n" + b"\n".join(plain) + b"\n", np.uint8))
        # Each distinct word is looked up once.
        coded = words.dictionary_encode()
        index = np.fromiter(map(self.known.__getitem__, as_list(coded.dictionary)), np.int64, len(coded.dictionary))
        if self.known.new:
            self._learn()
        index = index[coded.indices.to_numpy()]
        lengths = self.count[index]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.begin[index] - ends + lengths, lengths) + np.arange(total)]
        documents = np.cumsum([0, *(len(p) + 1 for p in plain)])
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(starts, documents)])
