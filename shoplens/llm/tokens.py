"""Fast, exact encoding of whole texts with a byte-level BPE vocabulary.

Encoding a text costs far more than looking its words up, and most words of a
corpus repeat. A ``TextEncoder`` therefore cuts a text where the vocabulary's
own word splitter always cuts (single spaces and line ends between other
characters), keeps the ids of the words it has seen, and gives the same ids as
``Tokenizer.encode`` on the whole text. Texts with other white space go to the
tokenizer whole.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

_MARKS = ".,;:!?"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class _Uneven(Exception):
    """The text has white space at which it can't be cut."""


class _Words(dict):
    """Ids of the words seen so far; a word met for the first time is encoded.

    Once ``remember`` words are held they become the older half, which is
    dropped at the next change unless its words were met again.
    """

    def __init__(self, encode: Callable[[str], bytes], remember: int):
        self.encode, self.remember, self.older = encode, remember, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= self.remember:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encode texts to little-endian ids, remembering the words seen."""

    def __init__(self, path: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype, self.kind = np.dtype("<u2" if small else "<u4"), "H" if small else "I"
        self.characters = dict(enumerate(byte_characters()))
        self.lower = self._whole("A") == self._whole("a")
        # In some vocabularies a word's space belongs to its first token.
        self.space = self.characters[0x20] if self._whole(" a") != self._whole("a") else ""
        self.line_end = self._whole("\n")
        self.marks = {mark: self._whole(mark) for mark in _MARKS}
        self.words = _Words(self._word, remember)

    def _whole(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """Ids of a word of Latin letters, straight from the merge model."""
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return array(self.kind, [t.id for t in self.tokenize(space + word)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of what stands between two spaces; a leading line feed is its own."""
        if word.isalpha() and (word.isascii() or max(word) < "Ā"):
            return self._letters(word, self.space)
        if word[-1:] in self.marks and (stem := word[:-1]).isalpha() and (stem.isascii() or max(stem) < "Ā"):
            return self.words[stem] + self.marks[word[-1]]
        start, space = b"", " "
        if word[:1] == "\n":
            start, space, word = self.line_end, "", word[1:]
            stem, mark = (word[:-1], self.marks[word[-1]]) if word[-1:] in self.marks else (word, b"")
            if stem.isalpha() and (stem.isascii() or max(stem) < "Ā"):
                return start + self._letters(stem, "") + mark
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        return start + self._whole(space + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; null counts as empty."""
        if not text:
            return b""
        try:
            words = ("\n" + text.replace("\n", " \n")).split(" ")
            return b"".join(map(self.words.__getitem__, words))[len(self.line_end):]
        except _Uneven:
            return self._whole(text)

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode(text), dtype=self.dtype)

    def byte_lengths(self) -> np.ndarray:
        """UTF-8 bytes that each id stands for (byte-level vocabularies only)."""
        sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            sizes[i] = len(token)
        return sizes


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)
