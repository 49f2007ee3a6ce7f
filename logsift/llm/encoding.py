"""Whole-text encoding with the ``tokenizers`` library, with each word encoded once.

A byte-level tokenizer never merges across the step from a visible character to white
space, so a text can be cut there and each piece encoded by itself. Texts repeat most of
their words: the ids of pieces are kept in a bounded memo, and only new pieces reach the
library. The ids equal those of encoding the whole text in one call.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable

#: Latin letters, on which normalisation does no more than lower-casing.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD_AND_MARKS = re.compile(rf"( ?[{_LETTERS}]+)([.,;:!?%$#*&|]*)")

#: White space besides blanks and line ends; a text with any is cut by the slower pattern.
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: A piece with the white space before it. One that ends in white space takes in what follows.
_SPACED_PIECES = re.compile(r"[ \n]*[^ \n]+(?:(?<=\s)[ \n]+[^ \n]*)*|[ \n]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names).

    It is read where the job is planned and travels with the tasks, so executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Memo(dict):
    """Results of ``compute`` for the first ``capacity`` short strings without line ends.

    Frequent words come early, so a full memo keeps them and computes rare ones anew.
    """

    def __init__(self, compute: Callable[[str], bytes], capacity: int):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, piece: str) -> bytes:
        ids = self.compute(piece)
        if len(self) < self.capacity and len(piece) <= 64 and "\n" not in piece:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Special tokens are not
    added; their strings inside a text are treated as the library treats them.
    """

    def __init__(self, definition: str, capacity: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.lowers = "Lowercase" in str(self.tokenizer.normalizer)
        #: Whether the blank before a word belongs to the word's ids.
        self.spaced = self._library("a b") != self._library("a") + self._library("b")
        self.line_end = self._library("\n")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [" ", *(chr(c) for c in range(65, 256) if re.match(f"[{_LETTERS}]", chr(c)))]
        self.as_bytes = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}
        self.plain = _Memo(self._piece, capacity // 4 if self.spaced else capacity)
        self.after_blank = _Memo(self._piece_after_blank, capacity)

    def _library(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        word = (word.lower() if self.lowers else word).translate(self.as_bytes)
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _lines(self, piece: str, first: Callable[[str], bytes]) -> bytes:
        """A piece of several lines; ``first`` encodes the part before the first line end."""
        lines = piece.split("\n")
        if not self.spaced:
            return b"".join(map(self.plain.__getitem__, lines))
        return first(lines[0]) + b"".join(self.line_end + self.plain[line] for line in lines[1:])

    def _piece(self, piece: str) -> bytes:
        if match := _WORD_AND_MARKS.fullmatch(piece):
            word, marks = match.groups()
            return self.plain[word] + self.plain[marks] if marks else self._word(word)
        if "\n" in piece and self._single_line_ends(piece):
            return self._lines(piece, self.plain.__getitem__)
        return self._library(piece) if piece else b""

    def _piece_after_blank(self, piece: str) -> bytes:
        if match := _WORD_AND_MARKS.fullmatch(piece):
            word, marks = match.groups()
            return self.after_blank[word] + self.plain[marks] if marks else self._word(" " + word)
        if "\n" in piece and self._single_line_ends(piece):
            return self._lines(piece, self.after_blank.__getitem__)
        return self._library(" " + piece)

    def _single_line_ends(self, piece: str) -> bool:
        """True if each line end stands between visible characters (or lines don't matter)."""
        return not self.spaced or not (
            "\n\n" in piece or piece[0] == "\n" or piece[-1] == "\n" or _OTHER_SPACE.search(piece) or " " in piece
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or empty text."""
        if not text:
            return b""
        if not self.spaced:
            return b"".join(map(self.plain.__getitem__, text.split(" ")))
        if "  " in text or "\n " in text or text[0] == " " or _OTHER_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, _SPACED_PIECES.findall(text)))
        first, *rest = text.split(" ")
        return self.plain[first] + b"".join(map(self.after_blank.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this process: a Python worker keeps its memo from task to task."""
    return TextEncoder(definition)
