"""Token ids of whole texts, encoded piece by piece with a memory for pieces seen before."""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: A single space between two characters that are not white space. Tokenizers that split words at
#: white space never join what stands on its two sides, so the parts can be encoded on their own.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: White space other than single spaces, line ends and blank lines. Texts without it are cut before
#: every space and line end, which needs no search.
UNUSUAL = re.compile(r"\s(?:(?<=[^ \n])|\s(?:(?<!\n\n)|\s|\Z))")
#: A word of Latin letters, the ASCII marks after it, and the next line's word: three parts again.
#: Apostrophes and underscores are left out, since tokenizers may join them to letters.
LETTERS = [chr(code) for code in range(0x41, 0x100) if chr(code).isalpha() and chr(code) not in "ªµº"]
LETTER = f"[{''.join(LETTERS)}]"
WORD = re.compile(rf"(\n?{LETTER}+)([!-&(-/:-@\[-^`{{-~]*)(\n{LETTER}.*)?", re.DOTALL)
#: Parts that an encoder remembers twice over, and characters of the longest such part.
MOST_KNOWN, LONGEST_KNOWN = 500_000, 48


class Encoder(dict):
    """Maps a part of a text to its ids as little-endian 32-bit numbers.

    A part stands after a space, which is left out, or begins with the line end before it. When
    memory is full, what was not used since it last was is forgotten.
    """

    def __init__(self, definition: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.end = array("I", [end_id]).tobytes()
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.line_end = self.encoded("\n")
        self.symbols = str.maketrans({letter: self._symbols(letter) for letter in LETTERS})
        self.space = self._symbols(" a").removesuffix(self._symbols("a"))

    def _symbols(self, text: str) -> str:
        """``text`` as the model's own alphabet writes it."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _word(self, word: str, before: str) -> bytes:
        """Ids of a word of ``LETTERS``, which is a single word to the tokenizer, from its model alone."""
        return array("I", [token.id for token in self.model.tokenize(before + word.translate(self.symbols))]).tobytes()

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _new(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            return self._word(part, self.space)
        found = WORD.fullmatch(part)
        if not found:
            return self.encoded(part if part.startswith("\n") else " " + part)
        if found[1] == part:
            return self.line_end + self._word(part[1:], "") if part[0] == "\n" else self._word(part, self.space)
        if found[2] not in self.marks:
            if len(self.marks) > 1000:
                self.marks = {"": b""}
            self.marks[found[2]] = self.encoded(found[2])
        return self[found[1]] + self.marks[found[2]] + (self[found[3]] if found[3] else b"")

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part) or self._new(part)
        if len(part) <= LONGEST_KNOWN:
            if len(self) >= MOST_KNOWN:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        """Ids of a whole text and the end id; strings of special tokens get the ids of these tokens."""
        text = text or ""
        if any(token in text for token in self.special):
            return self.encoded(text) + self.end
        parts = CUT.split(text) if UNUSUAL.search(text) else text.replace("\n", " \n").split(" ")
        return self.encoded(parts[0]) + b"".join(map(self.__getitem__, parts[1:])) + self.end


_ENCODERS: dict[tuple[str, int], Encoder] = {}


class EncoderSource:
    """A tokenizer file, read once where the job starts, as encoders for its tasks."""

    def __init__(self, spark: SparkSession, file: str, end_id: int):
        self.file, self.end_id = file, end_id
        self.definition = spark.sparkContext.broadcast(Path(file).read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        """The encoder of this Python process, which keeps its memory from task to task."""
        key = (self.file, self.end_id)
        if key not in _ENCODERS:
            _ENCODERS[key] = Encoder(self.definition.value, self.end_id)
        return _ENCODERS[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
