"""Fast token ids of whole texts with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Control characters that Python counts as white space and the tokenizers do not.
_UNSURE = re.compile("[\x1c-\x1f]")
#: A word with the single space before it, or a run of white space, as byte-level vocabularies split texts.
_SPACED = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Parts that lie in a longer run of white space, where only the pattern above divides rightly.
_AWKWARD = re.compile(r"|.*\s|\s\s.*", re.DOTALL)
#: Letters, then punctuation: two pieces for every vocabulary here, and no accents to compose.
_PLAIN = re.compile(f"( ?[{_LATIN}]+)([.,;:!?#$%&*]{{0,4}})")


def _split_spaced(text: str) -> list[str]:
    """What the pattern finds where white space is single, much faster."""
    parts = text.replace(" ", "\x1f ").replace("\n", "\x1f\n\x1f").split("\x1f")
    return parts[parts[0] == "" : len(parts) - (parts[-1] == "")]


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    Texts are divided where the vocabulary's own rules always divide them, and the ids of
    each part are remembered, since most words of a corpus recur. Plain words go straight
    to the vocabulary's merges; everything else through the whole tokenizer.

    spaced: the vocabulary keeps case and the space before a word (byte-level); otherwise
    it drops white space and lowers letters.
    """

    def __init__(self, vocabulary: str, spaced: bool, most_parts: int = 450_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._merge = self._tokenizer.model.tokenize
        self._split = _split_spaced if spaced else str.split
        self._lower = not spaced
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [" ", *(chr(c) for c in range(0xC0, 0x100))]
        self._bytes = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self._space = self._bytes[ord(" ")]
        self._marks: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._most = most_parts

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        plain = _PLAIN.fullmatch(part)
        if not plain:
            return self._encode_whole(part)
        word, marks = plain.groups()
        if self._lower:
            word = word.lower()
        ids = self._known.get(word) or self._older.get(word)
        if not ids:
            plain = word.replace(" ", self._space) if word.isascii() else word.translate(self._bytes)
            ids = self._known[word] = array("I", [t.id for t in self._merge(plain)]).tobytes()
        if marks:
            if marks not in self._marks:
                self._marks[marks] = array("I", [t.id for t in self._merge(marks)]).tobytes()
            ids += self._marks[marks]
        return ids

    def encode(self, text: str) -> bytes:
        if _UNSURE.search(text):
            return self._encode_whole(text)
        return self._join(self._split(text), True) or self._join(_SPACED.findall(text), False) or b""

    def _join(self, parts: list[str], check: bool) -> bytes | None:
        """The ids of all parts; None if a part turns out to be awkward."""
        known = self._known
        found = list(map(known.get, parts))
        if None in found:
            if len(known) > self._most:
                self._older, self._known = known, {}
                known = self._known
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    if check and part != "\n" and _AWKWARD.fullmatch(part):
                        return None
                    found[i] = ids = known.get(part) or self._older.get(part) or self._encode_part(part)
                    if not _AWKWARD.fullmatch(part) or part == "\n":
                        known[part] = ids
        return b"".join(found)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str, spaced: bool) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return TextEncoder(vocabulary, spaced)


def encoder_factory(spark: SparkSession, vocabulary_file: str, spaced: bool) -> Callable[[], TextEncoder]:
    """Makes the encoder inside a task. The vocabulary, a few megabytes, is sent once to each executor."""
    vocabulary = spark.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))
    return lambda: _encoder(vocabulary.value, spaced)
