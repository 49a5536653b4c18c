"""Byte-level BPE encoding of whole texts with a memory of words already seen."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

MEMORY_ENTRIES = 700_000  # in each of the two generations a Python worker remembers, about 150 MB
_MARK = "\x01"
# Between a letter or digit and a sign after it, and before white space.
_CUTS = re.compile(r"(?<=[^\W_])(?=[^\w\s]|_)|(?<=\S)(?=\s)")
# Texts with any of these need that pattern; in all others every stop, comma, space and newline is such a place.
_ODD_SPACE = re.compile(r"\s[ \n]")
_ODD_SIGN = re.compile(r"(?<![^\W_])[.,]")


def cut(text: str) -> list[str]:
    """Pieces of a text that a byte-level BPE encodes independently of each other."""
    if _MARK in text or _ODD_SPACE.search(text) or _ODD_SIGN.search(text):
        return _CUTS.split(text)
    for sign in " \n.,":
        text = text.replace(sign, _MARK + sign)
    return text.split(_MARK)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to the tokenizer's own output.

    For tokenizers that split words as byte-level BPE does: no token spans the start of a run of
    white space, nor the place between a letter or digit and a sign after it.  So a text may be cut
    there, and each distinct piece needs encoding only once.  Strings of special tokens become those
    tokens, or with ``plain_specials`` count as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain_specials
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [] if plain_specials else [token.content for token in added]  # texts with these are not cut
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MEMORY_ENTRIES:
            self.known, self.older = {}, self.known  # pieces still in use come back from there
        pieces = [[text] if any(token in text for token in self.whole) else cut(text) for text in texts]
        missing = set().union(*pieces).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((piece, self.older[piece]) for piece in again)
        new = list(missing - again)
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = array("I", found.ids).tobytes()
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, found)) for found in pieces]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """The process's encoder for a tokenizer, kept between the tasks of a reused Python worker.

    Spark fills the cores with tasks, so the tokenizer's own threads would only wait for one another.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def text_groups(texts: list[str | None], most_chars: int = 1 << 20):
    """Cut a list of texts into ranges of bounded total length; a longer text makes its own."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most_chars:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)
