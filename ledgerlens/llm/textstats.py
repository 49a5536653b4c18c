"""Word hashes, word shingles and document statistics over whole Arrow batches.

Texts are handled as one UTF-8 byte array per slice of a batch, so the cost per document is a few
numpy passes instead of Python work per word.  Words are runs of bytes other than ASCII white
space.  Hashes have 64 bits and depend only on the text, so every task and every retry agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20  # texts handled at a time; a longer text makes a slice of its own

_RANDOM = np.random.default_rng(20240229)
_ODD = _RANDOM.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_CODES = _BYTE_CODES[_LOWER]
_BASE = int(_ODD[6])
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _flags(chars: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[[ord(c) for c in chars]] = True
    return flags


_SYMBOL = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _flags("0123456789")
_SENTENCE_END = _flags(".!?")
_EXCLAIM = _flags("!")
_CODE_POINT = np.ones(256, bool)
_CODE_POINT[128:192] = False  # continuation bytes

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[5]
    return h ^ (h >> np.uint64(29))


@dataclass
class Slice:
    """Some texts of a batch: rows ``first`` to ``first + len(starts)``, each ended by a newline."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one number per byte over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.ends] - total[self.starts]


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a string column into slices of bounded size; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64) + 1
    upto = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = upto[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(upto, before + SLICE_BYTES, "right")))
        part = pc.binary_join_element_wise(texts.slice(first, last - first), pa.scalar("", pa.large_string()),
                                           pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        yield Slice(first, data, offsets[:-1], offsets[1:])
        first = last


@dataclass
class Words:
    """The words of a slice in order: byte range, hash, and per text the range of its words."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def words(part: Slice, fold_case: bool) -> Words:
    """Find and hash the words of a slice; ``fold_case`` lower-cases A-Z."""
    space = _SPACE[part.data]
    turns = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = turns[0::2], turns[1::2]
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[part.data]
    codes *= _powers_of(_BASE, len(codes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    hashes = _mix((total[end] - total[begin]) * _powers_of(_INVERSE, len(codes) + 1)[begin])
    return Words(begin, end, hashes, np.searchsorted(begin, part.starts), np.searchsorted(begin, part.ends))


def windows(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word windows, and per text the range of its windows.

    A text with fewer words than ``size`` has one window, its whole word sequence; a text without
    words has none.
    """
    counts = found.last - found.first
    n = len(found.hashes)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    partial = np.zeros(n, np.uint64)
    short: dict[int, np.ndarray] = {}
    for k in range(size):
        partial = partial + padded[k:k + n] * _ODD[k % 5] + np.uint64(k)
        if k + 1 < size:
            short[k + 1] = partial
    hashes = partial
    for k, value in short.items():
        at = found.first[counts == k]
        hashes[at] = value[at]
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(kept)
    starts = ends - kept
    source = np.arange(kept.sum()) + np.repeat(found.first - starts, kept)
    return _mix(hashes[source]), starts, ends


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_upper",
              "n_digits", "n_exclaims", "n_sentence_ends", "n_distinct_words", "n_stutters", "n_pipe_words")


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    flags = np.zeros(len(hashes), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Whole-text counts of each document, by the names in ``STATISTICS``.

    ``n_dup_lines``: lines with a word that equal an earlier line.  ``n_repeat_words``: words inside
    five-word windows that the text holds more than once.  ``n_stutters``: words equal to the one
    before.  ``n_pipe_words``: words that are a lone ``|``.
    """
    out = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for part in slices(texts):
        rows = slice(part.first, part.first + len(part.starts))
        found = words(part, fold_case=False)
        points = part.per_text(_CODE_POINT[part.data])
        out["n_words"][rows] = found.last - found.first
        out["word_chars"][rows] = points - part.per_text(_SPACE[part.data])
        out["n_chars"][rows] = points - 1
        out["n_lines"][rows] = part.per_text(part.data == 10)
        for name, flags in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_digits", _DIGIT),
                            ("n_exclaims", _EXCLAIM), ("n_sentence_ends", _SENTENCE_END)):
            out[name][rows] = part.per_text(flags[part.data])
        hashes, first, last = windows(found)
        stutter = np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]])[:len(found.hashes)]
        pipe = (found.end - found.begin == 1) & (part.data[found.begin] == ord("|"))
        for i in range(len(part.starts)):
            row, a, b = part.first + i, found.first[i], found.last[i]
            if a == b:
                continue
            out["n_distinct_words"][row] = len(np.unique(found.hashes[a:b]))
            out["n_stutters"][row] = stutter[a + 1:b].sum()
            out["n_pipe_words"][row] = pipe[a:b].sum()
            text = part.data[part.starts[i]:part.ends[i]].tobytes()
            if b"\n" in text[:-1]:
                out["n_dup_lines"][row] = _duplicate_lines(text)
            if b - a > SHINGLE_WORDS:
                again = _repeats(hashes[first[i]:last[i]])
                if again.any():
                    steps = np.zeros(b - a + 1, np.int64)
                    at = np.flatnonzero(again)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + SHINGLE_WORDS, -1)
                    out["n_repeat_words"][row] = (np.cumsum(steps) > 0).sum()
    return out
