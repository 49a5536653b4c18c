"""Byte-level BPE by speculation: propose tokens greedily, check them in bulk, merge only what fails.

The longest-match tokens of a word are usually the ones that byte-pair merging would give, and a
token sequence is the right one exactly when every two neighbours are: when no merge would have
joined the end of the one to the start of the other before both were whole.  That test needs no text
and runs on arrays of pairs, so few words ever take the merging itself.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.encoding import text_groups

# How byte-level BPE splits a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40
MEMORY_BYTES = 48 << 20  # words and ids in each of the two generations that a worker remembers


def byte_symbols() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one tokenizer file, equal to what the tokenizers library returns.

    The file must hold a byte-level BPE without normaliser, prefix space or truncation; anything
    else raises a ``ValueError``.  Strings of added tokens in a text become those tokens.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        flags = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        plain = all(not t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if (model["type"], split.get("type")) != ("BPE", "ByteLevel") or split["add_prefix_space"] or not split["use_regex"] \
                or spec["normalizer"] or any(model.get(k) for k in flags) or not plain:
            raise ValueError("not a plain byte-level BPE tokenizer")
        symbols = byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token) if symbols.keys() >= set(token) else token.encode()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(token) for token, i in (model["vocab"] | added).items()}
        self.added = {text: array("I", [i]).tobytes() for text, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if added else None
        self.find_words, self.splitter = regex.compile(WORDS).findall, ByteLevel(add_prefix_space=False)

        # Merges in order; ``made[token]`` is the place of the merge that makes it, -1 for single bytes.
        size = max(self.bytes_of) + 1
        self.made, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            token, a, b = model["vocab"][a + b], model["vocab"][a], model["vocab"][b]
            if self.made[token] >= 0:
                raise ValueError("two merges make the same token")
            self.merges[a, b] = rank, token
            self.made[token], self.left[token], self.right[token] = rank, a, b
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NEVER << 22), np.append(order, NEVER)

        # Tokens that merging never leaves, as their own bytes merge otherwise, are not proposed.
        merged = np.flatnonzero(self.made >= 0)
        merged = merged[np.argsort(self.made[merged])]
        sound = self.compatible(self.left[merged], self.right[merged], self.made[merged])
        usable = self.made < 0
        for token, fine in zip(merged.tolist(), sound.tolist(), strict=True):
            usable[token] = fine and usable[self.left[token]] and usable[self.right[token]]
        self.tokens = {self.bytes_of[i]: i for i in model["vocab"].values() if usable[i]}
        self.reach: dict[bytes, int] = {}  # the longest token that begins with two given bytes
        for token in self.tokens:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.used = 0

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart side by side, up to the merge number ``until``.

        Goes back in time over all pairs at once.  ``x`` and ``y`` are the parts that meet at the
        border; the one made last is split first.  Each part lives until the merge that used it up,
        and the border holds if no merge of ``x`` and ``y`` comes within both lives.  Of equal merges
        the left one comes first.
        """
        apart, row = np.ones(len(a), bool), np.arange(len(a))
        x, y = a, b
        end_x = end_y = np.broadcast_to(until, len(a))
        while len(row):
            key = x << 32 | y
            at = np.searchsorted(self.pair_keys, key)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            joined = (rank < end_x) & (rank <= end_y)
            apart[row[joined]] = False
            made_x, made_y = self.made[x], self.made[y]
            go = ~joined & (np.maximum(made_x, made_y) >= 0)
            row, x, y, made_x, made_y = row[go], x[go], y[go], made_x[go], made_y[go]
            later = made_x > made_y
            end_x, end_y = np.where(later, made_x, end_x[go]), np.where(later, end_y[go], made_y)
            x, y = np.where(later, self.right[x], x), np.where(later, y, self.left[y])
        return apart

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each place in turn."""
        tokens, reach, at, found = self.tokens, self.reach, 0, []
        while at < len(word):
            end = min(at + reach.get(word[at:at + 2], 1), len(word))
            while (token := tokens.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by merging itself: the earliest merge first, from left to right."""
        tokens = [self.tokens[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(tokens) and (found := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(heap, (found[0], i, tokens[i], tokens[j], found[1]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue  # one of the two has been used up since
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [token for token in tokens if token >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        raw = [word.encode() for word in words]
        found = [self.propose(word) for word in raw]
        word_of = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
        flat = np.fromiter(chain.from_iterable(found), np.int64, len(word_of))
        pairs = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = pairs[~self.compatible(flat[pairs], flat[pairs + 1])]
        for i in np.unique(word_of[wrong]).tolist():
            found[i] = self.merge(raw[i])
        return [array("I", tokens).tobytes() for tokens in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Words seen before are looked up; the memory drops those long unused."""
        if self.used > MEMORY_BYTES:
            self.known, self.older, self.used = {}, self.known, 0
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        fresh = list(new - again)
        self.known.update(zip(fresh, self.encode_words(fresh), strict=True))
        self.used += sum(map(len, new)) + 100 * len(new)
        # An added token in a text is looked up like a word; no other word is equal to one.
        look_up = (self.known | self.added if any(t in text for t in self.added for text in texts) else self.known).__getitem__
        return [b"".join(map(look_up, words)) for words in split]

    def words(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text)):
            return self.find_words(text)
        # Whether very new characters are letters depends on a library's version of Unicode.
        return [text[first:last] for _, (first, last) in self.splitter.pre_tokenize_str(text)]

    def _split(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return self.words(text)
        parts = self.split_added(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self.words(part))]

    def decode(self, ids: bytes) -> str:
        """The text of some ids; ids that the vocabulary lacks give nothing."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join([self.bytes_of.get(i, b"") for i in numbers]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """The process's coder for a tokenizer, kept between the tasks of a reused Python worker."""
    return BytePairs(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers as binary, one row for each
    row of ``docs``, also for repeated ones and those without a ``doc_id``.  A null text is empty and
    has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer_json)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in text_groups(texts):
                ids = coder.encode([text or "" for text in texts[first:last]])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids`` as ``encode_documents`` returns them) with the ``text`` of the ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer_json)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
