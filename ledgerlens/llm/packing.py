"""Order-preserving packing of tokenised documents into training sequences.

The token stream of each input partition is cut into windows of at most ``length`` tokens.  A
dynamic programme picks the cuts among document ends, sentence ends and, in long sentences, some
places between, so that the sum of padding and cut penalties is least.  The best cut before a
window comes from a monotone queue, so the work grows with the number of possible cuts alone.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, text_groups

SENTENCE_CUT, WORD_CUT, SEQUENCE = 8, 64, 4  # costs in tokens of padding
LONG_SENTENCE = 256  # possible cuts inside sentences are at most this far apart
BUFFER_TOKENS = 1 << 19  # tokens planned together


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest windows over a token stream.

    ``places``: possible cuts in ascending order, the first 0 and the last the stream's end, none
    further than ``length`` from the one before.  Returns the chosen cuts without the 0.  A window
    of n tokens costs ``length - n``, or nothing if n is a half or a quarter of ``length``, plus the
    penalty of its end.
    """
    at = places.tolist()
    fixed = (length - places + penalties + SEQUENCE).tolist()
    reach = np.searchsorted(places, places - length).tolist()
    # The cuts exactly a half or a quarter window back, where there are such; few cuts have one.
    exact: dict[int, list[int]] = {}
    for size in (length // 2, length // 4):
        source = np.minimum(np.searchsorted(places, places - size), len(places) - 1)
        for j in np.flatnonzero(places[source] == places - size).tolist():
            exact.setdefault(j, []).append(int(source[j]))
    cost, back = [0], [0]
    queue = deque([(0, 0)])  # (cost + place, cut): costs ascend, so the first is the best in reach
    for j in range(1, len(at)):
        first = reach[j]
        while queue[0][1] < first:
            queue.popleft()
        best, source = queue[0]
        best += fixed[j]
        if j in exact:
            for i in exact[j]:
                whole = cost[i] + fixed[j] + at[j] - length
                if whole < best:
                    best, source = whole, i
        cost.append(best)
        back.append(source)
        best += at[j]
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    penalties = np.full(len(ids) + 1, -1, np.int64)
    penalties[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalties[[0, len(ids)]] = 0
    penalties[doc_ends] = 0
    places = np.flatnonzero(penalties >= 0)
    for i in np.flatnonzero(np.diff(places) > LONG_SENTENCE):
        inner = np.arange(places[i] + LONG_SENTENCE, places[i + 1], LONG_SENTENCE)
        penalties[inner] = WORD_CUT
    places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


def _powers_of_two(n: int) -> list[int]:
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; other columns are ignored) in the order of their rows.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone, and repeated
    rows are packed as often as they occur.  Returns one row per piece: ``doc_id``, ``start`` (ids
    of its document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit, as binary).  Sequences never span
    partitions; the last of a partition is split into powers of two, which need no padding.
    ``length`` itself is a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_json)
        ends_sentence = np.zeros(coder.tokenizer.get_vocab_size() + 1, bool)
        for word, i in coder.tokenizer.get_vocab().items():
            ends_sentence[i] = word[-1:] in (".", "!", "?", "Ċ")  # the last is a newline's byte symbol
        end, sequence = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
        # What waits: documents with their sizes and how much of the first has left already.
        keys, sizes, gone, data, waiting = [], [], 0, [], 0

        def flush(final: bool) -> pa.RecordBatch | None:
            nonlocal keys, sizes, gone, data, waiting, sequence
            ids = np.frombuffer(b"".join(data), "<u4")
            doc_sizes = np.array(sizes, np.int64)
            doc_ends = np.cumsum(doc_sizes) - gone
            cuts = choose_cuts(*_possible_cuts(ids, doc_ends, ends_sentence), length)
            if final:
                begin = cuts[-2] if len(cuts) > 1 else 0
                cuts[-1:] = (begin + np.cumsum(_powers_of_two(cuts[-1] - begin))).tolist()
            else:
                cuts.pop()  # what the last window holds is planned again with what follows
            ends = np.array(cuts, np.int64)
            upto = int(ends[-1]) if len(ends) else 0
            places = np.unique(np.concatenate([[0], ends, doc_ends[doc_ends < upto]]))
            begins, sizes_out = places[:-1], np.diff(places)
            doc = np.searchsorted(doc_ends, begins, "right")
            window = np.searchsorted(ends, begins, "right")
            window_begins = np.concatenate([[0], ends])[window]
            buffers = [None, pa.py_buffer((places * 4).astype(np.int32).tobytes()), pa.py_buffer(ids[:upto].tobytes())]
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys).take(pa.array(doc)), pa.array(begins - (doc_ends - doc_sizes)[doc]),
                 pa.array(sizes_out), pa.array(doc_sizes[doc]), pa.array(sequence + window),
                 pa.array(begins - window_begins), pa.Array.from_buffers(pa.binary(), len(begins), buffers)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(ends)
            left = int(np.searchsorted(doc_ends, upto, "right"))
            gone = upto - int((doc_ends - doc_sizes)[left]) if left < len(sizes) else 0
            keys, sizes, data, waiting = [pa.concat_arrays(keys)[left:]], sizes[left:], [ids[upto:].tobytes()], len(ids) - upto
            return out

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in text_groups(texts):
                ids = [x + end for x in coder.encode([t or "" for t in texts[first:last]])]
                keys.append(batch.column(0).slice(first, last - first))
                sizes += [len(x) // 4 for x in ids]
                data += ids
                waiting += sum(map(len, ids)) // 4
                if waiting >= BUFFER_TOKENS:
                    yield flush(final=False)
        if waiting:
            yield flush(final=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
