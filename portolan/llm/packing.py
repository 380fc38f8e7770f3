"""Packing tokenized documents into fixed-length training sequences, in order.

Tokens of consecutive documents form one stream.  A dynamic program chooses where
to cut it into windows: the cost of a window is its padding, plus a penalty where
its end falls inside a document: small at the end of a sentence, larger at the end
of a clause and largest elsewhere.
Since padding is the window length minus the distance of two cuts, the best
earlier cut is a sliding minimum, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from portolan.llm.chunks import library_encoder, slices

SENTENCE_PENALTY = 2
CLAUSE_PENALTY = 16
WORD_PENALTY = 64
BLOCK_TOKENS = 2_000_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def candidate_cuts(begins: np.ndarray, end_penalty: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, penalties) where the stream may be cut, in order, from 0 to its end:
    document ends free, sentence and clause ends at the penalty given for their last token,
    and where none comes for half a window, evenly spaced cuts at a larger one."""
    total = len(end_penalty)
    free = np.union1d(begins, [0, total])
    soft = np.flatnonzero(end_penalty) + 1
    known = np.union1d(free, soft)
    gaps = np.diff(known)
    step = max(1, window // 64)
    hard = [np.arange(known[i] + step, known[i + 1], step) for i in np.flatnonzero(gaps > window // 2)]
    positions = np.unique(np.concatenate([known, *hard])).astype(np.int64)
    penalties = np.full(len(positions), WORD_PENALTY, np.int64)
    penalties[np.isin(positions, soft)] = end_penalty[soft - 1]
    penalties[np.isin(positions, free)] = 0
    return positions, penalties


def best_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cuts, both ends included, with the least padding plus penalties, no two further
    apart than `window`."""
    at, penalty = positions.tolist(), penalties.tolist()
    cost, came = [0], [0]
    queue = deque([(at[0], 0)])  # (cost so far plus position, index), increasing
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > window:
            queue.popleft()
        least, i = queue[0]
        cost.append(least + window - here + penalty[j])
        came.append(i)
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = came[j]
        cuts.append(at[j])
    return cuts[::-1]


def split_tail(length: int, window: int) -> list[int]:
    """Lengths for a last, short window.  Lengths that are powers of two need no padding,
    so the tail is split into them unless padding costs less than the cuts."""
    powers = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    return powers if WORD_PENALTY * (len(powers) - 1) < window - length else [length]


class _Packer:
    """Packs a stream block by block; the last window of a block opens the next block."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.ids, self.ends = [], []
        self.doc_ids, self.doc_begins, self.doc_tokens, self.skipped = [], [], [], []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray, end_penalty: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.doc_begins.append(self.tokens)
        self.doc_tokens.append(len(ids))
        self.skipped.append(0)
        self.ids.append(ids)
        self.ends.append(end_penalty)
        self.tokens += len(ids)

    def flush(self, last: bool) -> Iterator[tuple]:
        if not self.tokens:
            return
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        begins = np.array(self.doc_begins, np.int64)
        cuts = best_cuts(*candidate_cuts(begins, ends, self.window), self.window)
        if last:
            cuts[-1:] = (cuts[-2] + np.cumsum(split_tail(cuts[-1] - cuts[-2], self.window))).tolist()
        else:
            cuts.pop()
        stops = np.append(begins[1:], self.tokens)
        for begin, stop in zip(cuts, cuts[1:]):
            first = int(np.searchsorted(begins, begin, "right")) - 1
            for d in range(first, int(np.searchsorted(begins, stop, "left"))):
                a, b = max(begin, int(begins[d])), min(stop, int(stops[d]))
                start = self.skipped[d] + a - int(begins[d])
                yield (self.doc_ids[d], start, b - a, ids[a:b].tobytes(), self.doc_tokens[d], self.sequence, a - begin)
            self.sequence += 1
        rest = cuts[-1]
        if last or rest == self.tokens:
            self.__init__(self.window, self.sequence)
            return
        first = int(np.searchsorted(begins, rest, "right")) - 1
        self.ids, self.ends = [ids[rest:].copy()], [ends[rest:].copy()]
        self.skipped = self.skipped[first:]
        self.skipped[0] += rest - int(begins[first])
        self.doc_ids, self.doc_tokens = self.doc_ids[first:], self.doc_tokens[first:]
        self.doc_begins = [0, *(begins[first + 1 :] - rest).tolist()]
        self.tokens -= rest


def end_penalties(vocabulary: str) -> np.ndarray:
    """For each token id, the penalty of a cut after it if it ends a sentence or a clause, else 0."""
    from tokenizers import Tokenizer

    tokens = Tokenizer.from_str(vocabulary).get_vocab()
    ends = np.zeros(max(tokens.values()) + 1, np.uint8)
    for token, i in tokens.items():
        word = token.removesuffix("</w>")
        if token != word or "</w>" not in vocabulary:
            ends[i] = SENTENCE_PENALTY if word.endswith((".", "!", "?")) else CLAUSE_PENALTY * word.endswith((",", ";", ":"))
    return ends


def pack_documents(documents: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """One row per piece of a document in a sequence of at most `window` tokens.

    `vocabulary` is the JSON text of a tokenizer of the `tokenizers` library; each document's
    ids are followed by `end_id`.  Columns: doc_id, start (ids of the document before the
    piece), length, ids (little-endian uint32), doc_tokens, sequence_id and offset (tokens of
    the sequence before the piece).  Each partition of `documents` is one stream in the order
    of its rows, so nothing is shuffled.  A null or empty text is its end id alone; repeated
    rows are packed each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, penalty = library_encoder(vocabulary), end_penalties(vocabulary)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids, begins = encoder.encode(texts)
                doc_ids = batch.column(0).slice(at, len(texts)).to_pylist()
                ends = penalty[ids]
                for i, doc_id in enumerate(doc_ids):
                    a, b = begins[i], begins[i + 1]
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)), np.append(ends[a:b], np.uint8(0)))
                if packer.tokens >= BLOCK_TOKENS:
                    yield _batch(packer.flush(last=False))
        yield _batch(packer.flush(last=True))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def _batch(pieces: Iterator[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        [(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))]
    )
    columns = list(zip(*pieces)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
