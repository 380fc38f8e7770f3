"""Byte-level byte-pair encoding in linear time, and decoding.

Merging a piece pair by pair is quadratic.  This encoder walks over the piece
once: at every byte it knows the longest token that starts there (an Aho-Corasick
automaton over all tokens finds them), takes it if the merges would keep it apart
from the token before, else tries shorter ones, and steps back if none fits.
Whether two tokens can stand side by side depends on them alone, so the answer is
remembered.  The result equals that of the merges exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portolan.llm.chunks import ChunkEncoder, slices, worker_store

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


class PairEncoder:
    """Encodes one piece of text by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self._edges: dict[int, tuple[list, list]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}

    def edges(self, token: int) -> tuple[list, list]:
        """The parts that lie at the left and the right edge of a token while it is merged,
        each with the rank of the merge that ends it (never, for the token itself)."""
        if token not in self._edges:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            left, right = [], []
            while len(parts) > 1:
                merges = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                rank = min(merges)
                at = merges.index(rank)
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._edges[token] = left + [(parts[0], NEVER)], right + [(parts[-1], NEVER)]
        return self._edges[token]

    def apart(self, first: int, second: int) -> bool:
        """Whether no merge joins the end of `first` to the beginning of `second`."""
        pair = first, second
        if pair not in self._apart:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            # Among merges of equal rank the one further left comes first.
            self._apart[pair] = not any(
                self.ranks.get(a + b, NEVER) < a_ends and self.ranks.get(a + b, NEVER) <= b_ends
                for a, a_ends in self.edges(first)[1]
                for b, b_ends in self.edges(second)[0]
                if a + b in self.ranks
            )
        return self._apart[pair]

    def shorter(self, token: int) -> int | None:
        """The longest other token that begins this one."""
        if token not in self._shorter:
            whole = self.tokens[token]
            starts = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self._shorter[token] = next((rank for rank in starts if rank is not None), None)
        return self._shorter[token]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [0] * len(piece)
        for end, (reach, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - reach] = rank  # ends come in order, so the last is the longest
        ids: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + len(self.tokens[token])
            if not dead[end] and (not ids or self.apart(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
                continue
            token = self.shorter(token)
            while token is None:
                dead[at] = 1
                last = ids.pop()
                at -= len(self.tokens[last])
                token = self.shorter(last)
        return ids


def encoder(ranks_text: str) -> tuple[ChunkEncoder, PairEncoder]:
    """A text encoder that a worker keeps for its later tasks."""
    import regex

    store, key = worker_store(), ("ranks", hash(ranks_text))
    if key not in store:
        store[key] = PairEncoder(read_ranks(ranks_text)), {}
    pairs, memo = store[key]
    pieces = regex.compile(PATTERN).findall

    def encode_chunk(chunk: bytes) -> list[int]:
        ids: list[int] = []
        for piece in pieces(chunk.decode()):
            ids += pairs.encode(piece.encode())
        return ids

    return ChunkEncoder(encode_chunk, memo), pairs


class Decoder:
    """Bytes of token ids, for whole batches at once."""

    def __init__(self, tokens: dict[int, bytes]):
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """One binary value per text, whose ids lie between two entries of `begins`."""
        sizes = self.sizes[ids]
        before = np.concatenate([[0], np.cumsum(sizes)])
        data = self.pool[np.repeat(self.first[ids] - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[begins].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def encode_and_decode(documents: DataFrame, ranks_text: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: the text's token ids and the bytes they stand for.

    `ranks_text` holds one base64 token and its rank a line.  Null and empty texts have no
    ids; the names of special tokens are ordinary text; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_encoder, pairs = encoder(ranks_text)
        decoder = Decoder(pairs.tokens)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids, begins = texts_encoder.encode(texts)
                lists = pa.ListArray.from_arrays(begins.astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), lists, decoder.decode(ids, begins)],
                    ["doc_id", "ids", "decoded"],
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")
