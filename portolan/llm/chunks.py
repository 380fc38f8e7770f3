"""Token ids of whole texts, with each distinct chunk of text encoded only once.

A corpus repeats its words, and byte-pair tokenizers never merge across the
pieces their split pattern makes.  Texts are therefore cut, in numpy, at places
where every such pattern also cuts: before a run of white space, after a single
line break, and between an ASCII letter and the ASCII punctuation after it.  Arrow's dictionary encoding
finds the distinct chunks of a batch, a memo holds those already encoded, and
one gather puts the ids of all texts together.
"""

from __future__ import annotations

import codecs
import sys
import types
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 6_000_000
MEMO_CHUNKS = 600_000

# Byte kinds: 0 other, 1 blank, 2 ASCII letter, 3 ASCII punctuation, 4 control.
_KIND = np.zeros(256, np.uint8)
_KIND[:33] = 4
_KIND[[9, 10, 13, 32]] = 1
_KIND[33:127] = 3
_KIND[48:58] = 0
_KIND[65:91] = 2
_KIND[97:123] = 2

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 13]] = 32


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker, shared by its tasks."""
    name = "portolan_worker_store"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and where each text begins."""
    texts = texts.cast(pa.string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data, ends.astype(np.int64) - ends[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about `most` bytes, one text at least."""
    at, ends = 0, text_bytes(texts)[1]
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, texts.slice(at, stop - at)
        at = stop


def chunk_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Positions where chunks begin; each text begins one."""
    kind = _KIND[data]
    start = np.zeros(len(data), bool)
    blank, before = kind[1:] == 1, kind[:-1]
    # No cut after other white space, which would belong to the same run: controls,
    # U+0085 and U+00A0, and the three-byte characters that may be blanks.
    start[1:] = blank & (before != 1) & (before != 4) | (kind[1:] == 3) & (before == 2)
    wide = np.flatnonzero(blank & (data[:-1] >= 0x80)) + 1
    lead2 = data[np.maximum(wide - 2, 0)]
    lead3 = data[np.maximum(wide - 3, 0)]
    odd = (lead2 == 0xC2) | (lead3 >= 0xE1) & (lead3 <= 0xE3)
    start[wide[odd]] = False
    start[begins[:-1][begins[1:] > begins[:-1]]] = True
    line = np.flatnonzero((data[:-1] == 10) & start[:-1]) + 1
    after = data[line]
    start[line[(kind[line] != 1) & (kind[line] != 4) & ((after < 0x80) | (after == 0xC3))]] = True
    return np.flatnonzero(start)


class ChunkEncoder:
    """Encodes batches of texts through `encode_chunk`, a function from the bytes of
    a chunk to its ids.  `fold` lower-cases ASCII and makes blanks equal first, for
    tokenizers that do so anyway.  `memo` may outlive the encoder; it is emptied when
    it holds MEMO_CHUNKS chunks, which changes no result."""

    def __init__(self, encode_chunk: Callable[[bytes], list[int]], memo: dict[bytes, bytes], fold: bool = False):
        self.encode_chunk, self.memo, self.fold = encode_chunk, memo, fold

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (uint32), and where those of each text begin (one more entry
        than texts).  A null text has none."""
        data, begins = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if self.fold:
            data = _FOLD[data]
        starts = chunk_starts(data, begins)
        ends = np.append(starts, len(data)).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary
        letters = distinct.buffers()[2].to_pybytes()
        at = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1].tolist()
        parts = self._lookup([letters[i:j] for i, j in zip(at, at[1:])])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        pool = np.frombuffer(b"".join(parts), np.uint32)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        before = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(lengths, out=before[1:])
        first = (np.cumsum(sizes) - sizes)[codes] - before[:-1]
        ids = pool[np.repeat(first, lengths) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, begins)]

    def _lookup(self, chunks: list[bytes]) -> list[bytes]:
        memo, encode = self.memo, self.encode_chunk
        parts = list(map(memo.get, chunks))
        if len(memo) > MEMO_CHUNKS:
            memo.clear()
        for i, part in enumerate(parts):
            if part is None:
                chunk = chunks[i]
                parts[i] = memo[chunk] = array("I", encode(chunk)).tobytes()
        return parts


def byte_characters() -> str:
    """The 256 characters that byte-level vocabularies write for the bytes 0 to 255:
    printable Latin-1 characters stand for themselves, the others for U+0100 and up."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b) if b in plain else chr(next(others)) for b in range(256))


def library_encoder(vocabulary: str) -> ChunkEncoder:
    """An encoder for a tokenizer of the `tokenizers` library, given its JSON text,
    with the same ids as `encode(text, add_special_tokens=False)`.  The names of special
    tokens within a text are ordinary text.  A worker keeps tokenizer and memo for its
    later tasks."""
    from tokenizers import Tokenizer

    store, key = worker_store(), ("tokenizer", hash(vocabulary))
    if key not in store:
        store[key] = Tokenizer.from_str(vocabulary), {}
    tokenizer, memo = store[key]
    normalizer, splitter, tokenize = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model.tokenize
    keeps_blanks = normalizer is None
    characters, spell = byte_characters(), codecs.charmap_decode

    def encode_chunk(chunk: bytes) -> list[int]:
        blank = chunk[0] == 32
        word = chunk[1:] if blank else chunk
        # A word is one piece whatever the split pattern, with or without its blank.
        if word.isalpha():
            piece = word.decode()
            return [token.id for token in tokenize(characters[32] + piece if blank and keeps_blanks else piece)]
        text = chunk.decode()
        if keeps_blanks and text[blank:].isalpha():
            return [token.id for token in tokenize(spell(chunk, "strict", characters)[0])]
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return [token.id for piece, _ in splitter.pre_tokenize_str(text) for token in tokenize(piece)]

    return ChunkEncoder(encode_chunk, memo, fold=not keeps_blanks)
