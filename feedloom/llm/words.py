"""Word and shingle hashes of Arrow text columns, computed by numpy on UTF-8 bytes.

A word is a maximal run of bytes that are not separators. Hashes are 64 bits wide, ignore
the case of A-Z, and depend only on a word's bytes, so they agree between tables, tasks
and runs. Working on the column's buffer avoids one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa

#: text bytes handled at a time; bounds the arrays of one step (a longer text goes alone)
PART_BYTES = 1 << 21
#: bytes whose running hash is kept at once; longer words are hashed by BLAKE2b
BLOCK_BYTES = 1 << 16

_U = np.uint64


def _ascii(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars.encode("ascii"), dtype=np.uint8)] = True
    return table


#: separators when words are everything between white space
WHITE_SPACE = _ascii(" \t\n\v\f\r")
#: separators when words are runs of digits, letters and all non-ASCII characters
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]
_STEP = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_STEP, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_STEP, -1, 2**64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n+1 offsets of its texts; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch, column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes, one row at least. Memory that
    earlier runs no longer use is given back, since Python workers live on for later tasks."""
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        start = end


class Words:
    """The words of a run of texts: byte ``starts`` and ``ends`` and ``hashes`` of all
    words in order, and ``bounds``, the n+1 word positions at which the texts begin."""

    def __init__(self, texts: pa.Array, separators: np.ndarray):
        self.data, self.offsets = text_buffer(texts)
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~separators[self.data]
        change = np.diff(inside)
        # a text's end also ends a word that runs up to it
        joints = np.unique(self.offsets[1:-1])
        joints = joints[(inside[joints] == 1) & (inside[joints + 1] == 1)]
        self.starts = np.sort(np.concatenate([np.flatnonzero(change == 1), joints]))
        self.ends = np.sort(np.concatenate([np.flatnonzero(change == -1), joints]))
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            first = self.starts[at]
            to = int(np.searchsorted(self.ends, first + BLOCK_BYTES, side="right"))
            if to <= at:
                word = _LOWER[self.data[first:self.ends[at]]].tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            codes = _BYTE_CODES[self.data[first:self.ends[to - 1]]]
            total = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(codes * _UP[:len(codes)], out=total[1:])
            starts, ends = self.starts[at:to] - first, self.ends[at:to] - first
            out[at:to] = mix((total[ends] - total[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))
            at = to
        return out

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` consecutive words from each position on. The last
        ``length - 1`` positions have none, and runs that cross from one text into the
        next must be skipped by the caller."""
        n = max(0, len(self.hashes) - length + 1)
        out = np.full(n, length, dtype=np.uint64)
        for k in range(length):
            out = out * _U(0xD6E8FEB86659FD93) + self.hashes[k:k + n]
        return mix(out)

    def text_run(self, first: int, last: int) -> np.uint64:
        """Hash of the words ``first`` to ``last`` (exclusive), as ``runs`` gives it."""
        h = int(last - first)
        for w in self.hashes[first:last].tolist():
            h = (h * 0xD6E8FEB86659FD93 + w) & 0xFFFFFFFFFFFFFFFF
        return mix(np.array([h], dtype=np.uint64))[0]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
