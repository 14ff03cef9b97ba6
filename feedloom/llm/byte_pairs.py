"""Byte-level BPE encoding and decoding with a given table of token ranks.

A token sequence is what merging by rank gives exactly if that holds for each two adjacent
tokens. So a piece of text is encoded from left to right: take the longest token that goes
with the one before, and step back where none does. The trie of an Aho-Corasick automaton
finds the longest match at a position, bytes being read as Latin-1 characters. A token is
tried at most once at a position, which keeps the time linear in the piece's length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.sources.tables import read_table

#: contractions, words, numbers, other characters and white space are encoded separately
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: pieces and token pairs a worker remembers, about 80 MB; pieces are kept in two halves, so
#: that those still in use outlast the dropping of the older half
REMEMBERED = 1 << 18
#: longer pieces are encoded anew each time, which bounds the memory of those remembered
REMEMBERED_LENGTH = 32


def token_bytes(table: bytes) -> dict[int, bytes]:
    """The bytes of every token by its rank."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, table.splitlines())}


class Encoder(dict):
    """Maps a piece of text to its token ids, four bytes each, remembering pieces already encoded."""

    def __init__(self, table: bytes):
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for rank, token in token_bytes(table).items()}
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.older: dict[str, bytes] = {}
        self.width = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        #: the longest token that each beginning of a token begins with
        self.longest: dict[str, str | None] = {"": None}
        for token in sorted(self.ranks):
            for k in range(1, len(token) + 1):
                start = token[:k]
                if start not in self.longest:
                    self.longest[start] = start if start in self.ranks else self.longest[start[:-1]]
        self.shorter = {token: self.longest[token[:-1]] for token in self.ranks}
        #: the rank of two parts that never merge
        self.never = 1 + max(self.ranks.values())
        self.merges = lru_cache(None)(self._merges)
        self.fits = lru_cache(REMEMBERED)(self._fits)

    def _merges(self, token: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """The rank of every merge that builds the token from its bytes, with the first part
        before it, and the same with the last part. Both end with the token itself and the
        rank of no merge; they are empty if merging does not build the token."""
        parts, first, last = list(token), [], []
        while True:
            rank, at = min(((self.ranks.get(a + b, self.never), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))),
                           default=(self.never, 0))
            first.append((rank, parts[0]))
            last.append((rank, parts[-1]))
            if rank == self.never:
                return (first, last) if len(parts) == 1 else ([], [])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging both tokens' bytes by rank ends with these two tokens: no merge
        across their border may come before the next one on either side."""
        ahead, behind = self.merges(left)[1], self.merges(right)[0]
        if not ahead or not behind:
            return False
        i = j = 0
        while True:
            (p, a), (q, b) = ahead[i], behind[j]
            across = self.ranks.get(a + b, self.never)
            if across < p and across <= q:
                return False
            if p == q == self.never:
                return True
            if p <= q:
                i += 1
            else:
                j += 1

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            text = piece.encode().decode("latin-1")
            ids = self.codes.get(text) or b"".join(map(self.codes.__getitem__, self._tokens(text)))
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def _tokens(self, text: str) -> list[str]:
        longest, shorter, fits, prefix, width = self.longest, self.shorter, self.fits, self.automaton.longest_prefix, self.width
        out: list[str] = []
        untried: dict[int, str | None] = {}  # the next shorter token where one was taken back
        at, size, last = 0, len(text), None
        while at < size:
            if untried and at in untried:
                token = untried[at]
            else:
                ahead = text[at:at + width]
                token = longest[ahead[:prefix(ahead)]]
            if last:
                while token and not fits(last, token):
                    token = shorter[token]
            if token:
                out.append(token)
                at += len(token)
                last = token
            else:
                untried[at] = None
                token = out.pop()
                at -= len(token)
                untried[at] = shorter[token]
                last = out[-1] if out else None
        return out

    def encode(self, text: str, pattern: regex.Pattern) -> np.ndarray:
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, pattern.findall(text))), dtype="<i4")


_encoders: dict[str, Encoder] = {}


def _encoder(key: str, table: bytes) -> Encoder:
    """The encoder of a rank table, built once per Python worker."""
    if key not in _encoders:
        _encoders[key] = Encoder(table)
    return _encoders[key]


def _table(path: str) -> tuple[str, bytes]:
    with open(path, "rb") as f:
        table = f.read()
    return hashlib.sha256(table).hexdigest(), table


def _encoded(encoder: Encoder, split: regex.Pattern, texts: pa.Array) -> pa.ListArray:
    ids = [encoder.encode(t or "", split) for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _decoded(token: dict[int, bytes], lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().to_numpy().tolist()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return pa.array([b"".join(map(token.__getitem__, ids[a:b])) for a, b in zip([0, *ends], ends)], pa.binary())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of every text: one row per input row with the id and ``ids``.

    ``ranks_path`` names a file on the driver with a base64 token and its rank per line;
    its content travels with the tasks. No special tokens are recognised. A null or empty
    text has no ids. With ``decoded`` the ids are also decoded again in the same step, to
    show that nothing is lost; the bytes are in the column of that name.
    """
    key, table = _table(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _encoder(key, shared.value), regex.compile(pattern)
        token = token_bytes(shared.value) if decoded else {}
        for batch in batches:
            for part in words.parts(batch, "text"):
                ids = _encoded(encoder, split, part.column("text"))
                columns = {"id": part.column("id"), "ids": ids} | ({"decoded": _decoded(token, ids)} if decoded else {})
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {kind}, ids array<int>{', decoded binary' if decoded else ''}").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: one row per input row with the id, ``ids`` and
    ``decoded``. Null ids decode to no bytes; an id outside the table is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(_table(ranks_path)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(token, part.column("ids"))], names=["id", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return source.mapInArrow(run, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)


def default_ranks() -> str:
    """The rank table in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes decoded from them."""
    coded = encode(read_table(spark, base_dir, "documents"), default_ranks(), decoded=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
