"""Passages that repeat across documents, removed sentence by sentence.

Texts are cut into sentences, and long sentences into pieces. A run of words is hashed from
every cut forwards and backwards. Of each run that occurs more than once the first occurrence
stays; pieces whose words are all covered by other occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

#: a run is the shortest one with as many sentences and words, but has RUN_LIMIT words at most
RUN_SENTENCES, RUN_WORDS, RUN_LIMIT = 3, 20, 35
#: of so many consecutive words in a sentence (a power of two) the one with the smallest hash
#: begins a piece, so equal words are cut at equal places. A passage of PIECE_WORDS +
#: RUN_LIMIT - 1 = 50 words has a cut among its first 16 words, and so holds the run from there
PIECE_WORDS = 16
#: a span of words is one number, its first word * SPAN + the number of its words
SPAN = 1 << 31

_STEP = np.uint64(0xD6E8FEB86659FD93)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", dtype=np.uint8))


class _Pieces:
    """Word positions where the sentences of some texts begin, and their pieces."""

    def __init__(self, texts: pa.Array):
        self.words = text = words.Words(texts, words.WHITE_SPACE)
        n = len(text.hashes)
        line = np.concatenate([[0], np.cumsum(text.data == 10)])
        final = np.zeros(n, dtype=bool)
        final[:-1] = line[text.starts[1:]] > line[text.ends[:-1]]
        final |= _ENDS[text.data[text.ends - 1]] if n else final
        begins = np.zeros(n + 1, dtype=bool)
        begins[1:] = final
        begins[text.bounds] = True
        self.sentences = np.flatnonzero(begins)
        begins[self._smallest(np.cumsum(begins[:n]))] = True
        self.starts = np.flatnonzero(begins[:n])
        self.ends = np.append(self.starts[1:], n)[:len(self.starts)]
        self.bounds = np.searchsorted(self.starts, text.bounds)

    def _smallest(self, sentence: np.ndarray) -> np.ndarray:
        """Position of the smallest hash among each PIECE_WORDS words of one sentence."""
        hashes, at, width = self.words.hashes, np.arange(len(sentence)), 1
        while width < PIECE_WORDS:
            left, right = at[:-width], at[width:]
            at = np.where(hashes[right] < hashes[left], right, left)
            width *= 2
        return at[sentence[:len(at)] == sentence[PIECE_WORDS - 1:]]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, span within it (first word * SPAN + number of words) and hash of every run."""
        begins, bounds = self.sentences, self.words.bounds
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.bounds))
        top = len(begins) - 1

        def begin(index: np.ndarray, beyond: np.ndarray) -> np.ndarray:
            return np.where((index >= 0) & (index <= top), begins[np.clip(index, 0, top)], beyond)

        far = self.starts + RUN_LIMIT
        last = np.minimum(far, np.maximum(begin(np.searchsorted(begins, self.starts, side="right") + RUN_SENTENCES - 1, far),
                                          begin(np.searchsorted(begins, self.starts + RUN_WORDS), far)))
        far = self.ends - RUN_LIMIT
        first = np.maximum(far, np.minimum(begin(np.searchsorted(begins, self.ends) - RUN_SENTENCES, far),
                                           begin(np.searchsorted(begins, self.ends - RUN_WORDS, side="right") - 1, far)))
        forwards, backwards = last <= bounds[text + 1], first >= bounds[text]
        # most runs of whole sentences are found from both ends
        spans = np.unique(np.concatenate([self.starts[forwards] * SPAN + (last - self.starts)[forwards],
                                          first[backwards] * SPAN + (self.ends - first)[backwards]]))
        first, size = np.divmod(spans, SPAN)
        out = size.astype(np.uint64)
        for k in range(RUN_LIMIT):
            if k >= RUN_WORDS:
                inside = np.flatnonzero(size > k)
                out[inside] = out[inside] * _STEP + self.words.hashes[first[inside] + k]
            else:
                out = out * _STEP + self.words.hashes[first + k]
        text = np.searchsorted(bounds, first, side="right") - 1
        return text, spans - bounds[text] * SPAN, words.mix(out)

    def covered(self, text: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Whether all words of each piece lie in the given spans."""
        n, end = len(self.words.hashes), self.words.bounds[text + 1]
        first, size = np.divmod(spans, SPAN)
        first = first + self.words.bounds[text]
        change = np.bincount(np.minimum(first, end), minlength=n + 1) - np.bincount(np.minimum(first + size, end), minlength=n + 1)
        return np.logical_and.reduceat(np.cumsum(change)[:n] > 0, self.starts) if n else np.zeros(0, dtype=bool)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in words.parts(b, "text")):
        text, spans, run = _Pieces(part.column("text")).runs()
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(text)), pa.array(spans), pa.array(words.signed(run))], names=["id", "span", "run"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted spans of each text that overlap or touch: a copied text has one."""
    for batch in batches:
        spans = batch.column("spans")
        of = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
        first, size = np.divmod(spans.flatten().to_numpy(zero_copy_only=False), SPAN)
        first = first + of * SPAN
        upto = np.maximum.accumulate(first + size)
        at = np.flatnonzero(np.append(True, first[1:] > upto[:-1])[:len(first)])
        end = upto[np.append(at[1:], len(first))[:len(at)] - 1]
        merged = (first[at] - of[at] * SPAN) * SPAN + end - first[at]
        offsets = np.searchsorted(of[at], np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(merged)), batch.column("repeats")],
            names=["id", "spans", "repeats"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in words.parts(b, "text")):
        pieces = _Pieces(part.column("text"))
        text, spans = pieces.words, part.column("spans")
        of = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        covered = pieces.covered(of, spans.flatten().to_numpy(zero_copy_only=False))
        kept, counts, removed = [], np.diff(pieces.bounds), []
        for k in range(part.num_rows):
            gone = covered[pieces.bounds[k]:pieces.bounds[k + 1]]
            removed.append(int(gone.sum()))
            lo, hi = text.offsets[k], text.offsets[k + 1]
            if not removed[-1]:
                kept.append(part.column("text")[k].as_py())
                continue
            # a piece reaches up to the next one, so white space goes with what precedes it
            edges = np.append(text.starts[pieces.starts[pieces.bounds[k]:pieces.bounds[k + 1]]], hi) - lo
            edges[0] = 0
            data = text.data[lo:hi].tobytes()
            kept.append(b"".join(data[edges[s]:edges[s + 1]] for s in np.flatnonzero(~gone)).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(kept, pa.string()), pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()),
             part.column("repeats")], names=["id", "text", "n_sentences", "n_removed", "repeats"])


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove sentences that lie in a passage already seen in another place.

    Sentences end at ``.``, ``!``, ``?`` or a line break; letter case of A-Z and the amount
    of white space do not matter. Found wherever they occur are passages of three or more
    whole sentences and twenty or more words, and all passages of fifty or more words. Where
    one begins or ends within a sentence, up to 15 words at that end may stay. The occurrence
    with the smallest id, then position, stays. Returns one row per input row: the id, the
    remaining text, ``n_sentences`` (pieces of long sentences count singly), ``n_removed``
    and ``repeats`` (ids that hold the occurrences that stay, sorted). Null,
    empty and short texts come back as they are; rows that repeat an id lose the same
    sentences.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = saved(source.mapInArrow(_hash_runs, f"id {kind}, span long, run long"), "repeated_spans")
    # most runs occur once, so only hashes are compared at first. Tables are written before a
    # join, so that it can split a run that a large part of all texts holds
    repeated = saved(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "repeated_spans")
    places = saved(runs.join(broadcast_if_small(repeated), "run", "left_semi"), "repeated_spans")
    stays = saved(places.groupBy("run").agg(F.min(F.struct("id", "span")).alias("stays")), "repeated_spans")
    # grows with the copied text, so it is never sent through the driver
    again = places.join(stays.hint("merge"), "run").where(~F.struct("id", "span").eqNullSafe(F.col("stays")))
    spans = saved(again.groupBy("id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("stays.id")).alias("repeats"))
        .mapInArrow(_merge, f"id {kind}, spans array<long>, repeats array<{kind}>"), "repeated_spans")
    return source.join(broadcast_if_small(spans), "id", "left").mapInArrow(
        _remove, f"id {kind}, text string, n_sentences long, n_removed long, repeats array<{kind}>").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "n_sentences", "n_removed", "repeats")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the sentences that repeat a passage of another place."""
    return without_repeated_spans(read_table(spark, base_dir, "documents"))
