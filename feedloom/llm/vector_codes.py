"""Compressing vectors to short codes with integer codebooks that are exact on any machine.

Components are scaled to integers and each vector is cut into parts. Every part position has
a codebook, fitted by repeated assignment and averaging. Distances come from matrix products
in float64: integers are broken into limbs so small that no sum of products reaches 2^53,
where floats stop being exact, and the products are put together again in 64-bit integers.
So results do not depend on the order of rows, partitions or additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as a sum of float64 limbs times powers of 2^bits; the last limb carries the sign."""
    limbs = []
    while x.size and max(-int(x.min()), int(x.max())) >= 1 << bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product ``a @ b.T`` of 64-bit integers. Exact if the true sums fit in 64 bits."""
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    out = np.zeros((len(a), len(b)), dtype=np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` for each row, and its squared distance."""
    far = (book * book).sum(axis=1) - 2 * exact_products(rows, book)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(rows)), best] + (rows * rows).sum(axis=1)


def _scaled(vectors: pa.Array, size: int) -> np.ndarray:
    """Integer components by row, part and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, PARTS, size // PARTS)


def _sums(books: list[np.ndarray], size: int):
    """A task's function that adds up, for each entry, the parts assigned to it. It returns one
    row per entry and position, and one for the entry's number of parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = size // PARTS
        total = np.zeros((PARTS, ENTRIES, width + 1), dtype=np.int64)
        for batch in batches:
            rows = _scaled(batch.column("vector"), size)
            for p, book in enumerate(books):
                best = nearest(rows[:, p], book)[0]
                order = best.argsort(kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                total[p, found, :width] += np.add.reduceat(rows[order, p], starts, axis=0) if len(found) else 0
                total[p, :, width] += np.bincount(best, minlength=ENTRIES)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])

    return run


def _codes(books: list[np.ndarray], size: int):
    """A task's function that writes each vector's entry numbers and the error they leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _scaled(batch.column("vector"), size)
            found = [nearest(rows[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(error, pa.int64())], names=["id", "label", "code", "error"])

    return run


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows that can be coded, and their vectors' length."""
    first = (vectors.where((F.size("vector") > 0) & (F.size("vector") % PARTS == 0) & F.forall("vector", lambda x: F.abs(x) < float("inf")))
             .orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("size")).first())
    size = first["size"] if first else PARTS
    # the squared distance of two such vectors fits in 64 bits
    largest = int((2 ** 61 / size) ** 0.5) // SCALE
    return vectors.where((F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) < largest)), size


def fit_codebooks(usable: DataFrame, size: int) -> list[np.ndarray]:
    """One codebook per part position: ``ENTRIES`` rows of integers, or one per vector where
    there are fewer. The rows come from the vectors with the smallest ids. Each round sends
    a fixed number of sums per task, and the driver holds nothing but the codebooks."""
    start = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    if not start.num_rows:
        return [np.zeros((0, size // PARTS), dtype=np.int64)] * PARTS
    books = list(_scaled(start.column("vector").combine_chunks(), size).transpose(1, 0, 2))
    for _ in range(ROUNDS):
        sums = usable.select("vector").mapInArrow(_sums(books, size), "cell long, total long")
        # decimals, since components of very many rows could add up to more than 64 bits
        total = np.zeros(PARTS * ENTRIES * (size // PARTS + 1), dtype=object)
        for cell in sums.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            total[cell["cell"]] = int(cell["total"])
        total = total.reshape(PARTS, ENTRIES, -1)
        for p, book in enumerate(books):
            used = np.flatnonzero(total[p, :, -1])
            book = book.copy()
            book[used] = (total[p, used, :-1] // total[p, used, -1:]).astype(np.int64)
            books[p] = book
    return books


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector by the nearest codebook entries of its eight parts.

    Returns the codes (id, ``label``, ``code`` with two hexadecimal digits per part, ``error``, the
    squared distance to what the code stands for) and the codebooks. Vectors that are null or
    hold null or non-finite components are left out. So are vectors of another length than the
    one with the smallest id, whose length has to be a multiple of eight, and components beyond
    about 45,000 (for 64 components), whose squared distances do not fit in 64 bits. Rows
    without id are coded, but start a codebook only if others are lacking. Equal distances go
    to the first entry, and entries that no part is nearest to stay as they are.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable, size = _usable(source)
    books = fit_codebooks(usable, size)
    kinds = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    coded = usable.mapInArrow(_codes(books, size), f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return coded.select(F.col("id").alias(id_col), "label", "code", "error"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the total error of each label and the codebooks' checksum."""
    coded, books = vector_codes(read_table(spark, base_dir, "embeddings"))
    coded = saved(coded, "vector_codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
