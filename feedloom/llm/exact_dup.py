"""Exact duplicates, found by filtering first, so that few rows are shuffled.

Texts are hashed once. A first pass counts how often each bit of a Bloom filter is hit; the
bits hit more than once form a second filter. A row with an unset bit there has a text of its
own and passes straight through. All others, repeated texts and a few false hits, are grouped
by their hash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

DOCUMENT_DUPLICATES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, text_sha256
from (select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as text_sha256
      from documents)
window same as (partition by text_sha256)
"""

#: bits of one block, the size of a bitmap that Spark's bitmap aggregate builds
BLOCK_BITS = 32768
#: filter bits per row; with two bits set by each text about one in 70 single texts is a false hit
BITS_PER_ROW = 16
#: the filter is broadcast, so it has at most this many blocks (64 MB). Tables of over 33 million
#: rows get more false hits from it, hence more shuffled hashes, but the same result
MOST_BLOCKS = 16384


def _bit(place: Column, bits: Column) -> Column:
    """Whether the bit at a place from 0 on is set in a bitmap."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def _repeated_bits(rows: DataFrame) -> DataFrame:
    """The second filter: a bitmap per ``block`` of the bits that more than one row hits."""
    hits = rows.select("block", F.explode(F.array("bit1", "bit2")).alias("bit")).groupBy("block", "bit").agg(F.count("*").alias("n"))
    return hits.where("n > 1").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns one row per input row: the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the lower-cased text). A null text counts as empty. Exactly
    one row of each group is kept, also where ids repeat or are null; null ids are the smallest.
    """
    plain = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    hashed = saved(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                               F.unhex(F.sha2(plain, 256)).alias("hash")), "exact_dup")
    blocks = min(MOST_BLOCKS, 1 + hashed.count() * BITS_PER_ROW // BLOCK_BITS)

    def place(seed: int, size: int) -> Column:
        return F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(size))

    rows = hashed.select("*", place(0, blocks).alias("block"), place(1, BLOCK_BITS).alias("bit1"), place(2, BLOCK_BITS).alias("bit2"))
    repeated = F.broadcast(saved(_repeated_bits(rows), "exact_dup"))
    maybe = F.coalesce(_bit(F.col("bit1"), F.col("bits")) & _bit(F.col("bit2"), F.col("bits")), F.lit(False))
    split = saved(rows.join(repeated, "block", "left").select("id", "row", "hash", maybe.alias("maybe")), "exact_dup")

    suspects = split.where("maybe").select("id", "row", "hash")
    groups = suspects.groupBy("hash").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("size")).where("size > 1")
    grouped = suspects.join(broadcast_if_small(saved(groups, "exact_dup")), "hash", "left").select(
        "id", F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"), "hash")
    single = split.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                             F.lit(True).alias("kept"), "hash")
    return single.union(grouped).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                        F.lower(F.hex("hash")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document with the same text."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
