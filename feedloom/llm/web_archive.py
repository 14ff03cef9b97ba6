"""Web pages as WARC archives, and a globally ordered index of their captures.

A payload is stored once: other records with the same payload revisit it. Every record is
compressed by itself, so the index can name the bytes that hold it. Reading archives back
gives one capture per record. The index is built by an external merge: each batch of
captures is sorted by URL key and time and cut at common bounds, and the runs of each range
are merged by a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small, new_work_dir
from feedloom.sources.tables import read_table

#: payload bytes of one archive file, about
ARCHIVE_BYTES = 32 * 1024 * 1024
#: captures that one merge task orders, about
RANGE_CAPTURES = 50_000
#: keys in the sample that bounds are taken from, for each range
SAMPLE_KEYS = 20
#: compressed bytes that a task passes on at once, and bytes of an archive that are unpacked at once
PACKED_BYTES = 4 * 1024 * 1024
PIECE_BYTES = 64 * 1024
#: stands for a missing page id while captures are put in order
NO_ID = -2 ** 63

CAPTURE = {"id": pa.int64(), "url": pa.string(), "captured_at": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
           "record_type": pa.string(), "refers_to": pa.int64(), "intact": pa.bool_(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}


def _ddl(types: dict[str, pa.DataType], sep: str = " ") -> str:
    sql = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.bool_(): "boolean"}
    return ", ".join(f"{name}{sep}{sql[t]}" for name, t in types.items())


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, 32 characters."""
    digest = F.sha1(value.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed, size = [], 0
        for record in batch.column("record"):
            packed.append(gzip.compress(record.as_buffer(), 6, mtime=0))
            size += len(packed[-1])
            if size > PACKED_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["record"])
                packed, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["record"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   time_col: str | None = None, least_revisit_bytes: int = 0) -> None:
    """Write one WARC record per page into archives below ``path``, each record compressed by itself.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    largest id becomes a response and the others revisit it. A null payload is empty, and a
    null URL is written as an empty one. A page without id is always a response. Ids must not
    repeat. Records are dated by the timestamps in ``time_col``, in UTC; without it, or where it is null, by the time of writing.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    now = F.current_timestamp()
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", "").alias("url"),
                        (F.coalesce(F.col(time_col).cast("timestamp"), now) if time_col else now).alias("time"),
                        text.alias("html"), base32_sha1(text).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    shared = rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original")
    rows = rows.join(broadcast_if_small(saved(shared, "web_archive")), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "original", F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block_bytes, F.lit("\r\n\r\n"),
        http, F.when(revisit, "").otherwise(F.col("html")))
    mean = pages.agg(F.avg(F.coalesce(F.octet_length(html_col), F.lit(0)))).first()[0] or 0
    packed = rows.select(record.cast("binary").alias("record")).mapInArrow(_compressed, "record binary")
    # every record ends with two line breaks. They are the same bytes each time, also when
    # compressed, so the text writer can put them after each row; it writes bytes as they are
    (packed.select(F.col("record").cast("string")).write.option("lineSep", gzip.compress(b"\r\n\r\n", mtime=0).decode("latin-1"))
     .option("encoding", "ISO-8859-1").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 500)))).text(path))


def _unpacked(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each compressed part of an archive."""
    view, at = memoryview(archive), 0
    while at < len(view):
        start, unpack, content = at, zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if at >= len(view):
                raise ValueError(f"the archive ends within the record at byte {start}")
            piece = view[at:at + PIECE_BYTES]
            content.append(unpack.decompress(piece))
            at += len(piece)
        at -= len(unpack.unused_data)
        yield start, at - start, b"".join(content)


def _split(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The fields of a record, its HTTP header and its payload."""
    head, http, payload = record.split(b"\r\n\r\n", 2)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), http, payload


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, archive in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for offset, length, record in _unpacked(archive.as_py()):
                if record.strip():
                    head, http, payload = _split(record)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    intact = None if head["WARC-Type"] == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
                    rows.append((_page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Date"], int(re.search(rb"Content-Length: (\d+)", http)[1]),
                                 digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), intact, file, offset, length))
            yield _batch(rows, CAPTURE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives below ``path``: page id, URL, time, size and digest of
    the full payload (for a revisit, of the page it refers to), record type and reference. ``intact``
    tells whether a stored payload still has its digest. ``file``, ``offset`` and ``length`` say where the record is."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(_parse, _ddl(CAPTURE))


def read_record(spark: SparkSession, file: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The fields and payload of the one record at a place that the index names."""
    packed = spark.read.format("binaryFile").load(file).select(F.substring("content", offset + 1, length)).first()[0]
    head, _, payload = _split(gzip.decompress(packed))
    return head, payload


def url_key(url: Column) -> Column:
    """Host labels from right to left, then the path, so pages of a site sort together."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def merged(runs: list[list]) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there,
    so the next item costs one comparison per level."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    items = [next(h, None) for h in heads]

    def beats(a: int, b: int) -> bool:
        return items[b] is None or items[a] is not None and (items[a], a) < (items[b], b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and items[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id (none first).

    ``range`` and ``place`` give the global order; the other columns are those of the
    capture. Bounds come from a sorted sample, of which the driver gets one key per range. They affect only the balance: a
    URL with very many captures spreads over several ranges by time and id.
    """
    spark = captures.sparkSession
    n = captures.count()
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // RANGE_CAPTURES)
    order = ["url_key", "captured_at", "id", "file", "offset"]
    types = {"url_key": pa.string(), **CAPTURE}
    types = {name: types[name] for name in [*order, *(c for c in CAPTURE if c not in order)]}
    keyed = captures.withColumn("url_key", url_key(F.col("url"))).withColumn("id", F.coalesce("id", F.lit(NO_ID))).select(*types)
    step = max(1, n // (SAMPLE_KEYS * n_ranges))
    sample = keyed.where(F.pmod(F.xxhash64("id", "file", "offset"), F.lit(step)) == 0).select(order)
    # the number of a row within its sorted partition
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1))
    every = max(1, min(SAMPLE_KEYS, n // n_ranges))
    bounds = sorted(tuple(r)[:5] for r in sample.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(*order, place.alias("place")).where(F.col("place") % every == every - 1).collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = sorted(zip(*(batch.column(c).to_pylist() for c in types), strict=True), key=lambda r: r[:5])
            edges = [0, *[bisect_left(run, b, key=lambda r: r[:5]) for b in bounds], len(run)]
            blocks = [(k, _batch(run[a:b], types).to_struct_array()) for k, (a, b) in enumerate(pairwise(edges)) if a < b]
            for k, block in blocks:
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.ListArray.from_arrays([0, len(block)], block)], names=["range", "run"])

    def merge(table: pa.Table) -> pa.Table:
        runs = [[tuple(r.values()) for r in run] for run in table.column("run").to_pylist()]
        # the first five fields order the captures and never tie as a whole
        rows = [(table.column("range")[0].as_py(), place, *row) for place, row in enumerate(merged(runs))]
        return pa.Table.from_batches([_batch(rows, {"range": pa.int32(), "place": pa.int64(), **types})])

    runs = keyed.mapInArrow(cut, f"range int, run array<struct<{_ddl(types, ': ')}>>")
    return runs.groupBy("range").applyInArrow(merge, f"range int, place long, {_ddl(types)}").withColumn("id", F.nullif("id", F.lit(NO_ID)))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return their captures in index order."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return capture_index(saved(read_archives(spark, path), "web_archive")).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "place")
