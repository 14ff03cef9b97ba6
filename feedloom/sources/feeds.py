"""The delivered feed files, as stored: a registry of feeds, one row per file and one
row per raw line.

``FeedSource`` turns them into the three shapes every feed job needs:

* ``lines``   one row per raw line with its decoded text;
* ``catalog`` one row per delivered file: feed, path, period, header text and names;
* ``rows``    one row per data line (line 2 on, non-blank) with its fields split.

Rows are joined to the catalog on ``file_id``. The catalog has one row per file, far
fewer than lines, so it is broadcast when its measured size allows; the lines are then
never shuffled to attach headers, and a file holding a large share of all rows stays
spread over the scan tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.functions.fields import column_names, header_names, split_fields, unique_names
from feedloom.functions.text import is_blank_line, is_valid_utf8, line_text
from feedloom.session import BROADCAST_LIMIT_BYTES, broadcast_if_small, written
from feedloom.sources.tables import read_table


@dataclass
class FeedSource:
    feeds: DataFrame
    files: DataFrame
    raw_lines: DataFrame
    broadcast_limit: int = BROADCAST_LIMIT_BYTES
    base_dir: str | None = None
    _catalog: DataFrame | None = field(default=None, repr=False)
    _catalog_small: bool | None = field(default=None, repr=False)
    _row_counts: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> "FeedSource":
        return cls(
            feeds=read_table(spark, base_dir, "feeds"),
            files=read_table(spark, base_dir, "feed_files"),
            raw_lines=read_table(spark, base_dir, "feed_lines"),
            broadcast_limit=broadcast_limit,
            base_dir=base_dir,
        )

    def refreshed(self) -> "FeedSource":
        """The source with all files delivered until now. One that was not read from a folder
        has no way to look for more and stays as it is."""
        if self.base_dir is None:
            return self
        return FeedSource.from_dir(self.feeds.sparkSession, self.base_dir, self.broadcast_limit)

    # ---- lines -------------------------------------------------------------------
    def lines(self) -> DataFrame:
        """file_id, line_no, text (decoded, trailing CR dropped), valid_utf8."""
        return self.raw_lines.select(
            "file_id",
            "line_no",
            line_text(F.col("line")).alias("text"),
            is_valid_utf8(F.col("line")).alias("valid_utf8"),
        )

    def headers(self) -> DataFrame:
        """file_id, header (text of line 1), names (header fields, repeated ones numbered)."""
        return (
            self.raw_lines.where(F.col("line_no") == 1)
            .select("file_id", line_text(F.col("line")).alias("header"))
            .select("file_id", "header", unique_names(header_names(F.col("header"))).alias("names"))
        )

    # ---- one row per file ---------------------------------------------------------
    def catalog(self) -> DataFrame:
        """One row per delivered file with its feed, period and header.

        Files with no lines at all have a NULL header and names.
        """
        if self._catalog is None:
            feeds = F.broadcast(  # the registry holds one row per feed, a handful at any scale
                self.feeds.select(
                    "feed_id", "feed_name", "frequency", "dataset_name",
                    F.col("table_name").alias("feed_table"), F.col("header").alias("expected_header"),
                )
            )
            files = self.files.select("file_id", "feed_id", "path", "sender", "delivered_at")
            # one row per file, reused by every job built on this source: written once, so
            # the header lines are scanned once
            self._catalog = written(
                files.join(feeds, "feed_id", "left")
                .join(self.headers(), "file_id", "left")
                .withColumn("period", dates.file_period(F.col("path"), F.col("feed_name")))
                .withColumn("grain", dates.frequency_grain(F.col("frequency"))),
                "feed_catalog",
            )
        return self._catalog

    def broadcastable(self, catalog: DataFrame) -> DataFrame:
        """``catalog`` (the full catalog or a subset of its rows) marked for broadcast
        when the full catalog's measured size is within the limit."""
        if self._catalog_small is None:
            full = self.catalog()
            self._catalog_small = broadcast_if_small(full, self.broadcast_limit) is not full
        return F.broadcast(catalog) if self._catalog_small else catalog

    def columns(self, catalog: DataFrame, reserved: set[str], first: tuple[str, ...] = (),
                known: dict[str, str] | None = None) -> list[tuple[str, str]]:
        """(column, header name) of a table that takes every field of the catalog's files; the
        other arguments are those of ``column_names``."""
        names = catalog.select(F.posexplode("names").alias("pos0", "name")).groupBy("name").agg(F.min("pos0").alias("pos0"))
        return column_names([(r["name"], r["pos0"]) for r in names.collect()], reserved, first, known)

    def row_counts(self) -> DataFrame:
        """file_id, n_rows: data rows per file (line 2 on, blank lines skipped), counted on
        the raw bytes without decoding or splitting, combined map-side."""
        if self._row_counts is None:
            # one row per file, reused by every batch of a replay: written like the catalog
            self._row_counts = written(
                self.raw_lines.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))
                .groupBy("file_id").agg(F.count("*").alias("n_rows")),
                "feed_row_counts",
            )
        return self._row_counts

    def data_lines(self, catalog: DataFrame | None = None) -> DataFrame:
        """file_id, line_no, text of the data lines (line 2 on, non-blank) of the
        catalog's files, decoded but not split."""
        cat = self.broadcastable(catalog if catalog is not None else self.catalog())
        return (
            self.raw_lines.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))
            .join(cat.select("file_id"), "file_id", "left_semi")
            .select("file_id", "line_no", line_text(F.col("line")).alias("text"))
        )

    # ---- one row per data line ----------------------------------------------------
    def rows(self, catalog: DataFrame | None = None, keep_text: bool = True,
             file_ids: list[int] | None = None, keep_line: bool = False) -> DataFrame:
        """Data rows of every file: line 2 on, blank lines skipped, fields split.

        Columns: the catalog's columns, line_no, text, fields (array of values after
        quoting and null rules) and n_fields. ``file_ids``, when the caller knows the
        catalog's few files, lets the scan skip the stored blocks of all others. With
        ``keep_line`` the raw bytes stay as ``line``, for rows that are to be set aside.
        """
        cat = self.broadcastable(catalog if catalog is not None else self.catalog())
        # text and fields are computed on the line side, below the join: filters that
        # later combine fields with header names then read a column instead of having
        # the parse expression copied into them
        # lines are first narrowed to the catalog's files (a semi join on file_id) so
        # that only the selected files are decoded and split
        stored = self.raw_lines if file_ids is None else self.raw_lines.where(F.col("file_id").isin(file_ids))
        data = (
            stored.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))
            .join(cat.select("file_id"), "file_id", "left_semi")
            .select("file_id", "line_no", line_text(F.col("line")).alias("text"), *(["line"] if keep_line else []))
            .withColumn("fields", split_fields(F.col("text")))
        )
        if not keep_text:
            data = data.drop("text")
        out = data.join(cat, "file_id")
        return out.withColumn("n_fields", F.size("fields"))
